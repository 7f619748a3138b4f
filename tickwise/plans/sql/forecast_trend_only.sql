WITH fit AS (
    SELECT ticker, regr_slope(close, date - DATE '1970-01-01') AS b, regr_intercept(close, date - DATE '1970-01-01') AS a
    FROM stock_history WHERE close IS NOT NULL AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan%')
    GROUP BY ticker HAVING count(*) >= 2
), h AS (
    SELECT ticker, last + CAST(k + 2 * floor((least(isodow(last) - 1, 4) + k) / 5) - greatest(isodow(last) - 1 - 4, 0) AS INTEGER) AS ds
    FROM (SELECT ticker, max(date) AS last FROM stock_history GROUP BY ticker), range(1, 8) t(k)
)
SELECT h.ticker, h.ds, fit.a + fit.b * (h.ds - DATE '1970-01-01') AS yhat FROM h JOIN fit USING (ticker)
