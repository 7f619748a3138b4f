WITH usable AS (
    SELECT ticker, date, close FROM stock_history WHERE close > 0 AND NOT isnan(close) AND date <= DATE '2025-04-04'
), returns AS (
    SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM usable
), past_year AS (
    SELECT * FROM returns WHERE r IS NOT NULL AND date >= DATE '2024-04-04'
), pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS n_days,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
    FROM past_year a JOIN past_year b ON a.date = b.date AND a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker HAVING count(*) >= 100
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) AS rank
    FROM pairs WHERE correlation IS NOT NULL
)
SELECT ticker, rank, peer, correlation, n_days FROM ranked WHERE rank <= 5
