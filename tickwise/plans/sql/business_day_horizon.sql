SELECT ticker, CAST(k AS INTEGER) AS k, last + CAST(k + 2 * floor((least(isodow(last) - 1, 4) + k) / 5) - greatest(isodow(last) - 1 - 4, 0) AS INTEGER) AS ds
FROM (SELECT ticker, max(date) AS last FROM stock_history GROUP BY ticker), range(1, 8) t(k)
