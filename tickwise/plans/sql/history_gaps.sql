WITH sessions AS (
    SELECT date, row_number() OVER (ORDER BY date) AS n
    FROM (SELECT DISTINCT date FROM stock_history WHERE isodow(date) < 6)
), listed AS (
    SELECT ticker, min(date) AS first_date FROM stock_history
    WHERE ticker IN (SELECT Ticker FROM symbol_list) GROUP BY ticker
), missing AS (
    SELECT l.ticker, s.date, s.n - row_number() OVER (PARTITION BY l.ticker ORDER BY s.date) AS run
    FROM listed l JOIN sessions s ON s.date > l.first_date
    WHERE NOT EXISTS (SELECT 1 FROM stock_history h WHERE h.ticker = l.ticker AND h.date = s.date)
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS n_sessions
FROM missing GROUP BY ticker, run
