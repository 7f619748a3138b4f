WITH latest AS (
    SELECT ticker, close_price AS price FROM stock_realtime
    WHERE window_start >= TIMESTAMPTZ '2025-04-03 22:00:00Z' AND window_start < TIMESTAMPTZ '2025-04-04 22:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC) = 1
), previous AS (
    SELECT ticker, date AS prev_date, close AS prev_close FROM stock_history
    WHERE date < DATE '2025-04-04' AND close IS NOT NULL AND NOT isnan(close)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
)
SELECT ticker, price, prev_date, prev_close, price - prev_close AS change,
       CASE WHEN prev_close <> 0 THEN (price - prev_close) / prev_close * 100 END AS pct_change
FROM latest JOIN previous USING (ticker)
WHERE price IS NOT NULL AND NOT isnan(price)
