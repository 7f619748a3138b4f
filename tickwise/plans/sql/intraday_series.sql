WITH rt AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, ticker,
           min_open, max_high, min_low, avg_close, close_price, total_volume FROM stock_realtime
)
SELECT ticker, 'intraday' AS source, window_start, close_price FROM rt WHERE window_start >= TIMESTAMP '2025-04-03 22:00:00' AND window_start < TIMESTAMP '2025-04-04 22:00:00'
