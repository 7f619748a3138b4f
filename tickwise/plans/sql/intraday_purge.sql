WITH rt AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, ticker,
           min_open, max_high, min_low, avg_close, close_price, total_volume FROM stock_realtime
)
SELECT * FROM rt WHERE false
