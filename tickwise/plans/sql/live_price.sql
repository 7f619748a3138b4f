WITH rt AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, ticker,
           min_open, max_high, min_low, avg_close, close_price, total_volume FROM stock_realtime
)
SELECT ticker, upper(ticker) AS symbol, window_start, close_price FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC) AS rn FROM rt)
WHERE rn = 1
