WITH rt AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, ticker,
           min_open, max_high, min_low, avg_close, close_price, total_volume FROM stock_realtime
)
SELECT '1d' AS range, ticker, 'intraday' AS source, window_start, close_price FROM rt WHERE window_start >= TIMESTAMP '2025-04-03 22:00:00' AND window_start < TIMESTAMP '2025-04-04 22:00:00'
UNION ALL
SELECT '5d', ticker, 'history', (timezone('Europe/Skopje', CAST(date AS TIMESTAMP)) AT TIME ZONE 'UTC'), close FROM stock_history WHERE date >= DATE '2025-03-30'
UNION ALL
SELECT '5d', ticker, 'intraday', window_start, close_price FROM rt WHERE window_start >= TIMESTAMP '2025-04-03 22:00:00' AND window_start < TIMESTAMP '2025-04-04 22:00:00'
UNION ALL
SELECT '1mo', ticker, 'history', (timezone('Europe/Skopje', CAST(date AS TIMESTAMP)) AT TIME ZONE 'UTC'), close FROM stock_history WHERE date >= DATE '2025-03-05'
UNION ALL
SELECT '1mo', * FROM (SELECT ticker, 'intraday' AS source, window_start, close_price FROM rt
    WHERE window_start >= TIMESTAMP '2025-04-03 22:00:00' AND window_start < TIMESTAMP '2025-04-04 22:00:00' AND ticker NOT IN (SELECT ticker FROM stock_history WHERE date = DATE '2025-04-04'))
UNION ALL
SELECT 'max', ticker, 'history', (timezone('Europe/Skopje', CAST(date AS TIMESTAMP)) AT TIME ZONE 'UTC'), close FROM stock_history WHERE date >= DATE '2025-04-04' - 3650
UNION ALL
SELECT 'max', * FROM (SELECT ticker, 'intraday' AS source, window_start, close_price FROM rt
    WHERE window_start >= TIMESTAMP '2025-04-03 22:00:00' AND window_start < TIMESTAMP '2025-04-04 22:00:00' AND ticker NOT IN (SELECT ticker FROM stock_history WHERE date = DATE '2025-04-04'))
