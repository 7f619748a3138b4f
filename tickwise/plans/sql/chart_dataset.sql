WITH rt AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, ticker,
           min_open, max_high, min_low, avg_close, close_price, total_volume FROM stock_realtime
), series AS (
    SELECT ticker, 'history' AS source, (timezone('Europe/Skopje', CAST(date AS TIMESTAMP)) AT TIME ZONE 'UTC') AS window_start, close AS close_price FROM stock_history WHERE date >= DATE '2025-03-05'
    UNION ALL
    SELECT ticker, 'intraday' AS source, window_start, close_price FROM rt
    WHERE window_start >= TIMESTAMP '2025-04-03 22:00:00' AND window_start < TIMESTAMP '2025-04-04 22:00:00' AND ticker NOT IN (SELECT ticker FROM stock_history WHERE date = DATE '2025-04-04')
)
SELECT ticker, 'price' AS series, window_start AS x, close_price AS y FROM series
UNION ALL
SELECT ticker, 'live', window_start, close_price FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY source = 'intraday' DESC, window_start DESC) AS rn
    FROM series) WHERE rn = 1
UNION ALL
SELECT ticker, 'forecast', (timezone('Europe/Skopje', CAST(forecast_date AS TIMESTAMP)) AT TIME ZONE 'UTC'), yhat FROM stock_analysis
