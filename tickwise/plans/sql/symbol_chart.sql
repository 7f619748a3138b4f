WITH daily AS (
    SELECT timezone('Europe/Skopje', CAST(date AS TIMESTAMP)) AT TIME ZONE 'UTC' AS x, close AS y
    FROM stock_history WHERE ticker = 'BMZ' AND date >= DATE '2015-04-07'
), today AS (
    SELECT window_start AT TIME ZONE 'UTC' AS x, close_price AS y FROM stock_realtime
    WHERE ticker = 'BMZ' AND (window_start AT TIME ZONE 'UTC') >= TIMESTAMP '2025-04-03 22:00:00'
      AND (window_start AT TIME ZONE 'UTC') < TIMESTAMP '2025-04-04 22:00:00'
      AND NOT EXISTS (SELECT 1 FROM stock_history WHERE ticker = 'BMZ' AND date = DATE '2025-04-04')
), price AS (
    SELECT 0 AS part, * FROM daily UNION ALL SELECT 1, * FROM today
)
SELECT 'price' AS series, x, y FROM price
UNION ALL
SELECT 'live', x, y FROM (SELECT * FROM price ORDER BY part DESC, x DESC LIMIT 1)
UNION ALL
SELECT 'forecast', timezone('Europe/Skopje', CAST(forecast_date AS TIMESTAMP)) AT TIME ZONE 'UTC', yhat
FROM stock_analysis WHERE ticker = 'BMZ'
