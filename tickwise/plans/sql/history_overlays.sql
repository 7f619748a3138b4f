WITH usable AS (SELECT ticker, date, close FROM stock_history WHERE close IS NOT NULL AND NOT isnan(close))
SELECT ticker, date, close,
       CASE WHEN row_number() OVER d >= 50 THEN avg(close) OVER (d ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma_50,
       CASE WHEN row_number() OVER d >= 200 THEN avg(close) OVER (d ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS ma_200,
       max(close) OVER (d RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND CURRENT ROW) AS high_1y,
       min(close) OVER (d RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND CURRENT ROW) AS low_1y
FROM usable WINDOW d AS (PARTITION BY ticker ORDER BY date)
