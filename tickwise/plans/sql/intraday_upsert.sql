WITH msg AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM quote_messages
), parsed AS (
    SELECT "partition", "offset", "timestamp",
           obj ->> '$.Ticker' AS ticker,
           obj ->> '$.Date' AS date_text,
           TRY_CAST(obj ->> '$.Open' AS DOUBLE) AS open,
           TRY_CAST(obj ->> '$.High' AS DOUBLE) AS high,
           TRY_CAST(obj ->> '$.Low' AS DOUBLE) AS low,
           TRY_CAST(obj ->> '$.Close' AS DOUBLE) AS close,
           TRY_CAST(obj ->> '$.Volume' AS DOUBLE) AS volume
    FROM msg
), decoded AS (
    SELECT "partition", "offset", "timestamp", ticker,
           (CASE WHEN regexp_matches(date_text, '[T ][0-9:.,]+([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$')
                 THEN TRY_CAST(date_text AS TIMESTAMPTZ)
                 ELSE timezone('Europe/Skopje', TRY_CAST(date_text AS TIMESTAMP)) END) AT TIME ZONE 'UTC' AS ts,
           open, high, low, close, volume
    FROM parsed
), ticks AS (
    SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 10000000) AS window_start
    FROM decoded WHERE ts IS NOT NULL AND ticker IS NOT NULL
), bars AS (
    SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, ticker,
           min(open) AS min_open, max(high) AS max_high, min(low) AS min_low,
           avg(close) AS avg_close, max(close) AS close_price, sum(volume) AS total_volume
    FROM ticks GROUP BY window_start, ticker
), rt AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, ticker,
           min_open, max_high, min_low, avg_close, close_price, total_volume FROM stock_realtime
)
SELECT COALESCE(t.window_start, b.window_start) AS window_start,
       CASE WHEN t.ticker IS NOT NULL THEN t.window_end ELSE b.window_end END AS window_end,
       COALESCE(t.ticker, b.ticker) AS ticker,
       CASE WHEN t.ticker IS NOT NULL THEN t.min_open ELSE b.min_open END AS min_open,
       CASE WHEN b.ticker IS NOT NULL THEN b.max_high ELSE t.max_high END AS max_high,
       CASE WHEN b.ticker IS NOT NULL THEN b.min_low ELSE t.min_low END AS min_low,
       CASE WHEN b.ticker IS NOT NULL THEN b.avg_close ELSE t.avg_close END AS avg_close,
       CASE WHEN b.ticker IS NOT NULL THEN b.close_price ELSE t.close_price END AS close_price,
       CASE WHEN b.ticker IS NOT NULL THEN b.total_volume ELSE t.total_volume END AS total_volume
FROM rt t FULL OUTER JOIN bars b ON t.window_start = b.window_start AND t.ticker = b.ticker
