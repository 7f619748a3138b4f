WITH msg AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM quote_messages
), parsed AS (
    SELECT "partition", "offset", "timestamp", value,
           obj ->> '$.Ticker' AS ticker,
           obj ->> '$.Date' AS date_text,
           TRY_CAST(obj ->> '$.Open' AS DOUBLE) AS open,
           TRY_CAST(obj ->> '$.High' AS DOUBLE) AS high,
           TRY_CAST(obj ->> '$.Low' AS DOUBLE) AS low,
           TRY_CAST(obj ->> '$.Close' AS DOUBLE) AS close,
           TRY_CAST(obj ->> '$.Volume' AS DOUBLE) AS volume
    FROM msg
), decoded AS (
    SELECT "partition", "offset", "timestamp", value, ticker,
           (CASE WHEN regexp_matches(date_text, '[T ][0-9:.,]+([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$')
                 THEN TRY_CAST(date_text AS TIMESTAMPTZ)
                 ELSE timezone('Europe/Skopje', TRY_CAST(date_text AS TIMESTAMP)) END) AT TIME ZONE 'UTC' AS ts,
           open, high, low, close, volume
    FROM parsed
), ticks AS (
    SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 10000000) AS window_start
    FROM decoded WHERE ts IS NOT NULL AND ticker IS NOT NULL
), complete AS (
    SELECT ticker, ts, close, volume, make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS candle_start,
           CAST(timezone('Europe/Skopje', timezone('UTC', ts)) AS DATE) AS day
    FROM ticks WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND NOT isnan(volume)
), candle AS (
    SELECT ticker, day, candle_start, first(close ORDER BY ts, close DESC) AS open, max(close) AS high, min(close) AS low,
           last(close ORDER BY ts, close) AS close, max(volume) AS total
    FROM complete GROUP BY ticker, day, candle_start
), running AS (
    SELECT *, max(total) OVER (PARTITION BY ticker, day ORDER BY candle_start) AS so_far FROM candle
)
SELECT ticker, candle_start, open, high, low, close,
       so_far - COALESCE(lag(so_far) OVER (PARTITION BY ticker, day ORDER BY candle_start), 0) AS volume
FROM running
