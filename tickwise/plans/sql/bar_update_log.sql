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
)
SELECT "partition", "offset", ticker, window_start,
       max(close) OVER (PARTITION BY window_start, ticker ORDER BY "timestamp", "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_price
FROM ticks
