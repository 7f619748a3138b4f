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
), spaced AS (
    SELECT ticker, value, ts, "timestamp" AS arrival,
           epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY ticker ORDER BY "timestamp") AS silence
    FROM ticks
), report AS (
    SELECT ticker, count(*) AS n_ticks, count(*) - count(DISTINCT value) AS n_repeats,
           count(*) FILTER (arrival > timezone('UTC', ts) + INTERVAL 10 MINUTE) AS n_late,
           min(arrival) AS first_arrival, max(arrival) AS last_arrival, max(silence) / 1e6 AS max_silence_s
    FROM spaced GROUP BY ticker
)
SELECT COALESCE(r.ticker, s.Ticker) AS ticker, COALESCE(n_ticks, 0) AS n_ticks, COALESCE(n_repeats, 0) AS n_repeats,
       COALESCE(n_late, 0) AS n_late, first_arrival, last_arrival, max_silence_s
FROM report r FULL JOIN (SELECT DISTINCT Ticker FROM symbol_list WHERE Ticker IS NOT NULL) s ON s.Ticker = r.ticker
