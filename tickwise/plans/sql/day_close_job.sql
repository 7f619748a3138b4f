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
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM ticks
    WHERE ts >= TIMESTAMP '2025-04-03 22:00:00' AND ts < TIMESTAMP '2025-04-04 22:00:00'
      AND close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND NOT isnan(volume)
      AND ticker IN (SELECT Ticker FROM symbol_list)
)
SELECT date, open, high, low, close, volume, ticker FROM stock_history
UNION ALL
SELECT DATE '2025-04-04', CASE WHEN NOT isnan(open) THEN open END, CASE WHEN NOT isnan(high) THEN high END,
       CASE WHEN NOT isnan(low) THEN low END, close, CAST(trunc(volume) AS BIGINT), ticker
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stock_history h WHERE h.ticker = r.ticker AND h.date = DATE '2025-04-04')
