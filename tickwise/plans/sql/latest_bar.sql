WITH latest AS (
    SELECT Date, Open, High, Low, Close, Volume, Ticker, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(strptime(left(Date, 10), '%Y-%m-%d') AS DATE) END DESC, fetched_at DESC) AS rn
        FROM vendor_daily WHERE CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(strptime(left(Date, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL)
    WHERE rn = 1
)
SELECT Date, Open, High, Low, Close, Volume, Ticker, fetched_at AT TIME ZONE 'UTC' AS fetched_at FROM latest
