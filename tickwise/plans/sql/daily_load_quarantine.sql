SELECT Date, Open, High, Low, Close, Volume, Ticker, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(strptime(left(Date, 10), '%Y-%m-%d') AS DATE) END IS NULL THEN 'bad_date' ELSE 'no_ticker' END AS reason
FROM vendor_daily
WHERE CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(strptime(left(Date, 10), '%Y-%m-%d') AS DATE) END IS NULL OR Ticker IS NULL OR trim(Ticker) = ''
