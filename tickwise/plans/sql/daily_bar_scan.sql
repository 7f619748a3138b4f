SELECT Date, Open, High, Low, Close, Volume, Ticker, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM vendor_daily
WHERE CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(strptime(left(Date, 10), '%Y-%m-%d') AS DATE) END = DATE '2025-04-04'
  AND Ticker IN (SELECT Ticker FROM symbol_list WHERE Ticker IS NOT NULL)
