WITH latest AS (
    SELECT Date, Open, High, Low, Close, Volume, Ticker, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(strptime(left(Date, 10), '%Y-%m-%d') AS DATE) END DESC, fetched_at DESC) AS rn
        FROM vendor_daily WHERE CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(strptime(left(Date, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL)
    WHERE rn = 1
)
SELECT s.Ticker AS ticker,
       CASE WHEN l.Ticker IS NULL THEN 'no_data' ELSE 'missing_value' END AS reason
FROM (SELECT DISTINCT Ticker FROM symbol_list WHERE Ticker IS NOT NULL) s
LEFT JOIN latest l ON l.Ticker = s.Ticker
WHERE l.Ticker IS NULL OR l.Close IS NULL OR (lower(CAST(l.Close AS VARCHAR)) LIKE '%nan%') OR l.Volume IS NULL OR (lower(CAST(l.Volume AS VARCHAR)) LIKE '%nan%')
