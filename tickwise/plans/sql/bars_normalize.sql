WITH normalized AS (
    SELECT CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(strptime(left(Date, 10), '%Y-%m-%d') AS DATE) END AS date,
           (CASE WHEN Open IS NULL OR (lower(CAST(Open AS VARCHAR)) LIKE '%nan%') THEN NULL WHEN abs(Open * 100 - round_even(Open * 100, 0)) = 0.5 AND ((Open * 134217729 - (Open * 134217729 - Open)) * 100 - Open * 100 + (Open - (Open * 134217729 - (Open * 134217729 - Open))) * 100) <> 0 THEN (Open * 100 + 0.5 * sign((Open * 134217729 - (Open * 134217729 - Open)) * 100 - Open * 100 + (Open - (Open * 134217729 - (Open * 134217729 - Open))) * 100)) / 100 ELSE round_even(Open * 100, 0) / 100 END) AS open, (CASE WHEN High IS NULL OR (lower(CAST(High AS VARCHAR)) LIKE '%nan%') THEN NULL WHEN abs(High * 100 - round_even(High * 100, 0)) = 0.5 AND ((High * 134217729 - (High * 134217729 - High)) * 100 - High * 100 + (High - (High * 134217729 - (High * 134217729 - High))) * 100) <> 0 THEN (High * 100 + 0.5 * sign((High * 134217729 - (High * 134217729 - High)) * 100 - High * 100 + (High - (High * 134217729 - (High * 134217729 - High))) * 100)) / 100 ELSE round_even(High * 100, 0) / 100 END) AS high, (CASE WHEN Low IS NULL OR (lower(CAST(Low AS VARCHAR)) LIKE '%nan%') THEN NULL WHEN abs(Low * 100 - round_even(Low * 100, 0)) = 0.5 AND ((Low * 134217729 - (Low * 134217729 - Low)) * 100 - Low * 100 + (Low - (Low * 134217729 - (Low * 134217729 - Low))) * 100) <> 0 THEN (Low * 100 + 0.5 * sign((Low * 134217729 - (Low * 134217729 - Low)) * 100 - Low * 100 + (Low - (Low * 134217729 - (Low * 134217729 - Low))) * 100)) / 100 ELSE round_even(Low * 100, 0) / 100 END) AS low, (CASE WHEN Close IS NULL OR (lower(CAST(Close AS VARCHAR)) LIKE '%nan%') THEN NULL WHEN abs(Close * 100 - round_even(Close * 100, 0)) = 0.5 AND ((Close * 134217729 - (Close * 134217729 - Close)) * 100 - Close * 100 + (Close - (Close * 134217729 - (Close * 134217729 - Close))) * 100) <> 0 THEN (Close * 100 + 0.5 * sign((Close * 134217729 - (Close * 134217729 - Close)) * 100 - Close * 100 + (Close - (Close * 134217729 - (Close * 134217729 - Close))) * 100)) / 100 ELSE round_even(Close * 100, 0) / 100 END) AS close,
           COALESCE(TRY_CAST(trunc(Volume) AS BIGINT), 0) AS volume,
           Ticker AS ticker, fetched_at
    FROM vendor_daily
)
SELECT date, open, high, low, close, volume, ticker FROM normalized
