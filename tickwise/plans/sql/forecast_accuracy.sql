WITH pairs AS (
    SELECT a.ticker, a.forecast_date, a.yhat, h.close AS actual, h.close - a.yhat AS error,
           CASE WHEN h.close <> 0 THEN abs(h.close - a.yhat) / abs(h.close) END AS abs_pct_error,
           CASE WHEN a.yhat_lower IS NULL OR (lower(CAST(a.yhat_lower AS VARCHAR)) LIKE '%nan%') OR a.yhat_upper IS NULL OR (lower(CAST(a.yhat_upper AS VARCHAR)) LIKE '%nan%') THEN NULL
                ELSE a.yhat_lower <= h.close AND h.close <= a.yhat_upper END AS in_band
    FROM stock_analysis a JOIN stock_history h ON h.ticker = a.ticker AND h.date = a.forecast_date
    WHERE a.yhat IS NOT NULL AND NOT (lower(CAST(a.yhat AS VARCHAR)) LIKE '%nan%') AND h.close IS NOT NULL AND NOT (lower(CAST(h.close AS VARCHAR)) LIKE '%nan%')
)
SELECT * FROM pairs
