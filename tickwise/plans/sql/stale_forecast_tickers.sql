SELECT a.ticker,
       CASE WHEN a.ticker NOT IN (SELECT Ticker FROM symbol_list WHERE Ticker IS NOT NULL) THEN 'unlisted'
            ELSE 'too_few_closes' END AS reason,
       a.last_forecast
FROM (SELECT ticker, max(forecast_date) AS last_forecast FROM stock_analysis GROUP BY ticker) a
WHERE a.ticker NOT IN (SELECT Ticker FROM symbol_list WHERE Ticker IS NOT NULL)
   OR (SELECT count(*) FROM stock_history h WHERE h.ticker = a.ticker AND h.close IS NOT NULL AND NOT (lower(CAST(h.close AS VARCHAR)) LIKE '%nan%')) < 2
