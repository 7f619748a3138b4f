SELECT ticker, date AS ds, close AS y FROM stock_history
WHERE ticker IN (SELECT ticker FROM stock_history WHERE close IS NOT NULL AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan%')
                 GROUP BY ticker HAVING count(*) >= 2)
