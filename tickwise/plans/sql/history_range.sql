SELECT r.range, h.ticker, 'history' AS source, (timezone('Europe/Skopje', CAST(h.date AS TIMESTAMP)) AT TIME ZONE 'UTC') AS window_start, h.close AS close_price
FROM stock_history h
JOIN (VALUES ('5d', 5), ('1mo', 30), ('6mo', 180), ('1y', 365), ('5y', 1825), ('10y', 3650)) r(range, days)
  ON h.date >= DATE '2025-04-04' - CAST(r.days AS INTEGER)
