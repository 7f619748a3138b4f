SELECT ticker, date AS ds, close AS y FROM stock_history
