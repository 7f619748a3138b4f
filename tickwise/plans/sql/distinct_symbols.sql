SELECT DISTINCT ticker FROM stock_history
