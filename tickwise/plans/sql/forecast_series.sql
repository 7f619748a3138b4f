SELECT ticker, forecast_date AS ds, yhat, yhat_lower, yhat_upper FROM stock_analysis
