"""tickwise: market time-series analytics on Apache Spark.

Daily price bars are cleaned and merged into stored history, quote messages are
aggregated into 10-second window bars (in batch or with Structured Streaming),
chart series and latest prices are stitched from daily and intraday tables, and
per-ticker trend and seasonality forecasts are fitted in one distributed pass.
Every operator is a DataFrame function that processes all tickers in one plan.
"""

__version__ = "0.1.0"
