"""Declared schemas of every table, message and intermediate result."""

from pyspark.sql import types as T

# Ticker list as read from its CSV.
SYMBOL_LIST = T.StructType([T.StructField("Ticker", T.StringType())])

# One landed vendor download row (one session bar of one ticker).
VENDOR_DAILY = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.DoubleType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RAW_BAR_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Volume", "Ticker"]

# One bar inside a wide vendor frame (one struct column per ticker).
BAR_STRUCT = T.StructType([
    T.StructField("Open", T.DoubleType(), True),
    T.StructField("High", T.DoubleType(), True),
    T.StructField("Low", T.DoubleType(), True),
    T.StructField("Close", T.DoubleType(), True),
    T.StructField("Volume", T.DoubleType(), True),
])

# A record of the quote topic, shaped like a Kafka record.
TOPIC_RECORD = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The JSON payload of one quote message.
QUOTE = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.DoubleType()),
    T.StructField("Ticker", T.StringType()),
])

STOCK_HISTORY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ticker", T.StringType()),
])
HISTORY_KEY = ["date", "ticker"]
HISTORY_VALUES = ["open", "high", "low", "close", "volume"]

STOCK_REALTIME = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("min_open", T.DoubleType()),
    T.StructField("max_high", T.DoubleType()),
    T.StructField("min_low", T.DoubleType()),
    T.StructField("avg_close", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])
REALTIME_KEY = ["window_start", "ticker"]
BAR_MEASURES = ["min_open", "max_high", "min_low", "avg_close", "close_price", "total_volume"]

STOCK_ANALYSIS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])
ANALYSIS_KEY = ["ticker", "forecast_date"]

CANDLES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("candle_start", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

# A chart point: a daily close (source 'history') or a window close ('intraday').
POINT_COLUMNS = ["ticker", "source", "window_start", "close_price"]

TABLE_SCHEMAS = {
    "symbol_list": SYMBOL_LIST,
    "vendor_daily": VENDOR_DAILY,
    "quote_messages": TOPIC_RECORD,
    "stock_history": STOCK_HISTORY,
    "stock_realtime": STOCK_REALTIME,
    "stock_analysis": STOCK_ANALYSIS,
}
