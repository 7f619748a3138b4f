"""Ready-to-run plans over a folder of landed tables.

Each function takes a Spark session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame. Reads are lazy plans; jobs
that write (merges, purges, streams, topics) run against copies made in a fresh
folder under the session's ``spark.checkpoint.dir`` and return what they wrote,
read back.

The run parameters default to the trading day the landed tables describe and can
be overridden per call.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise import schemas as S
from tickwise.functions.timefmt import LOCAL_TZ, day_bounds
from tickwise.operators import feed as FD
from tickwise.operators import forecast as FC
from tickwise.operators import history as H
from tickwise.operators import peers as P
from tickwise.operators import quotes as Q
from tickwise.operators import series as SR
from tickwise.operators import vendor as V
from tickwise.operators.merge import persisted, purge, purge_before, upsert_history, upsert_intraday
from tickwise.plans import jobs
from tickwise.sources.tables import (analysis_table, append_rows, candle_table, history_table, new_run_folder, read_given,
                                     realtime_table)

# The trading day of the landed tables, and the instants the jobs ran at.
AS_OF = date(2025, 4, 4)
PRODUCER_NOW = datetime(2025, 4, 4, 18, 0, tzinfo=timezone.utc)
LIVE_NOW = datetime(2025, 4, 4, 15, 0, tzinfo=timezone.utc)
LATEST_START = datetime(2025, 4, 4, 16, 0, tzinfo=timezone.utc)
COPIED = T.StructType([S.TOPIC_RECORD[c] for c in ("value", "partition", "offset", "timestamp")])
QUARTER_ENDS = [date(2024, 3, 31), date(2024, 6, 30), date(2024, 9, 30), date(2024, 12, 31)]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_given(spark, root, name)


# ---- ticker list and vendor bars -------------------------------------------------

def ticker_universe(spark: SparkSession, root: str) -> DataFrame:
    return V.ticker_universe(_t(spark, root, "symbol_list"))


def daily_bar_scan(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    return V.daily_bar_scan(_t(spark, root, "vendor_daily"), _t(spark, root, "symbol_list"), as_of)


def bars_normalize(spark: SparkSession, root: str) -> DataFrame:
    return V.bars_normalize(_t(spark, root, "vendor_daily"))


def vendor_bars_dedup(spark: SparkSession, root: str) -> DataFrame:
    return V.vendor_bars_dedup(_t(spark, root, "vendor_daily"))


def daily_load_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined vendor rows, written to their own table and read back."""
    out = new_run_folder(spark, "daily_load_quarantine") + "/quarantine"
    append_rows(V.daily_load_quarantine(_t(spark, root, "vendor_daily")), out)
    return spark.read.parquet(out)


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    return V.latest_bar(_t(spark, root, "vendor_daily"))


def quotes_valid(spark: SparkSession, root: str) -> DataFrame:
    return V.quotes_valid(V.latest_bar(_t(spark, root, "vendor_daily")))


def quote_encode(spark: SparkSession, root: str, now: datetime = PRODUCER_NOW, tz: str = LOCAL_TZ) -> DataFrame:
    return V.quote_encode(V.quotes_valid(V.latest_bar(_t(spark, root, "vendor_daily"))), now, tz)


def vendor_history_drift(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Vendor closes against stored closes on shared (date, ticker) keys."""
    return V.vendor_history_drift(_t(spark, root, "vendor_daily"), _t(spark, root, "stock_history"), tolerance)


def quote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers without a quote, written to the rejects table and read back."""
    out = new_run_folder(spark, "quote_rejects") + "/rejects"
    append_rows(V.quote_rejects(_t(spark, root, "symbol_list"), _t(spark, root, "vendor_daily")), out)
    return spark.read.parquet(out)


# ---- quote messages ---------------------------------------------------------------

def quote_decode(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    return Q.decode_quotes(_t(spark, root, "quote_messages"), tz)


def quote_decode_rejects(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Undecodable messages, written to the quarantine table and read back."""
    out = new_run_folder(spark, "quote_decode_rejects") + "/quarantine"
    append_rows(Q.decode_rejects(_t(spark, root, "quote_messages"), tz), out)
    return spark.read.parquet(out)


def window_bars(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    return Q.window_bars(Q.ticks(_t(spark, root, "quote_messages"), tz))


def session_flag(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    return Q.session_flag(_t(spark, root, "quote_messages"), tz)


def bar_update_log(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """The per-tick log, appended as one batch and read back."""
    out = new_run_folder(spark, "bar_update_log") + "/log"
    log = Q.bar_update_log(_t(spark, root, "quote_messages"), tz).drop("timestamp")
    append_rows(log.withColumn("batch_id", F.lit(0)), out, ["batch_id"])
    return spark.read.schema(log.schema).parquet(out).select(*log.columns)


def price_change_feed(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    return Q.price_change_feed(_t(spark, root, "quote_messages"), tz)


def quote_feed_report(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Health of the feed per ticker, listed tickers without ticks included."""
    return FD.feed_report(_t(spark, root, "quote_messages"), V.listed_symbols(_t(spark, root, "symbol_list")), tz)


# ---- chart and price queries --------------------------------------------------------

def intraday_series(spark: SparkSession, root: str, as_of: date = AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    return SR.intraday_series(_t(spark, root, "stock_realtime"), as_of, tz)


def history_range(spark: SparkSession, root: str, as_of: date = AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    return SR.history_ranges(_t(spark, root, "stock_history"), as_of, SR.CHART_RANGES, tz)


def intraday_unsettled(spark: SparkSession, root: str, as_of: date = AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    return SR.intraday_unsettled(_t(spark, root, "stock_realtime"), _t(spark, root, "stock_history"), as_of, tz)


def series_5d(spark: SparkSession, root: str, as_of: date = AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    return SR.series_5d(_t(spark, root, "stock_history"), _t(spark, root, "stock_realtime"), as_of, tz)


def series_long(spark: SparkSession, root: str, as_of: date = AS_OF, range_name: str = "1mo",
                tz: str = LOCAL_TZ) -> DataFrame:
    return SR.series_long(_t(spark, root, "stock_history"), _t(spark, root, "stock_realtime"), as_of, range_name, tz)


def price_series(spark: SparkSession, root: str, as_of: date = AS_OF, ranges=("1d", "5d", "1mo", "max"),
                 tz: str = LOCAL_TZ) -> DataFrame:
    return SR.price_series_ranges(_t(spark, root, "stock_history"), _t(spark, root, "stock_realtime"),
                                  as_of, list(ranges), tz)


def last_price(spark: SparkSession, root: str, as_of: date = AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    return SR.last_price(_t(spark, root, "stock_realtime"), as_of, tz)


def live_price(spark: SparkSession, root: str, now: datetime = LIVE_NOW, tz: str = LOCAL_TZ) -> DataFrame:
    return SR.live_price(_t(spark, root, "stock_realtime"), now, tz)


def history_overlays(spark: SparkSession, root: str) -> DataFrame:
    return H.history_overlays(_t(spark, root, "stock_history"))


def day_movers(spark: SparkSession, root: str, as_of: date = AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    return SR.day_movers(_t(spark, root, "stock_realtime"), _t(spark, root, "stock_history"), as_of, tz)


def series_last_point(spark: SparkSession, root: str, as_of: date = AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    pts = SR.series_long_points(_t(spark, root, "stock_history"), _t(spark, root, "stock_realtime"), as_of, "1mo", tz)
    return SR.series_last_point(pts)


def chart_dataset(spark: SparkSession, root: str, now: datetime = LIVE_NOW, range_name: str = "1mo",
                  tz: str = LOCAL_TZ) -> DataFrame:
    return SR.chart_dataset(_t(spark, root, "stock_history"), _t(spark, root, "stock_realtime"),
                            _t(spark, root, "stock_analysis"), now, range_name, tz)


def symbol_chart(spark: SparkSession, root: str, typed: str = "bmz", now: datetime = LIVE_NOW,
                 range_name: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    return SR.symbol_chart(_t(spark, root, "stock_history"), _t(spark, root, "stock_realtime"),
                           _t(spark, root, "stock_analysis"), typed, now, range_name, tz)


def return_peers(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    return P.return_peers(_t(spark, root, "stock_history"), as_of)


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    return SR.distinct_symbols(_t(spark, root, "stock_history"))


def forecast_series(spark: SparkSession, root: str) -> DataFrame:
    return SR.forecast_series(_t(spark, root, "stock_analysis"))


# ---- forecasts --------------------------------------------------------------------------

def training_series(spark: SparkSession, root: str) -> DataFrame:
    return FC.training_series(_t(spark, root, "stock_history")).orderBy("ticker", "ds")


def forecast_eligible(spark: SparkSession, root: str) -> DataFrame:
    return FC.forecast_eligible(FC.training_series(_t(spark, root, "stock_history")))


def business_day_horizon(spark: SparkSession, root: str, periods: int = FC.PERIODS) -> DataFrame:
    return FC.business_day_horizon(FC.training_series(_t(spark, root, "stock_history")), periods)


def forecast_by_ticker(spark: SparkSession, root: str, periods: int = FC.PERIODS) -> DataFrame:
    return FC.forecast_by_ticker(FC.training_series(_t(spark, root, "stock_history")), periods)


def forecast_intervals(spark: SparkSession, root: str, periods: int = FC.PERIODS,
                       width: float = FC.BAND_WIDTH) -> DataFrame:
    return FC.forecast_by_ticker(FC.training_series(_t(spark, root, "stock_history")), periods, width)


def forecast_backtest(spark: SparkSession, root: str, cutoffs=QUARTER_ENDS, periods: int = FC.PERIODS) -> DataFrame:
    """Forecasts as of past quarter ends against the closes that followed."""
    return FC.forecast_backtest(FC.training_series(_t(spark, root, "stock_history")), list(cutoffs), periods)


def forecast_choice_job(spark: SparkSession, root: str, periods: int = FC.PERIODS) -> DataFrame:
    """Forecasts by each ticker's best method, stored and read back."""
    target = new_run_folder(spark, "forecast_choice_job") + "/forecasts"
    jobs.forecast_choice_job(_t(spark, root, "stock_history"), target, periods)
    return spark.read.schema(FC.CHOICE_SCHEMA).parquet(target)


def forecast_trend_only(spark: SparkSession, root: str, periods: int = FC.PERIODS) -> DataFrame:
    return FC.forecast_trend_only(FC.training_series(_t(spark, root, "stock_history")), periods)


def stale_forecast_tickers(spark: SparkSession, root: str) -> DataFrame:
    return FC.stale_forecast_tickers(_t(spark, root, "stock_analysis"), V.listed_symbols(_t(spark, root, "symbol_list")),
                                     _t(spark, root, "stock_history"))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return FC.forecast_accuracy(_t(spark, root, "stock_analysis"), _t(spark, root, "stock_history"))


def forecast_accuracy_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    return FC.forecast_accuracy_by_ticker(_t(spark, root, "stock_analysis"), _t(spark, root, "stock_history"))


# ---- table writes -------------------------------------------------------------------------

def _history_copy(spark: SparkSession, root: str, run: str):
    return history_table(spark, f"{run}/stock_history").create(_t(spark, root, "stock_history"))


def _realtime_copy(spark: SparkSession, root: str, run: str):
    return realtime_table(spark, f"{run}/stock_realtime").create(_t(spark, root, "stock_realtime"))


def history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """All landed sessions of all tickers merged into a copy of stored history."""
    run = new_run_folder(spark, "history_upsert")
    table = _history_copy(spark, root, run)
    upsert_history(table, V.vendor_bars_dedup(_t(spark, root, "vendor_daily")).drop("fetched_at"))
    return table.read()


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "history_backfill")
    table = _history_copy(spark, root, run)
    jobs.history_backfill_job(_t(spark, root, "symbol_list"), _t(spark, root, "vendor_daily"), table,
                              f"{run}/quarantine")
    return table.read()


def history_readjust_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored history after loading all landed sessions and rescaling the bars before them."""
    run = new_run_folder(spark, "history_readjust_job")
    table = _history_copy(spark, root, run)
    jobs.history_readjust_job(_t(spark, root, "vendor_daily"), table, f"{run}/quarantine")
    return table.read()


def day_close_job(spark: SparkSession, root: str, as_of: date = AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    """Stored history with provisional bars of the day made from its last quotes."""
    run = new_run_folder(spark, "day_close_job")
    table = _history_copy(spark, root, run)
    jobs.day_close_job(_t(spark, root, "quote_messages"), _t(spark, root, "symbol_list"), table, as_of, tz)
    return table.read()


def intraday_archive_job(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Five-minute candles of all quotes, merged into a new archive and read back."""
    run = new_run_folder(spark, "intraday_archive_job")
    archive = candle_table(spark, f"{run}/candles").create(spark.createDataFrame([], S.CANDLES))
    jobs.intraday_archive_job(_t(spark, root, "quote_messages"), archive, tz)
    return archive.read()


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges that stored history lacks for listed tickers."""
    return H.history_gaps(_t(spark, root, "stock_history"), V.listed_symbols(_t(spark, root, "symbol_list")))


def daily_ingest_job(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    run = new_run_folder(spark, "daily_ingest_job")
    table = _history_copy(spark, root, run)
    jobs.daily_ingest_job(_t(spark, root, "symbol_list"), _t(spark, root, "vendor_daily"), table, as_of,
                          f"{run}/quarantine")
    return table.read()


def intraday_upsert(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Window bars over all messages, merged as one batch into a copy of the intraday table."""
    run = new_run_folder(spark, "intraday_upsert")
    table = _realtime_copy(spark, root, run)
    with persisted(Q.window_bars(Q.ticks(_t(spark, root, "quote_messages"), tz))) as bars:
        upsert_intraday(table, bars, quarantine=f"{run}/quarantine")
    return table.read()


def intraday_purge(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "intraday_purge")
    table = _realtime_copy(spark, root, run)
    purge(table)
    return table.read()


def intraday_purge_cutoff(spark: SparkSession, root: str, as_of: date = AS_OF, tz: str = LOCAL_TZ) -> DataFrame:
    """Drop bars that start before local midnight of ``as_of``."""
    run = new_run_folder(spark, "intraday_purge_cutoff")
    table = _realtime_copy(spark, root, run)
    purge_before(table, day_bounds(as_of, tz)[0])
    return table.read()


def forecast_job(spark: SparkSession, root: str, periods: int = FC.PERIODS) -> DataFrame:
    run = new_run_folder(spark, "forecast_job")
    table = analysis_table(spark, f"{run}/stock_analysis").create(_t(spark, root, "stock_analysis"))
    jobs.forecast_job(_t(spark, root, "symbol_list"), _t(spark, root, "stock_history"), table, periods)
    return table.read()


# ---- topic and streams -----------------------------------------------------------------------


def _start_copy(stream: DataFrame, run: str) -> StreamingQuery:
    """Write all records that the stream has available, each once, to ``<run>/out``."""
    return (stream.select(COPIED.names).writeStream.queryName("quote_source").format("parquet")
            .option("path", f"{run}/out").option("checkpointLocation", f"{run}/checkpoint")
            .trigger(availableNow=True).start())
