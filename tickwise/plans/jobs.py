"""Nightly and intraday jobs, composed from the operators.

* daily load: ticker list + landed vendor bars of one session -> stored history;
* backfill: every landed session for the listed tickers in one run;
* readjustment: every landed session, older bars rescaled to its prices;
* archive: topic -> five-minute candles that outlast the intraday table;
* day close: last quotes of the day -> provisional daily bars;
* producer: latest vendor bar per listed ticker -> validated quotes -> topic;
* consumer: topic -> 10-second window bars -> stored intraday table;
* forecast: stored history -> per-ticker model -> stored forecasts.

Rows that cannot be keyed are appended to quarantine folders instead of being
dropped silently; any write failure raises.
"""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timefmt import LOCAL_TZ, day_bounds, leading_date
from tickwise.operators import forecast as FC
from tickwise.operators.feed import candles, day_bars
from tickwise.operators.history import readjust_history
from tickwise.operators.merge import fold_batches, insert_history, upsert_forecasts, upsert_history, upsert_rows
from tickwise.operators.vendor import (daily_load_quarantine, latest_bar, listed_symbols, quote_encode,
                                       quote_rejects, quotes_valid, session_prefilter, vendor_bars_dedup)
from tickwise.sources.tables import ParquetTable, append_rows
from tickwise.sources.topic import MAX_RECORDS_PER_TRIGGER, Topic, publish
from tickwise.streaming.bars import StreamRun, run_until, start_intraday_stream


def history_updates(vendor: DataFrame, symbol_list: DataFrame, as_of: date | None = None) -> DataFrame:
    """Deduplicated, normalized bars of the listed tickers (of one session if ``as_of``)."""
    if as_of is not None:
        vendor = vendor.where(session_prefilter(as_of))
    updates = vendor_bars_dedup(vendor)
    if as_of is not None:
        updates = updates.where(F.col("date") == F.lit(as_of))
    return updates.join(listed_symbols(symbol_list).withColumnRenamed("Ticker", "ticker"), "ticker", "left_semi")


def daily_ingest_job(symbol_list: DataFrame, vendor: DataFrame, history: ParquetTable, as_of: date,
                     quarantine: str) -> None:
    """Load one session's landed bars of the listed tickers into stored history.

    Rows without a readable date are set aside by the load of the day they were fetched.
    """
    start, end = day_bounds(as_of)
    fetched_today = (F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end))
    session = vendor.where(session_prefilter(as_of) | (fetched_today & leading_date(F.col("Date")).isNull()))
    append_rows(daily_load_quarantine(session).withColumn("load_date", F.lit(as_of)), quarantine)
    upsert_history(history, history_updates(vendor, symbol_list, as_of).drop("fetched_at"))


def history_backfill_job(symbol_list: DataFrame, vendor: DataFrame, history: ParquetTable, quarantine: str) -> None:
    """Load every landed session of the listed tickers in one merge. Deduplicating
    on (date, ticker) first makes this equal to loading the sessions one by one."""
    append_rows(daily_load_quarantine(vendor), quarantine)
    upsert_history(history, history_updates(vendor, symbol_list).drop("fetched_at"))


def history_readjust_job(vendor: DataFrame, history: ParquetTable, quarantine: str) -> None:
    """Load every landed session and move older stored bars onto the vendor's present price scale."""
    append_rows(daily_load_quarantine(vendor), quarantine)
    readjust_history(history, vendor_bars_dedup(vendor).drop("fetched_at"))


def day_close_job(messages: DataFrame, symbol_list: DataFrame, history: ParquetTable, as_of: date,
                  tz: str = LOCAL_TZ) -> None:
    """Store the last quotes of the day as provisional daily bars where history has none.

    The nightly load replaces them with the vendor's bars.
    """
    insert_history(history, day_bars(messages, listed_symbols(symbol_list), as_of, tz))


def intraday_archive_job(messages: DataFrame, archive: ParquetTable, tz: str = LOCAL_TZ) -> None:
    """Keep the topic's quotes as candles after the intraday table is emptied."""
    upsert_rows(archive, candles(messages, tz))


def forecast_choice_job(history: DataFrame, target: str, periods: int = FC.PERIODS) -> None:
    """Store forecasts by the method that did best on each ticker's recent closes."""
    FC.forecast_choice(FC.training_series(history), periods).write.mode("overwrite").parquet(target)


def quote_producer_job(symbol_list: DataFrame, vendor: DataFrame, topic: Topic, now: datetime, rejects: str,
                       tz: str = LOCAL_TZ, max_records: int = MAX_RECORDS_PER_TRIGGER) -> None:
    """Publish one quote per listed ticker with a usable latest bar; report the rest."""
    listed = listed_symbols(symbol_list)
    latest = latest_bar(vendor.join(listed, "Ticker", "left_semi"))
    publish(quote_encode(quotes_valid(latest), now, tz).select("value"), topic, max_records)
    quote_rejects(symbol_list, vendor).withColumn("fetched_at", F.lit(now)).write.mode("append").parquet(rejects)


def local_end_time(day: date, end: time = time(21, 0), tz: str = LOCAL_TZ) -> datetime:
    return datetime.combine(day, end, ZoneInfo(tz))


def intraday_consumer_job(spark: SparkSession, topic: Topic, table: ParquetTable, run: StreamRun,
                          tz: str = LOCAL_TZ, max_records: int = MAX_RECORDS_PER_TRIGGER,
                          stop_at: datetime | None = None, clock=None, stop_when_idle: bool = False,
                          name: str = "intraday_bars", interval: str = "25 seconds") -> None:
    """Stream the topic into the intraday table. With ``stop_at`` the query keeps
    running (one trigger per ``interval``) until that instant, or only until the
    topic holds nothing new if ``stop_when_idle``; otherwise it drains the topic
    and stops."""
    if stop_at is None:
        for q in start_intraday_stream(spark, topic, table, run, tz, max_records, name):
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
        fold_batches(table)
        return
    queries = start_intraday_stream(spark, topic, table, run, tz, max_records, name, available_now=False,
                                    interval=interval)
    run_until(queries, stop_at, clock, poll_seconds=0.5, stop_when_idle=stop_when_idle)
    fold_batches(table)


def intraday_job(spark: SparkSession, symbol_list: DataFrame, vendor: DataFrame, topic: Topic, table: ParquetTable,
                 run: StreamRun, now: datetime, rejects: str, tz: str = LOCAL_TZ,
                 stop_at: datetime | None = None, clock=None) -> None:
    """Producer, then consumer: publish this round's quotes and stream the topic
    into the intraday table, until ``stop_at`` if it is given."""
    quote_producer_job(symbol_list, vendor, topic, now, rejects, tz)
    intraday_consumer_job(spark, topic, table, run, tz, stop_at=stop_at, clock=clock)


def forecast_job(symbol_list: DataFrame, history: DataFrame, target: ParquetTable,
                 periods: int = FC.PERIODS, width: float = FC.BAND_WIDTH) -> None:
    """Refresh forecasts of the listed tickers with at least two usable closes;
    every other ticker keeps its stored forecasts."""
    listed = listed_symbols(symbol_list).withColumnRenamed("Ticker", "ticker")
    series = FC.training_series(history).join(listed, "ticker", "left_semi")
    new = FC.forecast_by_ticker(series, periods, width).withColumnRenamed("ds", "forecast_date")
    upsert_forecasts(target, new)
