"""The quote feed as a whole: its health per ticker, its candles, and the day's bar it ends with."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.prices import is_missing, nan_to_null, volume_truncated
from tickwise.functions.timefmt import LOCAL_TZ, day_bounds, floor_to_seconds, local_clock
from tickwise.operators.quotes import ticks

LATE_AFTER = "10 minutes"
BLOCK_SECONDS = 60


def block_summaries(arrivals: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Ticks of one ticker and stretch of time as one row: counts, ends and the longest silence inside.

    Summaries of neighbouring blocks can be merged, so a busy ticker is spread over as
    many tasks as it has blocks.
    """
    block = F.floor(F.unix_micros("timestamp") / F.lit(block_seconds * 1_000_000)).alias("block")
    in_block = Window.partitionBy("ticker", "block").orderBy("timestamp")
    silence = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(in_block))
    return (arrivals.select("ticker", "timestamp", "is_late", block).withColumn("silence", silence)
            .groupBy("ticker", "block")
            .agg(F.count("*").alias("n_ticks"), F.count_if("is_late").alias("n_late"),
                 F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"),
                 F.max("silence").alias("silence")))


def feed_report(messages: DataFrame, listed: DataFrame, tz: str = LOCAL_TZ, late_after: str = LATE_AFTER) -> DataFrame:
    """Ticks, redeliveries, late arrivals and the longest silence of every ticker.

    Tickers of ``listed`` (distinct symbols in ``Ticker``) without a tick have counts of
    zero. ``n_repeats`` counts the ticks whose text came before; texts are told apart by
    their SHA-256. Silence is the time between two ticks that follow each other in broker
    time, in seconds.
    """
    arrivals = ticks(messages, tz, keep=("timestamp", "value")).withColumn(
        "is_late", F.col("timestamp") > F.col("ts") + F.expr(f"INTERVAL {late_after}"))
    by_block = Window.partitionBy("ticker").orderBy("block")
    between = F.unix_micros("first_arrival") - F.unix_micros(F.lag("last_arrival").over(by_block))
    timing = (block_summaries(arrivals).withColumn("silence", F.greatest("silence", between))
              .groupBy("ticker")
              .agg(F.sum("n_ticks").alias("n_ticks"), F.sum("n_late").alias("n_late"),
                   F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"),
                   (F.max("silence") / 1_000_000).alias("max_silence_s")))
    texts = (arrivals.select("ticker", F.sha2("value", 256).alias("text")).distinct()
             .groupBy("ticker").agg(F.count("*").alias("n_texts")))
    report = timing.join(texts, "ticker").join(listed.select(F.col("Ticker").alias("ticker")), "ticker", "full_outer")
    none = F.lit(0).cast("long")
    return report.select("ticker", F.coalesce("n_ticks", none).alias("n_ticks"),
                         F.coalesce(F.col("n_ticks") - F.col("n_texts"), none).alias("n_repeats"),
                         F.coalesce("n_late", none).alias("n_late"), "first_arrival", "last_arrival", "max_silence_s")


def complete_ticks(messages: DataFrame, tz: str = LOCAL_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ticks with both close and volume."""
    return ticks(messages, tz, keep).where(~is_missing(F.col("close")) & ~is_missing(F.col("volume")))


def candles(messages: DataFrame, tz: str = LOCAL_TZ, minutes: int = 5) -> DataFrame:
    """Price candles with the volume truly traded in each.

    Quotes carry the running total of their local day. A candle's volume is what it adds
    to the greatest total of the earlier candles of that day, so redelivered and late
    quotes add nothing twice. Quotes are reduced to one row per candle before the days
    are put in order.
    """
    start = floor_to_seconds(F.col("ts"), minutes * 60).alias("candle_start")
    day = F.to_date(local_clock(F.col("ts"), tz)).alias("day")
    first = F.min(F.struct("ts", (-F.col("close")).alias("close"))).alias("first")
    per_candle = (complete_ticks(messages, tz).select("ticker", "ts", "close", "volume", start, day)
                  .groupBy("ticker", "day", "candle_start")
                  .agg(first, F.max(F.struct("ts", "close")).alias("last"), F.max("close").alias("high"),
                       F.min("close").alias("low"), F.max("volume").alias("total")))
    earlier = Window.partitionBy("ticker", "day").orderBy("candle_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("total").over(earlier)
    return per_candle.select("ticker", "candle_start", (-F.col("first.close")).alias("open"), "high", "low",
                             F.col("last.close").alias("close"),
                             (F.greatest("total", before) - F.coalesce(before, F.lit(0.0))).alias("volume"))


def day_bars(messages: DataFrame, listed: DataFrame, as_of: date, tz: str = LOCAL_TZ) -> DataFrame:
    """One daily bar per listed ticker: its last complete quote of the local day ``as_of``.

    Every quote carries the day's bar so far, so the last one holds the whole day. Quotes
    without close or volume are passed over; other missing prices stay null.
    """
    start, end = day_bounds(as_of, tz)
    place = ("timestamp", "partition", "offset")
    quotes = (complete_ticks(messages, tz, keep=place)
              .where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
              .join(listed.select(F.col("Ticker").alias("ticker")), "ticker", "left_semi"))
    last = F.max(F.struct("ts", *place, "open", "high", "low", "close", "volume")).alias("q")
    return quotes.groupBy("ticker").agg(last).select(
        F.lit(as_of).alias("date"), *[nan_to_null(F.col(f"q.{c}")).alias(c) for c in ("open", "high", "low", "close")],
        volume_truncated(F.col("q.volume")).alias("volume"), "ticker")
