"""Quote messages: decoding, rejects, 10-second window bars, trading sessions
and the per-tick price-change feed."""

from __future__ import annotations

from datetime import datetime, time, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas as S
from tickwise.functions.timefmt import EXCHANGE_TZ, LOCAL_TZ, parse_instant, time_of_day

WINDOW_WIDTH = "10 seconds"
TICK_COLUMNS = ["ticker", "ts", "open", "high", "low", "close", "volume"]


def _decoded(messages: DataFrame, tz: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, whether the value is one JSON object, and the quote's columns; one row per message.

    The value is read as the only element of a list, so text around an object, or a
    second object, makes it unreadable. A ``]`` in it could end that list early, so such
    a value must also be readable as a field of an object. Parsing and the time stand inside generators,
    which the optimizer does not push filters through: both are read once per message.
    """
    value = F.col("value").cast("string")
    as_list = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(S.QUOTE))
    as_field = F.from_json(F.concat(F.lit('{"q":'), value, F.lit("}")), T.StructType([T.StructField("q", S.QUOTE)]))
    whole = ~F.contains(value, F.lit("]")) | as_field.getField("q").isNotNull()
    only = F.transform(F.array(as_list), lambda found: F.struct(F.when((F.size(found) == 1) & whole, found[0]).alias("_q")))
    quote = F.struct(F.col("_q").isNotNull().alias("is_quote"),
                     F.col("_q.Ticker").alias("ticker"),
                     parse_instant(F.col("_q.Date"), tz).alias("ts"),
                     F.col("_q.Open").alias("open"),
                     F.col("_q.High").alias("high"),
                     F.col("_q.Low").alias("low"),
                     F.col("_q.Close").alias("close"),
                     F.col("_q.Volume").alias("volume"))
    return messages.select(*keep, F.inline(only)).select(*keep, F.inline(F.array(quote)))


def decode_quotes(messages: DataFrame, tz: str = LOCAL_TZ, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parse each message against the fixed quote schema; one row per message.

    A value that is not a JSON object gives null in every derived column; a Date
    without offset is wall-clock time in ``tz``; the token NaN stays NaN.
    """
    return _decoded(messages, tz, keep).drop("is_quote")


def ticks(messages: DataFrame, tz: str = LOCAL_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded quotes that can be placed in a window: non-null time and ticker."""
    return decode_quotes(messages, tz, keep).where(F.col("ts").isNotNull() & F.col("ticker").isNotNull())


def decode_rejects(messages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Messages that cannot become ticks, with reason unparseable, bad_time or no_ticker."""
    reason = (F.when(~F.col("is_quote"), F.lit("unparseable"))
              .when(F.col("ts").isNull(), F.lit("bad_time"))
              .when(F.col("ticker").isNull(), F.lit("no_ticker")))
    return (_decoded(messages, tz, ("partition", "offset", "value"))
            .select("partition", "offset", F.col("value").cast("string").alias("value"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def window_bars(tick_rows: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Per ticker and tumbling window: lowest open, highest high, lowest low, mean
    and highest close, summed volume. Nulls are ignored and NaN ranks above every
    number, so a NaN high gives a NaN ``max_high``.

    A plain hash aggregation with map-side partial aggregation, so a hot ticker is
    combined per task before the shuffle.
    """
    return (tick_rows
            .groupBy(F.window("ts", width).alias("w"), F.col("ticker"))
            .agg(F.min("open").alias("min_open"),
                 F.max("high").alias("max_high"),
                 F.min("low").alias("min_low"),
                 F.avg("close").alias("avg_close"),
                 F.max("close").alias("close_price"),
                 F.sum("volume").alias("total_volume"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "ticker", *S.BAR_MEASURES))


def with_window_start(tick_rows: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    return tick_rows.withColumn("window_start", F.window("ts", width).getField("start"))


def bar_update_log(messages: DataFrame, tz: str = LOCAL_TZ, width: str = WINDOW_WIDTH) -> DataFrame:
    """Per tick, in (timestamp, partition, offset) order: the running highest close
    of its (window_start, ticker) window up to and including the tick.

    The window partitions by (window_start, ticker), so each group is one window
    of one ticker and stays small even for the busiest ticker.
    """
    t = with_window_start(ticks(messages, tz, keep=("partition", "offset", "timestamp")), width)
    w = (Window.partitionBy("window_start", "ticker")
         .orderBy("timestamp", "partition", "offset")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return t.select("partition", "offset", "ticker", "window_start",
                    F.max("close").over(w).alias("close_price"), "timestamp")


def price_change_feed(messages: DataFrame, tz: str = LOCAL_TZ, width: str = WINDOW_WIDTH,
                      block_seconds: int = 60) -> DataFrame:
    """Emit a ticker's current point (latest window, its highest close so far)
    whenever it differs from the last one emitted (nulls compare equal).

    A new window at the same price emits; a tick revising an older window does not.

    Only ticks of the ticker's latest window can change the point, and a window
    stays latest for one unbroken stretch of the ticker's ticks, so its running
    close is a running max over those ticks alone: no shuffle by window is needed.
    The ordered scan is split into blocks of ``block_seconds`` of broker time, so
    a ticker carrying a large share of all messages is spread over many tasks.
    The ticks are shuffled once, by (ticker, block), and scanned in order; the
    last row of each block carries its summary, so only one row per (ticker,
    block) enters the cross-block prefix (latest window before the block, its
    close and the last point).
    """
    order = ["timestamp", "partition", "offset"]
    block = F.coalesce(F.floor(F.unix_micros("timestamp") / F.lit(block_seconds * 1_000_000)), F.lit(0))
    in_block = Window.partitionBy("ticker", "block").orderBy(*order)
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one ordered pass per block: the latest window so far with its highest close (the
    # greatest pair of both), and the block's last tick
    scan = (with_window_start(ticks(messages, tz, keep=("partition", "offset", "timestamp")), width)
            .select("ticker", block.alias("block"), *order, "window_start", "close")
            .repartition("ticker", "block")
            .withColumn("latest", F.max(F.struct("window_start", F.col("close").alias("close_price"))).over(so_far))
            .withColumn("last", F.lead(F.lit(1)).over(in_block).isNull()))

    # cross-block prefix, one row per (ticker, block)
    before = Window.partitionBy("ticker").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    by_block = Window.partitionBy("ticker").orderBy("block")
    ends = (scan.where("last")
            .select("ticker", "block", F.col("latest.window_start").alias("bmax"), F.col("latest.close_price").alias("bclose"))
            .withColumn("prior_max", F.max("bmax").over(before))
            .withColumn("end_latest", F.greatest("bmax", "prior_max"))
            .withColumn("end_close", F.max(F.when(F.col("bmax") == F.col("end_latest"), F.col("bclose")))
                        .over(Window.partitionBy("ticker", "end_latest").orderBy("block")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    prior = ends.select("ticker", "block", "prior_max",
                        F.lag("end_close").over(by_block).alias("carry"),
                        F.lag(F.struct(F.col("end_latest").alias("window_start"),
                                       F.col("end_close").alias("close_price"))).over(by_block).alias("prior_point"))

    def point(latest: str) -> Column:
        """The point after a tick, with what earlier blocks say of its window."""
        start, close = F.col(f"{latest}.window_start"), F.col(f"{latest}.close_price")
        return F.struct(start.alias("window_start"),
                        F.greatest(close, F.when(start == F.col("prior_max"), F.col("carry"))).alias("close_price"))

    # the tick before is looked up ahead of the join, while the block is still in order
    current = (scan.where(F.col("window_start") == F.col("latest.window_start"))
               .withColumn("tick_before", F.lag("latest").over(in_block))
               .join(prior, ["ticker", "block"])
               .where(F.col("prior_max").isNull() | (F.col("window_start") >= F.col("prior_max"))))
    first_here = F.col("tick_before").isNull() | (F.col("tick_before.window_start") < F.col("prior_max"))
    return (current.withColumn("point", point("latest"))
            .withColumn("prev", F.when(first_here, F.col("prior_point")).otherwise(point("tick_before")))
            .where(F.col("prev").isNull() | ~F.col("point").eqNullSafe(F.col("prev")))
            .select("partition", "offset", "ticker", "window_start", "point.close_price"))


SESSIONS = ("exchange", "collector", "browser")


def in_session(ts: Column, session: str = "exchange") -> Column:
    """Whether an instant lies in a trading session preset (weekdays are not checked).

    exchange: 09:30:00 to 16:00:00 US/Eastern, both ends included.
    collector: from 14:30:00 up to (not including) 21:00:00 Europe/Skopje.
    browser: a UTC+1 clock from 14:30 to 21:00 by whole minutes, both included.
    """
    if session == "exchange":
        tod = time_of_day(ts, EXCHANGE_TZ)
        return (tod >= F.lit("09:30:00.000000")) & (tod <= F.lit("16:00:00.000000"))
    if session == "collector":
        tod = time_of_day(ts, LOCAL_TZ)
        return (tod >= F.lit("14:30:00.000000")) & (tod < F.lit("21:00:00.000000"))
    if session == "browser":
        clock = F.convert_timezone(None, F.lit("UTC"), ts)
        m = (F.hour(clock) + F.lit(1)) * F.lit(60) + F.minute(clock)
        return (m >= F.lit(870)) & (m <= F.lit(1260))
    raise ValueError(f"unknown session preset: {session}")


def session_open_at(now: datetime, session: str = "exchange") -> bool:
    """The same presets as :func:`in_session`, for one instant on the driver."""
    if session == "exchange":
        t = now.astimezone(ZoneInfo(EXCHANGE_TZ)).time()
        return time(9, 30) <= t <= time(16, 0)
    if session == "collector":
        t = now.astimezone(ZoneInfo(LOCAL_TZ)).time()
        return time(14, 30) <= t < time(21, 0)
    if session == "browser":
        u = now.astimezone(timezone.utc)
        m = (u.hour + 1) * 60 + u.minute
        return 870 <= m <= 1260
    raise ValueError(f"unknown session preset: {session}")


def session_flag(messages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Each tick with a time, tagged with the three session presets."""
    t = ticks(messages, tz, keep=("partition", "offset"))
    return t.select("partition", "offset", "ts", *[in_session(F.col("ts"), s).alias(s) for s in SESSIONS])
