"""Upkeep of stored daily history: one price adjustment throughout, and missing sessions.

Vendors restate all past prices when a share splits or pays a dividend. A nightly load
only replaces the bars it brings, so stored history jumps where they begin. The factor
between the old and the new close on the first date that both know moves the older bars
onto the new scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas as S
from tickwise.functions.prices import is_missing
from tickwise.operators.merge import merge_touched, persisted, without_null_keys
from tickwise.sources.tables import ParquetTable

PRICES = ("open", "high", "low", "close")


def _positive(price: Column) -> Column:
    """Finite and above zero; NaN ranks above infinity, so it fails too."""
    return (price > 0) & (price < float("inf"))


def adjustment_factors(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """``(ticker, splice, factor)``: the first date on which both sides have a usable close, and new / old there."""
    old = stored.where(_positive(F.col("close"))).select("date", "ticker", F.col("close").alias("old"))
    new = updates.where(_positive(F.col("close"))).select("date", "ticker", F.col("close").alias("new"))
    first = F.min(F.struct("date", (F.col("new") / F.col("old")).alias("factor"))).alias("first")
    return (old.join(new, ["date", "ticker"]).groupBy("ticker").agg(first)
            .select("ticker", F.col("first.date").alias("splice"), "first.factor"))


def merge_readjusted(stored: DataFrame, updates: DataFrame, factors: DataFrame) -> DataFrame:
    """Updates replace or add whole rows; other rows before their ticker's splice are multiplied by its factor."""
    kept = stored.join(updates.select(*S.HISTORY_KEY), S.HISTORY_KEY, "left_anti").join(factors, "ticker", "left")
    scale = F.when(F.col("date") < F.col("splice"), F.col("factor")).otherwise(F.lit(1.0))
    columns = [(F.col(c) * scale).alias(c) if c in PRICES else F.col(c) for c in stored.columns]
    return kept.select(*columns).unionByName(updates.select(*stored.columns))


def readjust_history(table: ParquetTable, updates: DataFrame) -> None:
    """Merge updates into stored history and bring each ticker's older bars onto their price scale.

    Only months with updates, or with bars to rescale, are rewritten. A rerun finds equal
    closes at the splice, so its factor is one. The new months are complete before the
    first of them is swapped in: a run that stops earlier has changed nothing, and one
    that stops later is finished, not repeated, by the next.
    """
    part = table.layout.partition_column
    table.finish_pending()
    with persisted(without_null_keys(updates, S.HISTORY_KEY).select(*table.layout.columns)) as rows:
        months = table.layout.with_partition(rows).agg(F.min(part), F.max(part)).first()
        stored = table.read_stored().where(F.col(part).between(*months))
        with persisted(adjustment_factors(stored, rows)) as factors:
            rescaled = (table.read_stored().join(factors.where("factor <> 1"), "ticker")
                        .where(F.col("date") < F.col("splice")).select(part).distinct())
            merge_touched(table, rows, lambda old, new: merge_readjusted(old, new, factors), also=rescaled)


def session_calendar(history: DataFrame) -> DataFrame:
    """``(date, session, last)`` for every stored date.

    ``session`` counts the weekdays with a row of any ticker up to the date, ``last`` all
    of them. There is one row per calendar day at most, so one task numbers them.
    """
    days = history.select("date").distinct().withColumn("is_session", (F.weekday("date") < 5).cast("int"))
    so_far = Window.partitionBy(F.lit(0)).orderBy("date")
    return days.select("date", F.sum("is_session").over(so_far).alias("session"), "is_session",
                       F.sum("is_session").over(Window.partitionBy(F.lit(0))).alias("last"))


def history_gaps(history: DataFrame, listed: DataFrame) -> DataFrame:
    """Runs of sessions that listed tickers lack, as ranges to download again.

    A session is a weekday on which history has a row of any ticker; those after a
    ticker's first row count. ``listed`` holds distinct symbols in ``Ticker``. Sessions
    are numbered, and a gap is where a ticker's next number is not the following one, so
    no row is made for every ticker and session. Returns ``(ticker, first_missing,
    last_missing, n_sessions)``.
    """
    calendar = session_calendar(history)
    by_date = Window.partitionBy("ticker").orderBy("date")
    present = (history.select("ticker", "date").join(listed.select(F.col("Ticker").alias("ticker")), "ticker", "left_semi")
               .join(calendar, "date")
               .withColumn("is_first", F.row_number().over(by_date) == 1)
               .where((F.col("is_session") == 1) | F.col("is_first")))
    following = F.coalesce(F.lead("session").over(by_date), F.col("last") + 1)
    gaps = present.select("ticker", (F.col("session") + 1).alias("a"), (following - 1).alias("b")).where("a <= b")
    sessions = calendar.where("is_session = 1")
    return (gaps.join(sessions.select(F.col("session").alias("a"), F.col("date").alias("first_missing")), "a")
            .join(sessions.select(F.col("session").alias("b"), F.col("date").alias("last_missing")), "b")
            .select("ticker", "first_missing", "last_missing", (F.col("b") - F.col("a") + 1).alias("n_sessions")))


def history_overlays(history: DataFrame, averages: tuple[int, ...] = (50, 200), year_days: int = 365) -> DataFrame:
    """Moving averages and the one-year range at every usable close.

    ``ma_<n>`` is the mean of the latest ``n`` usable closes, null while there are fewer.
    ``high_1y`` and ``low_1y`` reach back ``year_days`` calendar days, both ends included.
    Rows without a usable close have no row and no place in an average. All overlays share
    one sort of each ticker's history.
    """
    usable = history.where(~is_missing(F.col("close"))).select("ticker", "date", "close")
    by_date = Window.partitionBy("ticker").orderBy("date")
    year = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(-year_days, 0)
    means = [F.when(F.row_number().over(by_date) >= n, F.avg("close").over(by_date.rowsBetween(1 - n, 0))).alias(f"ma_{n}")
             for n in averages]
    return usable.select("ticker", "date", "close", *means, F.max("close").over(year).alias("high_1y"),
                         F.min("close").over(year).alias("low_1y"))
