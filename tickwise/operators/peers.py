"""Tickers whose daily returns move together.

Every pair of tickers is compared. Tickers are dealt to blocks, and a task correlates two
blocks by matrix products over the days of the range. A block's size is fixed, so more
tickers make more tasks, not larger ones, and each task hands on only the best peers it saw.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value

BLOCK_TICKERS = 1000
PEER_SCHEMA = "ticker string, peer string, correlation double, n_days long, billionths long"


def daily_returns(history: DataFrame, as_of: date, days: int) -> DataFrame:
    """``(ticker, date, change)``: each usable close over the one before it, less 1, in the ``days`` up to ``as_of``.

    The close before may be older than the range. Usable closes are finite and above zero.
    """
    close = F.col("close")
    usable = history.where((close > 0) & (close < float("inf")) & (F.col("date") <= F.lit(as_of)))
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    changes = usable.select("ticker", "date", (close / previous - 1).alias("change"))
    return changes.where((F.col("date") >= F.lit(as_of - timedelta(days=days))) & (F.col("change") < float("inf")))


def by_day(series: pa.Table, days: int) -> tuple[np.ndarray, np.ndarray]:
    """The changes of every ticker by day, less the ticker's median, and a 1 for every day that has one."""
    changes, known = np.zeros((2, len(series), days + 1))
    for row, (day, change) in enumerate(zip(series.column("days").to_pylist(), series.column("changes").to_pylist())):
        changes[row, day], known[row, day] = change - np.median(change), 1
    return changes, known


def unmoved(x: np.ndarray, known_x: np.ndarray, known_y: np.ndarray, common: np.ndarray, min_days: int) -> np.ndarray:
    """Whether the changes in a row of ``x`` are all equal on the days that it shares with each row of ``y``.

    Such a value fills ``min_days`` at least, so few rows have a candidate.
    """
    equal = np.zeros(common.shape, bool)
    for i, row in enumerate(x):
        values, counts = np.unique(row[known_x[i] > 0], return_counts=True)
        for value in values[counts >= min_days]:
            equal[i] |= known_y @ ((row == value) & (known_x[i] > 0)) == common[i]
    return equal


def correlations(x: np.ndarray, known_x: np.ndarray, y: np.ndarray, known_y: np.ndarray,
                 min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``x`` with each of ``y`` on their common days, and the number of these.

    Pairs that cannot be compared get minus infinity.
    """
    n = known_x @ known_y.T
    sum_x, sum_y = x @ known_y.T, known_x @ y.T
    squares_x, squares_y = n * ((x * x) @ known_y.T), n * (known_x @ (y * y).T)
    spread_x, spread_y = squares_x - sum_x ** 2, squares_y - sum_y ** 2
    comparable = ((n >= min_days) & ~unmoved(x, known_x, known_y, n, min_days)
                  & ~unmoved(y, known_y, known_x, n.T, min_days).T)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / (np.sqrt(spread_x) * np.sqrt(spread_y))
    # where a difference of large sums leaves few digits, the pair is worked out on its own
    for i, j in np.argwhere(comparable & ((spread_x < 1e-5 * squares_x) | (spread_y < 1e-5 * squares_y))):
        shared = (known_x[i] * known_y[j]) > 0
        found[i, j] = np.corrcoef(x[i, shared], y[j, shared])[0, 1]
    return np.where(comparable, np.clip(found, -1, 1), -np.inf), n


def best_peers(tickers: np.ndarray, peers: np.ndarray, found: np.ndarray, n: np.ndarray, top: int) -> pa.Table:
    """The ``top`` peers of every ticker; ``peers`` ascend, so that a stable sort leaves ties in order."""
    comparable = np.isfinite(found)
    billionths = np.rint(np.where(comparable, found, -2) * 1e9).astype(np.int64)
    order = np.argsort(-billionths, axis=1, kind="stable")[:, :top]
    rows = np.repeat(np.arange(len(tickers)), order.shape[1])
    keep = comparable[rows, order.ravel()]
    i, j = rows[keep], order.ravel()[keep]
    return pa.table({"ticker": pa.array(tickers[i], pa.string()), "peer": pa.array(peers[j], pa.string()),
                     "correlation": found[i, j], "n_days": n[i, j].astype(np.int64), "billionths": billionths[i, j]})


def compare_blocks(days: int, min_days: int, top: int):
    """Task function: the best peers that the tickers of two blocks find in the other one, or in their own."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("ticker")
        sides = [group.filter(pa.compute.equal(group.column("block"), group.column(end))) for end in ("low", "high")]
        (x, known_x), (y, known_y) = (by_day(side, days) for side in sides)
        names = [np.array(side.column("ticker").to_pylist(), object) for side in sides]
        found, n = correlations(x, known_x, y, known_y, min_days)
        if group.column("low")[0] == group.column("high")[0]:
            upper = np.triu(found, 1)  # either side of a pair gets the same figure
            np.copyto(found, upper + upper.T, where=np.isfinite(found))
            np.fill_diagonal(found, -np.inf)
            return best_peers(names[0], names[1], found, n, top)
        return pa.concat_tables([best_peers(names[0], names[1], found, n, top),
                                 best_peers(names[1], names[0], found.T, n.T, top)])
    return run


def return_peers(history: DataFrame, as_of: date, days: int = 365, min_days: int = 100, top: int = 5,
                 block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """For every ticker the ``top`` others whose daily returns correlate most with its own.

    Two tickers are compared on the dates up to ``days`` before ``as_of`` on which both have
    a return. They need ``min_days`` such dates, and neither's returns there may all be
    equal. Returns ``(ticker, rank, peer, correlation, n_days)``, the greatest correlation
    first. Those that agree to nine decimals rank by peer. A ticker without a comparable
    one has no row. The number of tickers is estimated first, to size the blocks.
    """
    ship_package_by_value()
    tickers = history.select(F.approx_count_distinct("ticker")).first()[0]
    blocks = max(1, -(-tickers // block_tickers))
    start = F.lit(as_of - timedelta(days=days))
    one_day = F.struct(F.datediff("date", start).alias("day"), "change")
    series = daily_returns(history, as_of, days).groupBy("ticker").agg(F.collect_list(one_day).alias("points"))
    series = series.where(F.size("points") >= min_days).select(
        "ticker", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).alias("block"),
        F.col("points.day").alias("days"), F.col("points.change").alias("changes"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("other")
    dealt = series.select("*", other).select("ticker", "block", "days", "changes", F.least("block", "other").alias("low"),
                                             F.greatest("block", "other").alias("high"))
    found = dealt.groupBy("low", "high").applyInArrow(compare_blocks(days, min_days, top), PEER_SCHEMA)
    ranked = Window.partitionBy("ticker").orderBy(F.desc("billionths"), "peer")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("ticker", "rank", "peer", "correlation", "n_days"))
