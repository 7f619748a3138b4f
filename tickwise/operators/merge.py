"""Table writes: history and intraday upserts, forecast replacement, day-end purge.

The merge logic is a pure DataFrame function (``merge_*``) so it can be tested and
reused; ``upsert_*`` applies it to a stored table, reading and rewriting only the
partitions the updates touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import schemas as S
from tickwise.functions.bar_merge import KEEP_ON_MATCH, merge_batches, merge_intraday
from tickwise.sources.tables import ParquetTable, append_rows

ROWS_PER_FILE = 100_000


def merge_rows(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Updated keys take all values from the update; other rows stay."""
    kept = target.join(updates.select(*key), key, "left_anti")
    return kept.select(*target.columns).unionByName(updates.select(*target.columns))


def merge_history(target: DataFrame, updates: DataFrame) -> DataFrame:
    return merge_rows(target, updates, S.HISTORY_KEY)


def insert_missing(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows with a new key are added; stored rows stay, even with null values."""
    new = rows.join(target.select(*S.HISTORY_KEY), S.HISTORY_KEY, "left_anti")
    return target.unionByName(new.select(*target.columns))


def replace_forecasts(target: DataFrame, new: DataFrame) -> DataFrame:
    """Tickers with new forecasts lose all stored rows; the others keep theirs."""
    cols = [f.name for f in S.STOCK_ANALYSIS.fields]
    kept = target.join(new.select("ticker").distinct(), "ticker", "left_anti")
    return kept.select(*cols).unionByName(new.select(*cols))


def null_key_rows(df: DataFrame, key: list[str]) -> DataFrame:
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def without_null_keys(df: DataFrame, key: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def merge_touched(table: ParquetTable, updates: DataFrame, merge, also: DataFrame | None = None) -> None:
    """Rewrite only the partitions the updates touch with ``merge(stored, updates)``.

    ``also`` names further partitions to rewrite. The updates are read several times, so
    the caller keeps them persisted. The stored table is read from the smallest to the largest touched
    partition, and a semi join leaves out the untouched ones between them.
    """
    part = table.layout.partition_column
    table.finish_pending()
    keyed = table.layout.with_partition(updates)
    touched = keyed.select(part).distinct()
    if also is not None:
        touched = touched.union(also).distinct()
    smallest, largest = touched.agg(F.min(part), F.max(part)).first()
    if smallest is None:
        return
    stored = (table.read_stored().where(F.col(part).between(smallest, largest))
              .join(touched, part, "left_semi"))
    merged = merge(stored.select(*table.layout.columns), updates)
    table.overwrite_partitions(table.layout.with_partition(merged))


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, computed once while the block runs."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def upsert_history(table: ParquetTable, updates: DataFrame) -> None:
    """Merge deduplicated history updates into the stored table (touched months only).
    Empty updates leave the table unchanged."""
    with persisted(without_null_keys(updates, S.HISTORY_KEY).select(*table.layout.columns)) as rows:
        merge_touched(table, rows, merge_history)


def upsert_rows(table: ParquetTable, updates: DataFrame) -> None:
    """Merge updates into any stored table by its key; they are unique by it."""
    with persisted(updates.select(*table.layout.columns)) as rows:
        merge_touched(table, rows, lambda stored, new: merge_rows(stored, new, list(table.layout.key)))


def insert_history(table: ParquetTable, rows: DataFrame) -> None:
    """Add daily bars whose (date, ticker) history lacks; stored bars stay as they are."""
    with persisted(without_null_keys(rows, S.HISTORY_KEY).select(*table.layout.columns)) as new:
        merge_touched(table, new, insert_missing)


def upsert_intraday(table: ParquetTable, updates: DataFrame, keep: tuple[str, ...] = KEEP_ON_MATCH,
                    quarantine: str | None = None) -> int:
    """Merge window bars into the stored table (touched hours only).

    The updates are read several times, so the caller keeps them persisted.
    Updates with a null key are set aside (appended to ``quarantine`` when
    given) rather than written; returns how many there were.
    """
    fold_batches(table)
    good = without_null_keys(updates, S.REALTIME_KEY).select(*table.layout.columns)
    merge_touched(table, good, lambda stored, upd: merge_intraday(stored, upd, keep))
    rejected = null_key_rows(updates, S.REALTIME_KEY)
    n = rejected.count()
    if n and quarantine:
        append_rows(rejected, quarantine)
    return n


def upsert_intraday_batch(table: ParquetTable, updates: DataFrame, batch_id: int, quarantine: str | None = None) -> int:
    """Merge one micro-batch of window bars into the stored table, at a cost that depends on the batch alone.

    The batch is appended under its number and merged when the table is read, until
    ``fold_batches`` rewrites the hours. An empty batch writes nothing. Null keys are set
    aside as by ``upsert_intraday``. The caller keeps the updates persisted. Returns the
    number of rows appended.
    """
    null_key = F.col("window_start").isNull() | F.col("ticker").isNull()
    n, rejected = updates.agg(F.count("*"), F.count_if(null_key)).first()
    if n > rejected:
        files = -(-n // ROWS_PER_FILE)
        table.append_batch(without_null_keys(updates, S.REALTIME_KEY).coalesce(files), batch_id)
    if rejected and quarantine:
        append_rows(null_key_rows(updates, S.REALTIME_KEY), quarantine)
    return n - rejected


def fold_batches(table: ParquetTable) -> None:
    """Rewrite the partitions that appended batches touch, then let go of the batches.

    A fold that stopped halfway is repeated by the next one and changes nothing twice.
    """
    if table.has_batches():
        merge_touched(table, table.read_batches(), merge_batches)
        table.clear_batches()


def upsert_forecasts(table: ParquetTable, new: DataFrame) -> None:
    """Replace stored forecasts ticker by ticker; each ticker lives in one bucket
    partition, so its old rows and new rows are swapped together."""
    with persisted(new.select(*table.layout.columns)) as rows:
        merge_touched(table, rows, replace_forecasts)


def purge(table: ParquetTable) -> None:
    """Empty the table, keeping its columns and types."""
    table.truncate()


def purge_before(table: ParquetTable, cutoff: datetime) -> None:
    """Keep only rows whose window starts at or after ``cutoff``.

    Whole hours before it are dropped, and only the hour that holds it is rewritten;
    files of later hours stay untouched. A rerun changes nothing.
    """
    part = table.layout.partition_column
    table.finish_pending()
    fold_batches(table)
    cut_hour = int(cutoff.timestamp() // 3600)
    table.drop_partitions([r[0] for r in table.read_stored().where(F.col(part) < cut_hour).select(part).distinct().collect()])
    split = table.read_stored().where(F.col(part) == cut_hour)
    if not split.where(F.col("window_start") < F.lit(cutoff)).isEmpty():
        kept = split.where(F.col("window_start") >= F.lit(cutoff))
        if kept.isEmpty():
            table.drop_partitions([cut_hour])
        else:
            table.overwrite_partitions(kept)
