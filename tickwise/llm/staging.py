"""Tables that one run writes and reads back, in the cluster's shared folder.

They cut long lineages: a lost executor costs a reread, not a recomputation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.tables import new_run_folder


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """While the block runs, tasks hand rows to Python about ``size`` bytes at a time, or one by one if they are larger.

    For tables whose rows hold megabytes. Otherwise a task has all its rows in one batch,
    several times over: in Spark, outside its heap, and again in Python.
    """
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)


class Staging:
    """Numbered Parquet tables in one fresh folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_run_folder(spark, purpose)
        self.written = 0

    def new_path(self) -> str:
        self.written += 1
        return f"{self.folder}/{self.written:03d}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and return them read back. Rows of megabytes get pages of their own."""
        path = self.new_path()
        rows.write.option("parquet.page.size.row.check.min", 1).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
