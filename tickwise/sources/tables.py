"""Stored tables as partitioned Parquet folders.

Each table has a layout: its schema, its key and one derived partition column that
keeps merges local:

* ``stock_history`` by ``month`` (yyyymm of ``date``): a nightly load touches one month;
* ``stock_realtime`` by ``window_hour`` (epoch hour of ``window_start``): a stream
  batch touches the current hours and the day-end purge drops whole hours;
* ``stock_analysis`` by ``bucket`` (hash of ``ticker``): a ticker's forecasts live in
  exactly one partition, so replacing them swaps that partition as a unit.

Merges never overwrite a folder they are reading: the merged partitions are staged
in a folder made for the run, then swapped in with dynamic partition overwrite.

A stream appends its small batches of bars beside the intraday table instead of rewriting
hours for each; ``read`` shows them merged, and they are folded in now and then.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas as S
from tickwise.functions.bar_merge import merge_batches

ANALYSIS_BUCKETS = 16


@dataclass(frozen=True)
class Layout:
    schema: T.StructType
    key: tuple[str, ...]
    partition_column: str
    partition_type: T.DataType
    partition_of: Callable[[], Column]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_partition(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).withColumn(self.partition_column, self.partition_of())

    def stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(self.partition_column, self.partition_type)])


HISTORY = Layout(
    S.STOCK_HISTORY, tuple(S.HISTORY_KEY), "month", T.IntegerType(),
    lambda: (F.year("date") * 100 + F.month("date")).cast("int"),
)
REALTIME = Layout(
    S.STOCK_REALTIME, tuple(S.REALTIME_KEY), "window_hour", T.LongType(),
    lambda: F.floor(F.unix_seconds(F.col("window_start")) / F.lit(3600)).cast("long"),
)
ANALYSIS = Layout(
    S.STOCK_ANALYSIS, tuple(S.ANALYSIS_KEY), "bucket", T.IntegerType(),
    lambda: F.pmod(F.xxhash64("ticker"), F.lit(ANALYSIS_BUCKETS)).cast("int"),
)

CANDLES = Layout(
    S.CANDLES, ("ticker", "candle_start"), "month", T.IntegerType(),
    lambda: (F.year("candle_start") * 100 + F.month("candle_start")).cast("int"),
)


def read_given(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Only a single-machine session (``local`` master) without the setting gets a
    fresh folder of its own; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; tickwise needs a shared folder for tables "
                               "and checkpoints")
        root = tempfile.mkdtemp(prefix="tickwise-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{scratch_root(spark)}/tickwise/{purpose}/{uuid.uuid4().hex}"


class ParquetTable:
    """A stored table: a partitioned Parquet folder with a fixed layout."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout

    def read_stored(self) -> DataFrame:
        """Rows with the partition column, for pruned reads."""
        return self.spark.read.schema(self.layout.stored_schema()).parquet(self.path)

    def read(self) -> DataFrame:
        stored = self.read_stored().select(*self.layout.columns)
        return merge_batches(stored, self.read_batches()) if self.has_batches() else stored

    @property
    def _batches(self) -> str:
        return f"{self.path}_batches"

    def has_batches(self) -> bool:
        """Whether a stream appended bars since the last fold."""
        return path_exists(self.spark, self._batches) and not self.read_batches().isEmpty()

    def read_batches(self) -> DataFrame:
        """The appended bars with their ``batch_id``."""
        schema = T.StructType([*self.layout.schema.fields, T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(schema).parquet(self._batches)

    def append_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Add a batch of bars, unique by key, in place of any of the same number."""
        (updates.select(*self.layout.columns, F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self._batches))

    def clear_batches(self) -> None:
        if self.has_batches():
            schema = self.read_batches().schema
            self.spark.createDataFrame([], schema).write.mode("overwrite").partitionBy("batch_id").parquet(self._batches)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def _balanced(self, rows_with_partition: DataFrame) -> DataFrame:
        """Group rows by partition value for the write. The rebalance hint lets
        adaptive execution split a large partition value over several tasks and
        merge small ones, so each folder gets few, well-sized files."""
        return rows_with_partition.hint("rebalance", self.layout.partition_column)

    def create(self, rows: DataFrame) -> ParquetTable:
        """Write the table from scratch (replacing any earlier content at the path)."""
        self.finish_pending()
        self.clear_batches()
        (self._balanced(self.layout.with_partition(rows))
         .write.mode("overwrite").partitionBy(self.layout.partition_column).parquet(self.path))
        return self

    def overwrite_partitions(self, rows_with_partition: DataFrame) -> None:
        """Swap in the partitions present in ``rows_with_partition``; others stay.

        The rows may be derived from this table. They are first written whole to a
        pending table beside this one, so a job that stops while partitions are being
        swapped loses nothing: ``finish_pending`` swaps them again. Until then a reader
        may miss a partition.
        """
        part = self.layout.partition_column
        (self._balanced(rows_with_partition.select(*self.layout.columns, part))
         .write.mode("overwrite").partitionBy(part).parquet(self._pending))
        self.finish_pending()

    @property
    def _pending(self) -> str:
        return f"{self.path}_pending"

    def finish_pending(self) -> None:
        """Swap in the partitions that a merge wrote in full; run before each merge."""
        if not path_exists(self.spark, f"{self._pending}/_SUCCESS"):
            return
        schema, part = self.layout.stored_schema(), self.layout.partition_column
        (self._balanced(self.spark.read.schema(schema).parquet(self._pending))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(self.path))
        self.spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(part).parquet(self._pending)

    def drop_partitions(self, values: list[int]) -> None:
        """Drop whole partitions; the others are not read or written.

        The folder is entered in the session's catalog for the time of the call, and each
        partition is overwritten there with no rows.
        """
        name, part = f"drop_{uuid.uuid4().hex}", self.layout.partition_column
        if not values:
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.layout.stored_schema())
        no_values = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.layout.schema)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({part}) LOCATION '{self.path}'")
        try:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            for value in values:
                self.spark.sql(f"INSERT OVERWRITE {name} PARTITION ({part} = {value}) SELECT {no_values} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # an external table: its files stay

    def truncate(self) -> None:
        """Remove every row, keeping the table and its schema."""
        self.finish_pending()
        self.clear_batches()
        empty = self.spark.createDataFrame([], self.layout.stored_schema())
        empty.write.mode("overwrite").partitionBy(self.layout.partition_column).parquet(self.path)


def history_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, HISTORY)


def realtime_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, REALTIME)


def analysis_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, ANALYSIS)


def candle_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, CANDLES)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet folder (quarantine and reject tables)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
