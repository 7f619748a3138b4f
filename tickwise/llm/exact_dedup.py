"""Exact duplicates against a persistent digest index.

The index is a table bucketed and sorted by digest, so a new batch is shuffled and
merged with it while the index itself is read in place. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.staging import Staging
from tickwise.llm.text import ascii_lower


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


class DigestIndex:
    """Texts seen so far: one row ``(digest, keep_id, group_size)`` per distinct text of
    each batch that first brought it.

    ``table`` names a table of the session's catalog; it is created on first use.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64):
        self.spark = spark
        self.table = table
        self.buckets = buckets
        if not spark.catalog.tableExists(table):
            self._append(spark.createDataFrame([], "digest string, keep_id long, group_size long"))

    def _append(self, entries: DataFrame) -> None:
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))  # one task, hence one file, for each bucket
        (entries.repartition(self.buckets, bucket).write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add the texts the index lacks and say for every row which one stays.

        Returns one row per input row: ``(<id_column>, keep_id, group_size, kept,
        text_sha256)``. Of equal texts in the batch the largest id stays, unless an
        earlier batch brought the text: then its row stays and all of these go.
        Adding a batch again, as after a failure, gives the same answer as before.
        ``group_size`` counts the equal rows of the batch that brought the text. Null and
        empty texts are equal. Rows repeated with the id that stays are all marked as
        kept; a null id stays only if the group has no other. Other columns are not read.
        """
        staging = Staging(self.spark, "exact_dedup")
        digests = staging.table(docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest")))
        batch = digests.groupBy("digest").agg(F.max("id").cast("long").alias("keep_id"), F.count("*").alias("group_size"))
        self._append(staging.table(batch.hint("merge").join(self.entries().hint("merge"), "digest", "left_anti")))
        # one row for each text; the rows of a much repeated text then meet it in several tasks
        answers = staging.table(batch.select("digest").hint("merge").join(self.entries().hint("merge"), "digest"))
        return digests.join(answers, "digest").select(
            F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"))
