"""From raw documents to training batches, in four stages.

Low-quality documents go; of nearly equal lines, and then of nearly equal documents,
one stays; what is left is batched by length. Every stage reads the Parquet table
that the one before it wrote, so a lost executor costs a reread at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import line_dedup, packing, quality, simhash
from tickwise.llm.queries import table
from tickwise.llm.staging import Staging


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, does not reject.

    Null texts are judged as empty ones; equal rows share their fate.
    """
    model = quality.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), label_column="quality")
    return docs.where(quality.quality(F.col("text"), model) >= 0.5)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that nearly equal an earlier one.

    Null texts stay null, and a text that loses every line becomes empty; no row goes.
    """
    return line_dedup.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id.

    Ids may be null or repeated, so every row gets a number of its own, which is written
    down to stay the same. Rows with an id come before those without. Null, empty and
    blank texts are near duplicates of each other.
    """
    numbered = Staging(spark, "distinct_documents").table(
        docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(numbered.select(place.alias("place"), "doc.text"), id_column="place")
    kept = groups.where("place.row = component_id.row").select("place.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Padded length and batch of every document; null and empty texts have no words, repeated rows count each."""
    return packing.batches(docs, packing.word_count(F.col("text")))


STAGES = [
    ("quality", good_documents),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("batches", training_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    staging = Staging(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staging.table(stage(spark, docs, sf_dir))
    return docs
