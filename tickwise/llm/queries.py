"""The corpus operators applied to a folder of tables.

Every function takes the session and the folder holding ``<table>.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (bpe, exact_dedup, language_model, licenses, line_dedup, merkle, minhash, neighbours,
                          packing, phrases, quality, simhash, token_files)
from tickwise.llm.staging import Staging


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None, name: str) -> str:
    """A tokenizer file in ``folder``, which defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_fold(id_column: str, folds: int) -> Column:
    """A fixed fold of every id: the checksum of its digits."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    fold = id_fold("doc_id", 10)
    scored = language_model.score(table(spark, root, "documents"), learn=fold != 0)
    return scored.withColumn("held_out", F.coalesce(fold == 0, F.lit(False)))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or contains."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def length_batches(spark: SparkSession, root: str) -> DataFrame:
    """Padded length and training batch of every document."""
    return packing.batches(table(spark, root, "documents"), packing.word_count(F.col("text")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document as learned from the labels of two thirds of the ids."""
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    fold = id_fold("doc_id", 3)
    model = quality.train(documents, labels.where(fold != 1), label_column="quality")
    score = quality.quality(F.col("text"), model)
    scored = documents.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return neighbours.search(table(spark, root, "embeddings"), is_query=F.col("vec_id") % 20 == 0)


def token_id_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Place, size and checksum of every document's token ids, read back from the files written."""
    folder = Staging(spark, "token_files").new_path()
    token_files.write_ids(table(spark, root, "documents"), folder, tokenizer_path(tokenizers, "word_bpe_49k.json"), end_id=1)
    return token_files.read_documents(spark.read.schema(token_files.SEGMENT_SCHEMA).parquet(folder))


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    vocabulary = tokenizer_path(tokenizers, "byte_bpe_50k.json")
    encoded = table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    decoded = bpe.decode(F.col("ids"), vocabulary).cast("binary")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which row stays of every group of equal texts, through a fresh digest index."""
    index = exact_dedup.DigestIndex(spark, f"digest_index_{uuid.uuid4().hex}")
    return index.add(table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that every document loses because an earlier one nearly equals them."""
    return line_dedup.repeated_lines(table(spark, root, "documents"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether an altered copy still passes.

    Half of the documents are altered for the test: their texts lose all line breaks.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.when(id_fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    received = merkle.field_digest(*map(F.col, columns[:-1]), altered)
    rows = merkle.manifest(table(spark, root, "documents"), columns, keep={"received": received})
    checked = rows.withColumn("folded", merkle.folded_root(F.col("received"), F.struct(*rows.columns)))

    def digits(digest: str) -> Column:
        return F.lower(F.hex(digest))

    return checked.select("doc_id", *[digits(c).alias(c) for c in ("leaf", "subroot", "root")],
                          F.sha2(digits("witness").cast("binary"), 256).alias("proof_sha256"),
                          digits("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by the similarity of word pairs, and which one of it stays."""
    return minhash.near_duplicates(table(spark, root, "documents"), shingle_words=2)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words belong together."""
    return phrases.collocations(table(spark, root, "documents"))
