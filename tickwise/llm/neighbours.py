"""Nearest neighbours by inner product through randomly rotated one-bit codes.

A vector, less the mean of its part of the table, is rotated at random into more
dimensions, of which only the signs are kept (Gao and Long, "RaBitQ", 2024). Packed
signs and two correction scalars estimate its inner product with any query, with a
bound on the error. Only vectors whose bound reaches a query's best ones are measured
exactly.

Queries and vectors are dealt to parts of bounded size, and every pair of parts is
one small unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.staging import Staging

VECTORS_PER_PART = 8192
QUERIES_PER_PART = 1024
QUERIES_AT_ONCE = 128
#: Standard deviations of an estimate that its error bound covers.
CERTAINTY = 3.0


def rotation(dimensions: int, bits: int, seed: int = 5) -> np.ndarray:
    """Random orthonormal directions: ``bits`` rows, ``dimensions`` columns."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(max(bits, dimensions), dimensions)))[0]


def encode(vectors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, and for each vector the factor and the error bound of its estimates for unit queries."""
    rotated = vectors @ turned.T
    length = np.linalg.norm(rotated, axis=1)
    bits = len(turned)
    kept = np.abs(rotated).sum(axis=1) / np.sqrt(bits) / np.maximum(length, 1e-300)  # how well the signs point its way
    kept = np.where(length > 0, kept, 1)
    error = length * np.sqrt(np.maximum(1 - kept ** 2, 0)) / kept * CERTAINTY / np.sqrt(bits - 1)
    return np.packbits(rotated > 0, axis=1), length / kept / np.sqrt(bits), error


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, mean: np.ndarray,
            codes: np.ndarray, factor: np.ndarray, error: np.ndarray, turned: np.ndarray,
            k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(query ids, vector ids, scores)`` of each query's ``k`` nearest vectors of one part."""
    signs = np.unpackbits(codes, axis=1, count=len(turned)).astype(np.float32) * 2 - 1
    for i in range(0, len(queries), QUERIES_AT_ONCE):
        some, some_ids = queries[i:i + QUERIES_AT_ONCE], query_ids[i:i + QUERIES_AT_ONCE]
        estimate = ((some @ turned.T).astype(np.float32) @ signs.T) * factor + (some @ mean)[:, None]
        bound = np.linalg.norm(some, axis=1)[:, None] * error
        own = some_ids[:, None] == ids
        lowest = np.where(own, -np.inf, estimate - bound)
        if len(ids) > k:
            reached = np.partition(lowest, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            reached = np.full(len(some), -np.inf)
        query, vector = np.nonzero((estimate + bound >= reached[:, None]) & ~own)
        exact = np.einsum("ij,ij->i", some[query], vectors[vector])
        order = np.lexsort((ids[vector], -exact, query))
        query, vector, exact = query[order], vector[order], exact[order]
        first = np.searchsorted(query, np.arange(len(some)))
        best = np.arange(len(query)) - first[query] < k
        yield some_ids[query[best]], ids[vector[best]], exact[best]


def usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def numbers(n: int) -> Column:
    """The part numbers from 0 to ``n - 1``."""
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def parts(rows: DataFrame, per_part: int, bits: int) -> tuple[DataFrame, int]:
    """Rows ``(id, vector)`` in parts, with codes; parts of vectors of another dimension lie apart."""
    n = rows.count() // per_part + 1

    def pack(group: pa.Table) -> pa.Table:
        vectors = np.array(group.column("vector").to_pylist(), np.float64)
        mean = vectors.mean(axis=0)
        codes, factor, error = encode(vectors - mean, rotation(vectors.shape[1], bits))
        row = {"ids": group.column("id").to_numpy().astype(np.int64), "vectors": vectors, "mean": mean, "codes": codes,
               "factor": factor, "error": error}
        return pa.table({"size": [vectors.shape[1]], "part": [group.column("part")[0].as_py()]}
                        | {name: [values.tobytes()] for name, values in row.items()})

    dealt = rows.select("id", F.col("vector").cast("array<double>").alias("vector"), F.size("vector").cast("long").alias("size"),
                        F.pmod(F.xxhash64("id", "vector"), F.lit(n)).alias("part"))
    return dealt.groupBy("size", "part").applyInArrow(
        pack, "size long, part long, ids binary, vectors binary, mean binary, codes binary, factor binary, error binary"), n


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
           bits: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, its own id left out.

    Queries are the rows for which ``is_query`` is true. Returns ``(query_id, rank,
    <id_column>, score)``, ranked from 1, ties to the smaller id; ``score`` is the inner
    product of the original vectors in double precision. Fewer candidates than ``k``
    are all returned.

    Vectors that are null, zero or hold null or non-finite components take no part, nor
    do rows with a null id. Only vectors of a query's dimension are its candidates. Of
    rows that repeat a query's id the largest vector is searched; repeated candidates
    are all returned. Other columns of ``vectors`` are not read.
    """
    ship_package_by_value()
    staging = Staging(vectors.sparkSession, "neighbours")
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("q"))
    rows = named.where(F.col("id").isNotNull() & usable(F.col("vector")))
    coded, n_parts = parts(rows.select("id", "vector"), VECTORS_PER_PART, bits)
    asked, n_asked = parts(rows.where("q").groupBy("id").agg(F.max("vector").alias("vector")), QUERIES_PER_PART, bits)
    coded = staging.table(coded).withColumn("query_part", F.explode(numbers(n_asked)))
    asked = staging.table(asked.select("size", F.col("part").alias("query_part"), F.col("ids").alias("query_ids"),
                                       F.col("vectors").alias("queries")))
    asked = asked.withColumn("part", F.explode(numbers(n_parts)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                d = row["size"]
                turned = rotation(d, bits)
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                floats = {c: np.frombuffer(row[c]) for c in ("vectors", "queries", "mean", "factor", "error")}
                for found in nearest(floats["queries"].reshape(-1, d), query_ids, floats["vectors"].reshape(-1, d), ids,
                                     floats["mean"], np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1),
                                     floats["factor"], floats["error"], turned, k):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    found = coded.join(asked, ["size", "query_part", "part"]).mapInArrow(measure, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_column), "score"))
