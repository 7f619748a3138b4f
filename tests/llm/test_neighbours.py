import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, id long, vector string"


def search(spark, vectors, k=5):
    rows = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA)
    return neighbours.search(rows, F.col("vec_id") % 10 == 0, k=k).collect()


def test_finds_what_brute_force_finds(spark):
    vectors = np.random.default_rng(3).normal(size=(2000, 24)).astype(np.float32)
    vectors[500:900] = vectors[500]  # many equal vectors: ties go to the smaller id
    got = {}
    for r in search(spark, enumerate(vectors.tolist())):
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q in range(0, 2000, 10):
        exact[q, q] = -np.inf
        best = np.lexsort((np.arange(2000), -np.round(exact[q], 9)))[:5]
        hits += len(set(best) & {v for v, _ in got[q].values()})
        assert all(abs(exact[q, v] - s) < 1e-9 for v, s in got[q].values())
    assert hits >= 0.99 * 1000


def test_unusable_vectors_take_no_part(spark):
    odd = [None, [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], []]
    good = [(10, [1.0, 0.0]), (11, [2.0, 0.0]), (12, [1.0, 1.0]), (13, [9.0, 9.0, 9.0])]
    rows = search(spark, [*good, *((20 + i, v) for i, v in enumerate(odd))])
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in rows] == [(10, 1, 11, 2.0), (10, 2, 12, 1.0)]


def test_empty_table(spark):
    assert search(spark, []) == []
