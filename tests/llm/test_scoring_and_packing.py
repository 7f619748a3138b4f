import itertools

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, sentences
from tickwise.llm import licenses, packing, quality


def test_classifier_on_held_out_texts(spark):
    good, bad = sentences(9, 150), [t.replace(" ", "! ") for t in sentences(10, 150)]
    model = quality.fit(good[:100] + bad[:100], [1] * 100 + [0] * 100)
    rows = documents(spark, good[100:] + bad[100:] + ODD).select("doc_id", quality.quality(F.col("text"), model).alias("p"))
    p = {r.doc_id: r.p for r in rows.collect()}
    assert np.mean([(p[i] >= 0.5) == (i < 50) for i in range(100)]) >= 0.95
    assert all(0 <= v <= 1 for v in p.values()) and len(p) == 100 + len(ODD)


def test_classifier_without_labels(spark):
    docs = documents(spark, [])
    assert quality.train(docs, docs.withColumn("label", F.lit(1)))[1] == 0


def test_copies_do_not_crowd_out_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda texts, labels: sorted(texts))
    others = sentences(14, 20)
    for copied in sentences(15, 5):
        docs = documents(spark, [copied] * 200 + others)
        assert quality.train(docs, docs.withColumn("label", F.lit(1)), max_texts=21) == sorted([copied, *others])


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(11)
    lengths = np.unique(rng.integers(1, 90, 12))
    counts = rng.integers(1, 20, len(lengths))

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths.tolist(), counts.tolist()))

    best = min(padding((*c, lengths[-1])) for c in itertools.combinations(lengths[:-1].tolist(), 3))
    assert padding(packing.best_boundaries(lengths, counts, lengths * counts, 4)) == best


def test_long_documents_are_told_apart_by_one_token(spark):
    rows = packing.batches(documents(spark, ["x"] * 20), 1000 + F.col("doc_id") % 2, buckets=2).collect()
    assert len(rows) == 20 and all(r.padded_length == r.length for r in rows)


def test_batches_keep_the_budget(spark):
    texts = ODD + sentences(12, 200, words=20) + sentences(13, 50, words=90)
    rows = packing.batches(documents(spark, texts), packing.word_count(F.col("text")), buckets=4, token_budget=1000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.length == len((texts[r.doc_id] or "").split()) + 1 <= r.padded_length for r in rows)
    for key, members in itertools.groupby(sorted(rows, key=lambda r: (r.padded_length, r.batch)), lambda r: (r.padded_length, r.batch)):
        assert len(list(members)) <= max(1000 // key[0], 1)
    assert packing.batches(documents(spark, []), F.lit(1)).count() == 0


def test_licences_in_any_passage(spark):
    apache = licenses.TEMPLATES["Apache-2.0"][1]
    texts = [*ODD, f"Hello there.\n{apache.upper()}\nBye.", "text\nReleased under the MIT License.", "a licence to cook"]
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    n = len(ODD)
    assert (found.pop(n), found.pop(n + 1)) == (["Apache-2.0"], ["MIT"]) and not any(found.values())
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
