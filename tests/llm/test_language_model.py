import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, sentences
from tickwise.llm import language_model


def tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [None]


def test_base_scores_equal_a_plain_count(spark):
    texts = ODD + sentences(1, 60)
    got = {r.doc_id: r for r in language_model.score(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    counts = Counter(t for i, text in enumerate(texts) if i % 3 for t in tokens(text))
    n = sum(counts.values())
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (len(counts) + 1))) for t in tokens(text))
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(tokens(text)), n)
        assert got[i].n_known == sum(t in counts for t in tokens(text))
        assert got[i].score < 0


def test_word_order_helps_on_held_out_texts(spark):
    phrases = sentences(2, 40, words=8)
    texts = [" ".join(phrases[(i * 7 + j * j) % 40] for j in range(6)) for i in range(200)]
    scored = language_model.score(documents(spark, texts), F.col("doc_id") % 10 != 0).where("doc_id % 10 = 0")
    model, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.5 * base


def test_chances_of_the_next_word_add_up_to_one(spark):
    words = ["a", "b", "c"]
    texts = ["a b a b c", "b a c a", "c c a b"] * 20 + words
    scored = {r.doc_id: r.score for r in language_model.score(documents(spark, texts), F.col("doc_id") < 60).collect()}
    empty = language_model.score(documents(spark, texts[:60] + [""]), F.col("doc_id") < 60).where("doc_id = 60").first().score
    end_after = {w: 10 ** scored[60 + i] for i, w in enumerate(words)}
    assert 0 < 10 ** empty + sum(end_after.values()) < 1


def test_nothing_to_learn_from(spark):
    assert language_model.score(documents(spark, []), F.lit(True)).count() == 0
    rows = language_model.score(documents(spark, ["a b", None]), F.lit(None).cast("boolean")).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3] and all(r.n_known == 0 for r in rows)
