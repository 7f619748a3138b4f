import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import ODD
from tickwise.llm import phrases

SCHEMA = "lang string, text string, phrase string, n long, key long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows):
    """Occurrences of every phrase of up to five words, and the words, of each language."""
    counts, sizes = {}, Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang or "und", Counter()).update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, sizes


def expected(rows, min_count, top):
    counts, sizes = counted(rows)
    out = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inner = {q[i:i + size] for q in found for size in range(2, len(q)) for i in range(len(q) - size + 1)
                 if f[q] >= f[q[i:i + size]]}
        scored = []
        for p in found:
            if p not in inner:
                score, _, l, r = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(seed, n):
    """Texts of few words, so that phrases repeat, with marks, odd gaps and letters outside ASCII."""
    rng = np.random.default_rng(seed)
    words = ["the", "The", "old", "harbour", "café", "CAFÉ", "of", "is", "x.", "a,b", "new\nline", "deep sea", "tab\tgap"]
    weights = 1 / np.arange(1, len(words) + 1)
    return [(["en", "fr", None, "und"][i % 4], "  ".join(rng.choice(words, rng.integers(0, 40), p=weights / weights.sum())))
            for i in range(n)]


@pytest.mark.parametrize(("min_count", "shards", "top"), [(5, 8, 2000), (12, 3, 20), (1, 1, 50)])
def test_phrases_equal_a_plain_count(spark, min_count, shards, top):
    rows = made_up(min_count, 200) + [("en", t) for t in ODD]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(7)
    got = phrases.collocations(docs, min_count=min_count, shards=shards, top=top)
    assert sorted(map(tuple, got.collect())) == expected(rows, min_count, top)


def test_counts_stay_exact_when_the_bit_map_is_full(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MAP_BITS", 64)
    rows = made_up(1, 80)
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    assert sorted(map(tuple, phrases.collocations(docs, min_count=4).collect())) == expected(rows, 4, 2000)


def test_scores_pass_64_bits(spark):
    big = 4_000_000_000_000
    row = spark.createDataFrame([(big, big, big - 1, 3 * big)], "a long, n long, l long, r long")
    assert row.select(phrases.cut_score(row.a, row.n, row.l, row.r)).first()[0] == 1000 * big * big // ((big - 1) * 3 * big)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
