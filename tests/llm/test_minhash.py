import numpy as np
import pytest

from tests.llm.rows import ODD, documents, sentences
from tickwise.llm import minhash


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def groups(texts, size, percent):
    """The smallest linked id of every text, by comparing all pairs."""
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def variants(seed, n, base_texts, most):
    """Made-up near copies: each text with up to ``most`` of its words replaced."""
    rng = np.random.default_rng(seed)
    out = []
    for text in base_texts:
        for _ in range(n):
            words = text.split()
            for i in rng.choice(len(words), rng.integers(0, most), replace=False):
                words[i] = f"new{rng.integers(10_000)}"
            out.append(" ".join(words))
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    texts = [*ODD, "A b", "a B", "b", *variants(1, 25, sentences(2, 4, words=60), 12), *variants(3, 8, sentences(4, 5, words=7), 3)]
    got = {r.doc_id: r for r in minhash.near_duplicates(documents(spark, texts), shingle_words=size).collect()}
    assert [got[i].component_id for i in range(len(texts))] == groups(texts, size, 80)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t, size)) for t in texts]
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_members_that_miss_the_centre_are_linked_to_each_other(spark):
    """The first text is too far from the others, which are close to each other."""
    words = sentences(5, 1, words=200)[0].split()
    texts = [" ".join(words), *(" ".join([f"x{i}" for i in range(24)] + words[24:-1] + [last]) for last in "abcd")]
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1}


def test_repeated_rows_and_no_rows(spark):
    rows = documents(spark, ["one two three", "one two three", None])
    got = sorted((r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(rows.unionByName(rows)).collect())
    assert got == [(0, 0, True), (0, 0, True), (1, 0, False), (1, 0, False), (2, 2, True), (2, 2, True)]
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


def test_empty_bins_borrow_evenly():
    hashes = np.sort(np.random.default_rng(0).integers(0, 2 ** 63, 5).astype(np.uint64) * np.uint64(2))
    values, counts = np.unique(minhash.signature(hashes, minhash.borrowing_order()), return_counts=True)
    assert set(values) == set(hashes) and counts.min() > minhash.BINS / 5 / 2
