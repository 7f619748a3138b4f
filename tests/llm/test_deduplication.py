import uuid

import numpy as np
import pytest

from tests.llm.rows import ODD, documents, sentences
from tickwise.llm import exact_dedup, line_dedup, simhash


def new_index(spark):
    return exact_dedup.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=4)


def test_exact_copies_keep_the_largest_id(spark):
    texts = [*ODD, "A B", "a b", "a  b"]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    index = new_index(spark)
    got = {r.doc_id: r for r in index.add(documents(spark, texts)).collect()}
    for members in groups.values():
        for i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(members), len(members), i == max(members))
    assert {r.doc_id: r for r in index.add(documents(spark, texts)).collect()} == got
    again = index.add(documents(spark, ["a b", "new"])).collect()
    assert {r.doc_id: r.kept for r in again} == {0: False, 1: True}


def test_all_linked_fingerprints_are_found(spark):
    rng = np.random.default_rng(5)
    start = rng.integers(0, 2 ** 63, 60)
    values = {int(v) ^ sum(1 << int(b) for b in rng.choice(63, n, replace=False)) for v in start for n in range(7)}
    rows = spark.createDataFrame([(v,) for v in values], "fp long")
    got = {(r.a, r.b) for r in simhash.linked_fingerprints(rows, 4).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4}


def test_keys_of_fingerprints_are_not_broadcast(spark, capsys):
    simhash.linked_fingerprints(spark.range(9).withColumnRenamed("id", "fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copies_share_a_group(spark):
    text = sentences(6, 1, words=600)[0]
    texts = [text, text.upper(), text + " end", None, "", " ", *sentences(7, 3, words=200)]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(9)] == [0, 0, 0, 3, 3, 3, 6, 7, 8]


def test_one_of_each_group_of_lines_stays(spark):
    a, b, c = sentences(8, 3, words=25)
    texts = [f"{a}\n{b}", f"{c}\n\n{a}.", f"{a} x\n{b}\n{b}", None, "", a.replace("w1", "w2", 1)]
    got = {r.doc_id: (r.n_lines, r.removed) for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (2, []), 1: (3, [2]), 2: (3, [0, 1, 2]), 3: (0, []), 4: (1, []), 5: (1, [0])}
    kept = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert [kept[i].text for i in range(6)] == [texts[0], f"{c}\n", "", None, "", ""] and kept[0].line == "x"


def test_lines_that_differ_in_one_word_are_linked(spark):
    line = "The harbour office opens at nine and sells maps, tide tables and permits for the northern bays."
    texts = [line, line.replace("maps", "rope"), line.replace("nine and sells maps", "noon but lends rope")]
    got = {r.doc_id: r.removed for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: [], 1: [0], 2: []}


@pytest.mark.parametrize("operator", [simhash.near_duplicates, line_dedup.repeated_lines])
def test_odd_and_missing_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    rows = documents(spark, ODD)
    assert operator(rows.unionByName(rows)).count() == 2 * len(ODD)


def test_groups_of_lines_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(12)
    lines = []
    for start in sentences(13, 12, words=20):
        for _ in range(40):  # a random walk away from the first line, so that the ends of a group are not similar
            start = " ".join("z" + str(rng.integers(99)) if rng.random() < 0.03 else w for w in start.split())
            lines.append(start)
    sets = [{t[i:i + 5] for i in range(len(t) - 4)} for t in lines]
    group = list(range(len(lines)))
    linked = [(a, b) for b in range(len(lines)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in linked:
        group = [group[a] if g == group[b] else g for g in group]
    got = {r.doc_id: not r.removed for r in line_dedup.repeated_lines(documents(spark, lines)).collect()}
    wrong = sum(got[i] != (group.index(group[i]) == i) for i in range(len(lines)))
    assert len(linked) > 1000 and wrong <= len(lines) // 100
