import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, sentences
from tickwise.llm import merkle, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, place string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Root, and for each leaf the digests of its siblings on the way up."""
    proofs, below, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for member in below[i]:
                    proofs[member] += [level[j] for j in run if j != i]
        below = [[m for i in run for m in below[i]] for run in runs]
        level = [digest(*(level[i] for i in run)) for run in runs]
    return level[0], proofs


def expected(rows):
    """``(doc_id, leaf, subroot, root, proof)`` of every row by building all trees whole."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(((r[0], leaf(*r[:5])) for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
              for s in sources]
    trees = [tree([d for _, d in g]) for g in groups]
    root, above = tree([top for top, _ in trees])
    return sorted((str(i), d, top, root, digest(*proof, *rest)) for g, (top, proofs), rest in zip(groups, trees, above)
                  for (i, d), proof in zip(g, proofs))


def made_up(sizes):
    texts = sentences(3, sum(sizes), words=4)
    sources = [s for s, n in zip([None, "b", "a", "é", "B"], sizes) for _ in range(n)]
    return [(i, s, "en", len(t), t, "x", "x") for i, (s, t) in enumerate(zip(sources, texts))]


@pytest.mark.parametrize("levels", [1, 2, 8])
@pytest.mark.parametrize("sizes", [[1], [4, 1, 9, 2, 28], [0, 100]])
def test_roots_and_witnesses_equal_trees_built_whole(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)
    rows = made_up(sizes)
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "source", "lang", "n_chars", "text"])
    got = got.withColumn("folded", merkle.folded_root(F.col("leaf"), F.struct(*got.columns))).collect()
    assert sorted((str(r.doc_id), r.leaf.hex(), r.subroot.hex(), r.root.hex(), digest(r.witness.hex()))
                  for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_odd_and_repeated_rows(spark):
    rows = [(i if i != 3 else None, "s" if i % 2 else None, None, None, t, "x", "x") for i, t in enumerate(ODD)] * 2
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "source", "lang", "n_chars", "text"]).collect()
    assert sorted((str(r.doc_id), r.leaf.hex(), r.subroot.hex(), r.root.hex(), digest(r.witness.hex()))
                  for r in got) == expected(rows)
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), ["text"]).count() == 0


def test_altered_texts_fail_verification(spark, tmp_path):
    rows = [(i, "s", "en", 1, t, "x", "x") for i, t in enumerate(["a\nb", "plain", None, "c\n\nd", "\n", "", "x\ny"])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.verified for r in queries.dataset_manifest(spark, str(tmp_path)).collect()}
    altered = [spark.range(1).select(F.crc32(F.lit(str(i)).cast("binary")) % 2).first()[0] == 0 for i in range(7)]
    assert got == {i: not (altered[i] and "\n" in (rows[i][4] or "")) for i in range(7)}
    assert len(set(got.values())) == 2
