"""Tasks hold little at once, however much they are given."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import language_model, phrases, quality
from tickwise.llm.staging import BATCH_BYTES, Staging, small_batches


def test_quality_scores_need_little_memory():
    texts = pa.array(["Some words of a text that is made up for this test. " * 40] * 2000)
    tracemalloc.start()
    try:
        quality.scores(texts, np.zeros(1 << quality.TABLE_BITS, np.float32), 0.0)
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()


def test_large_rows_reach_python_one_at_a_time(spark):
    rows = Staging(spark, "large_rows").table(spark.range(0, 6, 1, 1).selectExpr("id", "repeat('x', 3000000) AS text"))

    def batch_sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    before = spark.conf.get(BATCH_BYTES)
    with small_batches(spark, 1 << 20):
        assert [r.n for r in rows.mapInArrow(batch_sizes, "n long").collect()] == [1] * 6
    assert spark.conf.get(BATCH_BYTES) == before


@pytest.mark.parametrize("operator", [language_model, phrases])
def test_blocks_of_texts_are_read_in_small_batches(spark, monkeypatch, operator):
    seen = []
    table = Staging.table

    def watched(self, rows):
        seen.append(int(spark.conf.get(BATCH_BYTES).rstrip("MBmb")))
        return table(self, rows)

    monkeypatch.setattr(Staging, "table", watched)
    docs = spark.createDataFrame([(i, "en", "one two three") for i in range(4)], "doc_id long, lang string, text string")
    result = language_model.score(docs, docs.doc_id > 0) if operator is language_model else phrases.collocations(docs, min_count=2)
    assert result.count() > 0
    assert set(seen[1:]) == {4 << 20}
