"""The stages on a small made-up corpus."""

import corpus_pipeline
from tests.llm.rows import sentences
from tickwise.sources.tables import new_run_folder


def test_stages_drop_bad_and_repeated_documents(spark):
    good = sentences(21, 120)
    texts = [*good, good[5] + "\n" + sentences(22, 1)[0], *(t.replace(" ", "! ") for t in sentences(23, 60))]
    root = new_run_folder(spark, "pipeline_test")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i <= 120)) for i in range(0, len(texts), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    batches = corpus_pipeline.run(spark, root)
    assert sorted(r.doc_id for r in batches.collect()) == list(range(121))
    assert batches.where("doc_id = 120").first().length == 31  # its repeated line is gone


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d, e = sentences(24, 5, words=600)
    rows = [(None, a), (None, b), (4, c), (4, c), (None, c), (5, d), (6, d + " end"), (6, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, None), (b, None), (c, 4), (d, 5), (e, 6)])
