"""Small tables for the tests; all texts are made up."""

import numpy as np

SCHEMA = "doc_id long, text string, id long, fp string, line string, score string"


def documents(spark, texts, schema=SCHEMA):
    """Rows with ids from 0 and extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, 7, "x", "x", "x") for i, t in enumerate(texts)], schema)


def sentences(seed, n, words=30, vocabulary=400):
    rng = np.random.default_rng(seed)
    names = [f"{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}w{i}" for i in range(vocabulary)]
    return [" ".join(rng.choice(names, words)) for _ in range(n)]


ODD = [None, "", " \n\t ", "A", "a", "a", "É a", "x" * 300_000, "one two three four five six " * 2000]
