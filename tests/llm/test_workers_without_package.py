"""Tasks run where this package is not installed: their functions travel by value."""

import os
import subprocess
import sys
from pathlib import Path

import tickwise

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
from tickwise.llm import language_model, minhash, quality
docs = spark.createDataFrame([(i, f"one two three {{i % 2}}") for i in range(8)], "doc_id long, text string")
def importable(_):
    import importlib.util
    yield importlib.util.find_spec("tickwise") is not None
assert spark.sparkContext.parallelize([0], 1).mapPartitions(importable).collect() == [False]
assert language_model.score(docs, F.col("doc_id") > 1).count() == 8
model = quality.train(docs, docs.withColumn("label", F.col("doc_id") % 2))
assert docs.select(quality.quality(F.col("text"), model)).collect()
assert minhash.near_duplicates(docs).where("kept").count() == 2
"""


def test_operators_run_on_such_workers(tmp_path):
    root = str(Path(tickwise.__file__).resolve().parents[1])
    script = tmp_path / "job.py"
    script.write_text(SCRIPT.format(root=root))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=environment, check=True)
