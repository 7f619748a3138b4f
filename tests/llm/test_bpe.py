import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer files")

# Made up for the test: white space, marks, scripts, long words and a spelled-out added token.
TEXTS = ["", " ", "a<|endoftext|>b", "don't I'S", "x" * 5000, "ab" * 300 + "the" * 100, "\x00\x1f\x85 a",
         "日本語 ٣٤ ½", "é \U0001F469‍\U0001F4BB", "  \n\n a\t\tb\r\n", "The the THE the"]


def test_ids_and_texts_equal_the_library(spark):
    library = Tokenizer.from_file(FILE)
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = rows.select("doc_id", bpe.encode(F.col("text"), FILE).alias("packed"))
    got = {r.doc_id: r for r in encoded.select("*", bpe.decode(F.col("packed"), FILE).alias("text")).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got[i].packed, "<u4").tolist() == ids
        assert got[i].text == library.decode(ids, skip_special_tokens=False)


def test_null_text_has_no_ids(spark):
    row = spark.createDataFrame([(None,)], "text string").select(bpe.encode(F.col("text"), FILE).alias("ids")).first()
    assert row.ids == b""


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(bpe.encode(F.col("text"), FILE)).count() == 0


def test_scanning_and_heap_merge_alike():
    vocabulary = bpe.Vocabulary(open(FILE, encoding="utf-8").read())
    for word in ["internationalization", "aaaaaaaaaaaaa", "Ġthethethe", "x"]:
        assert vocabulary.merge_short(word) == vocabulary.merge_long(word)
