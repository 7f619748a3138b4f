import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import ODD, documents
from tickwise.llm import token_files
from tickwise.llm.staging import Staging

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE) if os.path.exists(FILE) else None


@given(st.lists(st.integers(0, 2 ** 32 - 1) | st.integers(0, 9), max_size=300), st.integers(0, 300), st.integers(0, 300))
def test_any_range_of_ids_is_read_back(ids, start, stop):
    ids = np.array(ids * 40, np.uint32)
    payload = token_files.pack(ids)
    assert token_files.unpack(payload).tolist() == ids.tolist()
    assert token_files.unpack(payload, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer files")
@pytest.mark.parametrize("texts", [[], [*ODD, "Don't stop...", "J\u030c H\u0331x T\u0308 AW\u030a Y\u030a \u0130 I\u0307",
                                             "<|endoftext|> A<|EndOfText|>b", "ÉÅ"]])
def test_files_hold_the_ids_of_the_library(spark, texts):
    folder = Staging(spark, "token_files_test").new_path()
    token_files.write_ids(documents(spark, texts), folder, FILE, end_id=1)
    rows = token_files.read_documents(spark.read.schema(token_files.SEGMENT_SCHEMA).parquet(folder)).collect()
    library, start = Tokenizer.from_file(FILE), 0
    assert len(rows) == len(texts)
    for row, text in zip(sorted(rows), texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.fixture(scope="module")
def tokenizer():
    if not os.path.exists(FILE):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    with open(FILE, encoding="utf-8") as file:
        return token_files.WordTokenizer(file.read())


@given(st.lists(st.none() | st.text("aBs'.,!9 \n<|\u00c9\u030c\u03a3\u0130") | st.just("x.A<|endoftext|>B.y"), max_size=5))
def test_words_have_the_ids_of_the_whole_text(tokenizer, texts):
    ids, edges = tokenizer.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [
        LIBRARY.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_a_word_is_asked_once_whatever_follows_it(tokenizer):
    tokenizer.forget()
    for _ in range(2):
        tokenizer.encode(pa.array(["Rain, rain!", "RAIN."]))
    assert tokenizer.words.to_pylist() == [b"rain", b",", b"!", b"."]
