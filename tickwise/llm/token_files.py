"""Token ids of a corpus in compact binary segments, in document order.

A segment holds whole documents, and its ids lie in blocks by patched frame of
reference: the block's smallest id is subtracted, the rest is packed at a width that
fits most of them, and the few larger ones are kept in an exception list. An index of
block starts lets a reader unpack any range of ids without the blocks before it.

Segments are rows of a Parquet table, so Spark's commit keeps the output whole when
tasks are retried, on any file system.

Segment payload, little-endian: id count (u8), then the start of every block and the
end of the last one (u8 each), then the blocks. Block: smallest id (u4), packed width
(u1), exception count (u2), packed ids, exception places (u2 each), exceptions (u4 each).
"""

from __future__ import annotations

import string
import struct
import sys
import zlib
from collections.abc import Iterator
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.hashing import IS_SPACE, LOWER, rows_of, slices, utf8, word_spans

BLOCK = 4096
SHARE_PACKED = 95
SEGMENT = 1 << 20
BYTES_AT_ONCE = 1 << 22
WORDS_AT_ONCE = 10_000
BETWEEN_WORDS = "\n\n"
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
KNOWN_BYTES = 96 << 20
HEADER = "<IBH"
HEADER_SIZE = struct.calcsize(HEADER)

SEGMENT_SCHEMA = "part int, before long, doc_id array<long>, n_tokens array<long>, payload binary"


def pack_block(ids: np.ndarray) -> bytes:
    """One block of unsigned 32-bit ids."""
    least = ids.min()
    rest = ids - least
    lengths = np.frexp(rest.astype(np.float64))[1]
    width = int(np.percentile(lengths, SHARE_PACKED, method="inverted_cdf"))
    places = np.flatnonzero(lengths > width)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    return b"".join((struct.pack(HEADER, least, width, len(places)), np.packbits(bits).tobytes(),
                     places.astype("<u2").tobytes(), rest[places].astype("<u4").tobytes()))


def unpack_block(block: memoryview, count: int) -> np.ndarray:
    least, width, n_exceptions = struct.unpack_from(HEADER, block)
    size = (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(block, np.uint8, size, HEADER_SIZE)
    bits[:, 32 - width:] = np.unpackbits(packed, count=count * width).reshape(count, width)
    ids = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    places = np.frombuffer(block, "<u2", n_exceptions, HEADER_SIZE + size)
    ids[places] = np.frombuffer(block, "<u4", n_exceptions, HEADER_SIZE + size + 2 * n_exceptions)
    return ids + np.uint32(least)


def pack(ids: np.ndarray) -> bytes:
    """A segment payload of unsigned 32-bit ids; no ids give a payload without blocks."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    first = 8 * (len(blocks) + 2)
    starts = first + np.cumsum([0, *map(len, blocks)])
    return b"".join((np.array([len(ids), *starts], "<u8").tobytes(), *blocks))


def unpack(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; only the blocks that hold them are unpacked."""
    view = memoryview(payload)
    total = int.from_bytes(view[:8], "little")
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    first, last = start // BLOCK, (stop - 1) // BLOCK
    starts = np.frombuffer(view, "<u8", last - first + 2, 8 * (first + 1)).tolist()
    blocks = [unpack_block(view[a:b], min(BLOCK, total - i * BLOCK))
              for i, a, b in zip(range(first, last + 1), starts, starts[1:])]
    return np.concatenate(blocks)[start - first * BLOCK:stop - first * BLOCK]


class WordTokenizer:
    """A lower-casing tokenizer of the library that drops white space, asked once for each distinct word.

    Such a tokenizer treats the parts between ASCII white space alike wherever they
    stand, so the ids of a text are those of its parts in a row. It also parts letters
    from the punctuation after them, which therefore begins a word of its own here.
    Words of ASCII letters are lower-cased beforehand, so that fewer are distinct.
    Others are left to the library, which composes accents first. Added tokens are found
    before all that; texts that may hold one keep their case and are parted at white
    space alone.

    The library is asked for many words in one text, as an answer of its own for each
    costs more than its ids. A token added for it parts the words. It consists of white
    space, so no word holds it.
    """

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.add_special_tokens([AddedToken(BETWEEN_WORDS, normalized=False)])
        self.between = self.library.token_to_id(BETWEEN_WORDS)
        self.forget()

    def forget(self) -> None:
        """Start with no known words. The ids of word ``i`` lie from ``edges[i]`` to ``edges[i + 1]``."""
        self.words = pa.array([], pa.large_binary())
        self.ids, self.edges = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    @classmethod
    def of_worker(cls, tokenizer_json: str) -> WordTokenizer:
        """The tokenizer that all tasks of this Python process share, with the words it knows.

        Functions travel to tasks by value, so what is to outlast a task is kept in a
        module that exists in the process alone.
        """
        process = sys.modules.setdefault("tickwise_process", ModuleType("tickwise_process"))
        kept = getattr(process, "tokenizer", None)
        if kept is None or kept[0] != tokenizer_json:
            kept = process.tokenizer = tokenizer_json, cls(tokenizer_json)
        return kept[1]

    def learn(self, words: pa.Array) -> None:
        """Ask the library for the ids of ``words``, none of which is known."""
        found, lengths = [self.ids], [np.diff(self.edges)]
        for first in range(0, len(words), WORDS_AT_ONCE):  # the library's answers are large
            asked = words.slice(first, WORDS_AT_ONCE).cast(pa.large_string())
            text = BETWEEN_WORDS.join(asked.to_pylist())
            ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            gaps = np.flatnonzero(ids == self.between)
            found.append(np.delete(ids, gaps))
            lengths.append(np.diff(gaps, prepend=-1, append=len(ids)) - 1)
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.edges = np.concatenate(found), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the end last."""
        if self.words.nbytes + self.ids.nbytes + self.edges.nbytes > KNOWN_BYTES:
            self.forget()
        words, edges = distinct_words(texts)
        distinct = words.dictionary
        known = pc.index_in(distinct, self.words)
        is_new = known.is_null().to_numpy(zero_copy_only=False)
        places = known.fill_null(0).to_numpy().astype(np.int64)
        places[is_new] = len(self.words) + np.arange(is_new.sum())
        if is_new.any():
            self.learn(distinct.filter(pa.array(is_new)))
        places = places[words.indices.to_numpy()]
        starts, lengths = self.edges[places], np.diff(self.edges)[places]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)], ends[edges]


def distinct_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row as ``WordTokenizer`` parts them, and where each text's begin."""
    data, edges = utf8(texts)
    opened = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    as_is = np.unique(np.searchsorted(edges, opened, side="right") - 1).tolist()
    parted = np.zeros(len(data), bool)
    parted[1:] = IS_LETTER[data[:-1]] & IS_PUNCTUATION[data[1:]]
    parted[edges[:-1][np.diff(edges) > 0]] = False
    for text in as_is:
        parted[edges[text]:edges[text + 1]] = False
    starts, ends = word_spans(data, edges)
    inside = np.flatnonzero(parted)
    starts, ends = (np.sort(np.concatenate((places, inside))) for places in (starts, ends))

    first = np.searchsorted(starts, edges)
    not_ascii = np.concatenate(([0], np.cumsum(data > 127)))
    keeps_case = not_ascii[ends] > not_ascii[starts]
    for text in as_is:
        keeps_case[first[text]:first[text + 1]] = True
    letters, lengths = data[~IS_SPACE[data]], ends - starts
    letters = np.where(np.repeat(keeps_case, lengths), letters, LOWER[letters])
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode(), first


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
              text_column: str = "text") -> None:
    """Write the ids of all texts to ``folder``, in ascending order of ``id_column``.

    ``tokenizer_file`` is the JSON file of a tokenizer that drops white space and case. Each
    document ends with ``end_id``; null and empty texts have that id alone. Null ids
    come first and rows that repeat an id follow each other; a much repeated id is
    spread over tasks by its texts. Other columns of ``docs`` are not read. An empty
    table gives a table without segments.
    """
    ship_package_by_value()
    content = Path(tokenizer_file).read_text(encoding="utf-8")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of_worker(content)
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        packed: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            lengths = [len(ids) for ids in packed]
            payload = pack(np.concatenate(packed))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
                ["part", "before", "doc_id", "n_tokens", "payload"])

        size = 0
        for batch in batches:
            for first, last in slices(utf8(batch.column("text"))[1], BYTES_AT_ONCE):
                run = batch.slice(first, last - first)
                ids, edges = tokenizer.encode(run.column("text"))
                ids = np.insert(ids, edges[1:], end_id)
                edges = (edges + np.arange(len(edges))).tolist()
                for doc_id, start, stop in zip(run.column("doc_id").to_pylist(), edges, edges[1:]):
                    doc_ids.append(doc_id)
                    packed.append(ids[start:stop])
                    size += stop - start
                    if size >= SEGMENT:
                        yield segment()
                        before += size
                        size, doc_ids, packed = 0, [], []
        if packed:
            yield segment()

    wanted = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    tie = F.xxhash64("text")
    in_order = wanted.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    in_order.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(folder)


def read_documents(segments: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document of a written table.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum
    of its ids as little-endian unsigned 32-bit integers.
    """
    ship_package_by_value()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids = unpack(row["payload"]).astype("<u4")
            ends = np.cumsum(row["n_tokens"])
            starts = ends - row["n_tokens"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_id"], pa.int64()), pa.array(row["first"] + starts, pa.int64()),
                 pa.array(row["n_tokens"], pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    in_segment = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # one small row for each writing task; sent to the payloads, so that these are not shuffled
    parts = segments.groupBy("part").agg(F.sum(in_segment).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("skipped"))
    placed = segments.join(F.broadcast(parts), "part").select(
        (F.col("skipped") + F.col("before")).alias("first"), "doc_id", "n_tokens", "payload")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
