"""Log probabilities of texts under a word-pair model with deleted interpolation.

A token's probability mixes three estimates: how often it follows the token before
it, how often it occurs at all, and a uniform share. The weights depend on how often
the token before it was seen. Expectation maximisation finds them on all training
documents, each looked at with its own counts deleted, so it is held out.

Documents are cut into blocks of some million tokens. A block sends every distinct
word and pair once, with its count, to the bucket that totals it, and gets the totals
back in the same order. So a frequent word costs one entry for each block, and no
task or driver holds the counts of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.hashing import mixed, rows_of, slices, utf8, word_hashes
from tickwise.llm.staging import Staging, small_batches

END = np.uint64(1)
BLOCK_BYTES = 8 << 20
KEYS_PER_BUCKET = 1 << 18
#: Bytes of a key that travel. With a bucket's few keys, two share them once in a hundred million.
KEY_BYTES = 6
ROUNDS = 40
TOKENS_AT_ONCE = 1 << 17

BLOCK_SCHEMA = ("block long, doc_id array<long>, n_tokens array<long>, learned array<boolean>, "
                "words binary, places binary")


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts in the narrowest unsigned integers that hold them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def unpacked_counts(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // n}").astype(np.int64) if n else np.zeros(0, np.int64)


def planes(places: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then all the next ones: the last are mostly 0 and take no space once compressed."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents as distinct word hashes and each token's place among them."""
    numbers = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        data, edges = utf8(batch.column("text"))
        for first, last in slices(edges, BLOCK_BYTES):
            hashes, counts = word_hashes(data[edges[first]:edges[last]], edges[first:last + 1] - edges[first])
            is_word = np.ones(len(hashes) + len(counts), bool)
            is_word[np.cumsum(counts + 1) - 1] = False
            tokens = np.full(len(is_word), END)
            tokens[is_word] = hashes
            words, places, repeats = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-repeats, kind="stable")  # small numbers for frequent words
            docs = batch.slice(first, last - first)
            yield pa.RecordBatch.from_pydict({
                "block": [next(numbers)], "doc_id": [docs.column("doc_id").to_pylist()], "n_tokens": [counts + 1],
                "learned": [docs.column("learned").to_pylist()], "words": [words[order].tobytes()],
                "places": [planes(np.argsort(order)[places])]})


class Block:
    """One stored block: its tokens' places among its distinct words and among its distinct pairs.

    The token before a document's first one is taken to be the end of a document.
    """

    def __init__(self, row: dict):
        words = np.frombuffer(row["words"], np.uint64)
        order = np.argsort(words)
        self.words = words[order]
        self.word = np.argsort(order).astype(np.int32)[from_planes(row["places"])]
        tokens = self.words[self.word]
        self.pairs, pair = np.unique(mixed(np.roll(tokens, 1) * np.uint64(0x9E3779B97F4A7C15) + tokens),
                                     return_inverse=True)
        self.pair = pair.astype(np.int32)
        self.sizes = np.array(row["n_tokens"], np.int64)
        self.document = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def parts(self) -> Iterator[tuple[slice, slice]]:
        """Runs of whole documents, and of their tokens, to work on at once."""
        edges = np.concatenate(([0], np.cumsum(self.sizes)))
        for first, last in slices(edges, TOKENS_AT_ONCE):
            yield slice(first, last), slice(edges[first], edges[last])


def counted_keys(buckets: int):
    """Task function: the distinct words (kind 1) and pairs (kind 2) of blocks, dealt to buckets in order."""
    limits = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = Block(row)
            learned = np.repeat(np.array(row["learned"], float), block.sizes)
            rows = []
            for kind, keys, places in ((1, block.words, block.word), (2, block.pairs, block.pair)):
                counts = np.bincount(places, learned, len(keys)).astype(np.int64)
                short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
                edges = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
                rows += [(row["block"], kind, i, short[a:b].tobytes(), packed_counts(counts[a:b]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             ["block", "kind", "bucket", "keys", "counts"])

    return run


def totals(group: pa.Table) -> pa.Table:
    """One bucket: every block's counts replaced by those of all blocks; ``seen`` counts the learned keys once."""
    short = [np.frombuffer(k, np.uint8).reshape(-1, KEY_BYTES) for k in group.column("keys").to_pylist()]
    sizes = [len(k) for k in short]
    keys = np.zeros((sum(sizes), 8), np.uint8)
    keys[:, :KEY_BYTES] = np.concatenate(short)
    _, places = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    own = np.concatenate([unpacked_counts(c, n) for c, n in zip(group.column("counts").to_pylist(), sizes)])
    total = np.bincount(places, own).astype(np.int64)
    answers = np.split(total[places], np.cumsum(sizes)[:-1])
    seen = np.zeros(len(sizes), np.int64)
    seen[0] = np.count_nonzero(total)
    return pa.table({"block": group.column("block"), "kind": group.column("kind"), "bucket": group.column("bucket"),
                     "size": pa.array(sizes, pa.int64()), "counts": pa.array(map(packed_counts, answers), pa.binary()),
                     "seen": seen})


def token_counts(row: dict, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """How often each token, and each token after the one before it, occurs in the training documents."""
    of_kind = {kind: np.concatenate([unpacked_counts(a["counts"], a["size"]) for a in row["answers"] if a["kind"] == kind])
               for kind in (1, 2)}
    return of_kind[1][block.word], of_kind[2][block.pair]


def estimates(word: np.ndarray, pair: np.ndarray, before: np.ndarray, tokens: np.ndarray | int,
              vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequency bucket of the token before, and the three estimates as columns."""
    chances = np.stack((pair / np.maximum(before, 1), word / np.maximum(tokens, 1),
                        np.full(len(word), 1 / (vocabulary + 1))), axis=1)
    return np.frexp(before.astype(float))[1], chances


def held_out_cells(tokens: int, vocabulary: int):
    """Task function: a histogram of the estimates of all learned tokens by other documents, to half a power of two."""
    def other_documents(counts: np.ndarray, places: np.ndarray, document: np.ndarray) -> np.ndarray:
        _, own, repeats = np.unique(document * (int(places.max()) + 1) + places, return_inverse=True, return_counts=True)
        return counts - repeats[own]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = Block(row)
            all_words, all_pairs = token_counts(row, block)
            learned = np.array(row["learned"], bool)[block.document]
            for _, part in block.parts():
                document = block.document[part].astype(np.int64)
                word = other_documents(all_words[part], block.word[part], document)
                pair = other_documents(all_pairs[part], block.pair[part], document)
                bucket, chances = estimates(word, pair, np.roll(word, 1), tokens - block.sizes[document], vocabulary)
                logs = -2 * np.log2(np.maximum(chances[:, :2], 2.0 ** -120))
                level = np.where(chances[:, :2] > 0, 1 + np.round(logs), 0).astype(np.int64)
                cells = ((bucket * 256 + level[:, 0]) * 256 + level[:, 1])[learned[part]]
                cells, n = np.unique(cells, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    return run


def mixture_weights(cells: np.ndarray, n: np.ndarray, vocabulary: int) -> np.ndarray:
    """Weights of the three estimates for each frequency bucket, by expectation maximisation.

    One imagined token for each estimate keeps all weights above zero; after a token
    never seen, pairs have no weight.
    """
    bucket, level = cells >> 16, np.stack((cells >> 8 & 255, cells & 255), axis=1)
    chances = np.column_stack((np.where(level > 0, 2.0 ** ((1 - level) / 2), 0), np.full(len(cells), 1 / (vocabulary + 1))))
    imagined = np.ones((65, 3))
    imagined[0, 0] = 0
    weights = imagined / imagined.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        shares = weights[bucket] * chances
        shares *= (n / shares.sum(axis=1))[:, None]
        weights = imagined + np.stack([np.bincount(bucket, s, 65) for s in shares.T], axis=1)
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def document_scores(tokens: int, vocabulary: int, weights: np.ndarray):
    """Task function: the scores of all documents of blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = Block(row)
            all_words, all_pairs = token_counts(row, block)
            for docs, part in block.parts():
                word, sizes = all_words[part], block.sizes[docs]
                bucket, chances = estimates(word, all_pairs[part], np.roll(word, 1), tokens, vocabulary)
                starts = np.cumsum(sizes) - sizes
                base = np.log10((word + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
                model = np.log10(np.einsum("ij,ij->i", weights[bucket], chances))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_id"][docs], pa.int64()), pa.array(sizes),
                     *(pa.array(np.add.reduceat(v, starts)) for v in ((word > 0).astype(np.int64), base, model))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def block_scores(staging: Staging, blocks: DataFrame) -> tuple[DataFrame, int]:
    """The scores of all documents of ``blocks``, written down, and the number of training tokens."""
    sizes = blocks.select(F.explode(F.arrays_zip("n_tokens", "learned")).alias("d")).select("d.*")
    everything, tokens = sizes.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)),
                                   F.coalesce(F.sum(F.when(F.col("learned"), F.col("n_tokens"))), F.lit(0))).first()

    keys = blocks.mapInArrow(counted_keys(everything // KEYS_PER_BUCKET + 1),
                             "block long, kind long, bucket long, keys binary, counts binary")
    counted = staging.table(keys.groupBy("kind", "bucket").applyInArrow(
        totals, "block long, kind long, bucket long, size long, counts binary, seen long"))
    vocabulary = counted.where("kind = 1").agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]

    answers = counted.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("kind", "bucket", "size", "counts"))).alias("answers"))
    answered = staging.table(blocks.join(answers, "block"))
    cells = (answered.mapInArrow(held_out_cells(tokens, vocabulary), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect())  # few: the levels of a histogram
    weights = mixture_weights(*np.array(cells, np.int64).reshape(-1, 2).T, vocabulary)
    scored = staging.table(answered.mapInArrow(
        document_scores(tokens, vocabulary, weights),
        "doc_id long, n_tokens long, n_known long, base_score double, score double"))
    return scored, tokens


def score(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``learn`` is true.

    Tokens are words between ASCII white space with A-Z lower-cased, and one end token
    for each text. Returns one row per input row: ``(<id_column>, n_tokens, n_known,
    train_tokens, base_score, score)``. ``n_known`` counts the tokens that the training
    texts hold, ``train_tokens`` all tokens of those; ``base_score`` is the log10
    probability by single-token counts with 0.1 added, ``score`` that of the model.

    ``id_column`` holds integers; nulls and repeats are rows like any other. Null and
    empty texts are the end token alone; a null ``learn`` is false. Without training
    texts all tokens are equally likely. Other columns of ``docs`` are not read.
    """
    ship_package_by_value()
    staging = Staging(docs.sparkSession, "language_model")
    wanted = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                         F.coalesce(learn, F.lit(False)).alias("learned"))
    blocks = staging.table(wanted.mapInArrow(word_blocks, BLOCK_SCHEMA))
    with small_batches(docs.sparkSession):
        scored, tokens = block_scores(staging, blocks)
    return scored.select(F.col("doc_id").alias(id_column), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
