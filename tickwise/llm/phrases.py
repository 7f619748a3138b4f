"""Collocations: phrases whose words occur together more often than apart.

Frequent phrases are mined by partitioning (SON: Savasere, Omiecinski and Navathe, "An
Efficient Algorithm for Mining Association Rules", 1995). The corpus is dealt to shards,
and the support is lowered in proportion. A phrase that is frequent overall is then
frequent in one shard at least, so the union of the shards' frequent phrases misses none.
A second pass counts all candidates exactly over the whole corpus.

A shard grows with the corpus, so several tasks mine it together, one phrase length at a
time: a phrase is counted only if both phrases one word shorter are candidates. Tasks
know the candidates by a bit map of fixed size. When it fills up, more phrases are
counted in vain, but no count changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.hashing import IS_SPACE, mixed, rows_of, slices, span_hashes, utf8, word_spans
from tickwise.llm.staging import Staging, small_batches

SHARDS = 8
MAP_BITS = 1 << 26
AT_ONCE = 1 << 22

IS_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
BLOCK_SCHEMA = "lang string, n_words long, vocabulary string, codes binary"


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as places in the list of their distinct words; 0 parts the pieces."""
    for batch in batches:
        for first, last in slices(utf8(batch.column("text"))[1], AT_ONCE):
            part = batch.slice(first, last - first)
            langs = part.column("lang")
            for lang in langs.unique().to_pylist():
                data, edges = utf8(part.filter(pa.compute.equal(langs, lang)).column("text"))
                starts, ends = word_spans(data, edges, IS_SPACE | IS_BREAK)
                _, shown, places = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                words = [data[a:b].tobytes().lower() for a, b in zip(starts[shown].tolist(), ends[shown].tolist())]
                piece = np.cumsum(IS_BREAK[data], dtype=np.int32)[starts] + np.searchsorted(edges, starts, side="right")
                codes = np.insert(places + 1, np.flatnonzero(np.diff(piece)) + 1, 0).astype("<u4")
                yield pa.RecordBatch.from_pydict({"lang": [lang], "n_words": [len(starts)],
                                                  "vocabulary": [b"\n".join(words).decode()], "codes": [codes.tobytes()]})


def in_map(candidates: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set; ``candidates`` holds 64 bits in each value."""
    bits = keys % np.uint64(MAP_BITS)
    return (candidates[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def block_phrases(row: dict, longest: int, candidates: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 1 the phrases of one block to count: key, code position and number of each distinct one.

    Longer phrases are counted where both phrases one word shorter are candidates.
    """
    codes = np.frombuffer(row["codes"], "<u4")
    data, edges = utf8(pa.array([f"{row['lang']}\n{row['vocabulary']}"]))
    starts, ends = word_spans(data, edges, np.arange(256) == 10)
    hashes = span_hashes(data, starts, ends)
    words = mixed(hashes ^ hashes[0])[codes]
    keys, whole = words, codes > 0
    for size in range(1, longest + 1):
        places = np.flatnonzero(whole)
        distinct, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
        yield distinct, places[first], counts
        whole[places] = in_map(candidates, keys[places])
        whole = whole[:-1] & whole[1:]
        keys = mixed(keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size:])


def counted_keys(size: int, candidates):
    """Task function: the phrases of ``size`` words of every block as ``(key, n)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            keys, _, counts = next(islice(block_phrases(row, size, candidates.value), size - 1, None))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])
    return run


def counted_phrases(longest: int, candidates):
    """Task function: the candidates of every block in words, as ``(lang, phrase, size, n)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words = np.array(["", *row["vocabulary"].split("\n")], object)
            codes = np.frombuffer(row["codes"], "<u4")
            for size, (keys, places, counts) in enumerate(block_phrases(row, longest, candidates.value), 1):
                wanted = in_map(candidates.value, keys)
                phrases = [" ".join(p) for p in words[codes[places[wanted][:, None] + np.arange(size)]]]
                n = len(phrases)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["lang"]] * n, pa.string()), pa.array(phrases, pa.string()),
                     pa.array(np.full(n, size)), pa.array(counts[wanted])], ["lang", "phrase", "size", "n"])
    return run


def with_keys(candidates: np.ndarray, keys: DataFrame) -> np.ndarray:
    """The bit map with the bits of ``keys`` set. What reaches the driver is at most the map itself."""
    bit = F.pmod(F.col("key"), F.lit(MAP_BITS))  # a power of two divides 2^64, so the sign does not matter
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    rows = keys.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(one).alias("bits")).toArrow()
    candidates = candidates.copy()
    candidates[rows.column("place").to_numpy()] |= rows.column("bits").to_numpy().view(np.uint64)
    return candidates


def frequent_phrases(blocks: DataFrame, min_count: int, longest: int, shards: int) -> DataFrame:
    """``(lang, phrase, size, a)``: all phrases of up to ``longest`` words that occur ``min_count`` times or more."""
    context = blocks.sparkSession.sparkContext
    local_count = -(-min_count // shards)
    candidates = np.zeros(MAP_BITS // 64, np.uint64)
    for size in range(1, longest + 1):
        counted = blocks.mapInArrow(counted_keys(size, context.broadcast(candidates)), "key long, n long")
        shard = F.pmod(F.spark_partition_id(), F.lit(shards)).alias("shard")
        local = counted.select(shard, "key", "n").groupBy("shard", "key").agg(F.sum("n").alias("n"))
        candidates = with_keys(candidates, local.where(F.col("n") >= local_count))
    counted = blocks.mapInArrow(counted_phrases(longest, context.broadcast(candidates)),
                                "lang string, phrase string, size long, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)


def cut_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)) in exact arithmetic."""
    a, n, left, right = (c.cast("decimal(19,0)") for c in (a, n, left, right))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, left * right)


def collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", min_count: int = 100,
                 longest: int = 5, top: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of every language whose parts attract each other most.

    Texts are split at ``.,;:!?`` and line breaks into pieces, and these at spaces and
    tabs into words, with A-Z lower-cased. A phrase is a run of 2 to ``longest`` words
    within a piece that occurs ``min_count`` times or more. Cut in two, it scores
    ``floor(1000 * a * n / (l * r))``: ``a``, ``l`` and ``r`` are the occurrences of the
    phrase and of its parts, ``n`` the words of the language. Its weakest cut counts, the
    first of equal ones. Phrases that only occur inside a longer one are left out.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``. Equal scores rank by ``a``, then
    by phrase in byte order. Null languages count as ``und``; null, empty and blank texts
    add nothing; repeated rows count each time. Other columns are not read. No frequent
    phrases give no rows.
    """
    ship_package_by_value()
    staging = Staging(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    blocks = staging.table(texts.mapInArrow(word_blocks, BLOCK_SCHEMA))
    with small_batches(docs.sparkSession):
        frequent = staging.table(frequent_phrases(blocks, min_count, longest, shards))

    words, k = F.split("phrase", " "), F.col("k")
    cuts = frequent.where("size > 1").select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "size", "a", k.cast("int").alias("k")).select(
        "*", F.array_join(F.slice(words, 1, k), " ").alias("left"),
        F.array_join(F.slice(words, k + 1, F.col("size").cast("int")), " ").alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    scored = cuts.join(sizes, "lang").withColumn("score", cut_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    weakest = scored.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # a phrase that a longer one covers is also covered by one that is a single word longer
    longer = frequent.where("size > 2")
    inside = F.explode(F.array(F.array_join(F.slice(words, F.lit(1), F.col("size").cast("int") - 1), " "),
                               F.array_join(F.slice(words, F.lit(2), F.col("size").cast("int") - 1), " ")))
    covered = longer.select("lang", inside.alias("phrase"), "a")
    ranked = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (weakest.join(covered, ["lang", "phrase", "a"], "left_anti")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
