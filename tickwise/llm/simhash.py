"""Near-duplicate documents by SimHash, with pigeonring pruning.

A document's 64-bit fingerprint takes, bit by bit, the majority over the hashes of
its word shingles. Two fingerprints link when at most ``max_distance`` bits differ.

Candidates come from the pigeonring principle (Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search", 2018). Cut the bits into
``m = max_distance + 1`` segments on a ring. For every linked pair there is a start
from which each chain of ``l`` consecutive segments differs in at most
``l * max_distance / m`` bits. So the first segment is equal, the second differs in
one bit at most, and the second and third together in two. Cut those two into
halves: two of the four halves are then equal, and never only the two of the third
segment. Those equal bits are the join keys; the rest of the chain is tested within
the join, before the full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.components import connected_components
from tickwise.llm.staging import Staging

BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: bytes | None, shingle_words: int, seed: int) -> int:
    """Unsigned fingerprint of one UTF-8 text; null or no words give zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - size] + 1)).tolist()
    stops = ends[size - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in
                           zip(starts[i:i + HASHES_AT_ONCE], stops[i:i + HASHES_AT_ONCE])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">u8")[0])


def simhash(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Fingerprint of a text column as a signed long holding the 64 bits."""
    ship_package_by_value()

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            prints = [fingerprint_of(t, shingle_words, seed) for t in batch.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return F.arrow_udf(batches, "long")(text)


def _mask(bits: range) -> int:
    """Signed long with the given bits set, bit 0 being the lowest."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _segments(max_distance: int) -> list[range]:
    edges = [round(i * BITS / (max_distance + 1)) for i in range(max_distance + 2)]
    return [range(a, b) for a, b in zip(edges, edges[1:])]


def key_masks(max_distance: int) -> list[int]:
    """Bit masks such that every linked pair is equal under at least one of them."""
    ring = _segments(max_distance)
    m = len(ring)
    if m < 3:
        return [_mask(s) for s in ring]
    masks = []
    for i, first in enumerate(ring):
        halves = [part for s in (ring[(i + 1) % m], ring[(i + 2) % m])
                  for part in (s[:len(s) // 2], s[len(s) // 2:])]
        masks += [_mask([*first, *halves[a], *halves[b]]) for a, b in ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3))]
    return masks


def chain_within_budget(differing: Column, max_distance: int) -> Column:
    """Some start on the ring keeps every chain from it within its share of the distance."""
    ring = _segments(max_distance)
    m = len(ring)

    def from_start(i: int) -> Column:
        covered: list[int] = []
        tests = []
        for length in range(1, m):
            covered += ring[(i + length - 1) % m]
            tests.append(F.bit_count(differing.bitwiseAND(F.lit(_mask(covered)))) <= length * max_distance // m)
        return reduce(Column.__and__, tests, F.lit(True))

    return reduce(Column.__or__, (from_start(i) for i in range(m)))


def linked_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one long column ``fp`` without repeats. Its keys are many times its
    size, which Spark does not foresee, so they are merged rather than broadcast.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(key_masks(max_distance))]))
    keyed = prints.select("fp", keys.alias("k")).select("fp", "k.mask", "k.bits")
    left, right = keyed.withColumnRenamed("fp", "a").hint("merge"), keyed.withColumnRenamed("fp", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    return (left.join(right, (left.mask == right.mask) & (left.bits == right.bits) & (F.col("a") < F.col("b"))
                      & chain_within_budget(differing, max_distance) & (F.bit_count(differing) <= max_distance))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4,
                    max_distance: int = 4, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``(<id_column>, fingerprint, component_id)`` with
    the fingerprint as 16 lower-case hex digits and the smallest id of the group.
    Other columns of ``docs`` are not read. Null, empty and blank texts have
    fingerprint zero and link like any other. Texts shorter than a shingle are one
    shingle. Repeated rows stay repeated. A row with a null id links others; the
    group's id is null only if all its ids are. No rows give no rows.
    """
    staging = Staging(docs.sparkSession, "near_duplicates")
    printed = staging.table(docs.select(F.col(id_column).alias("id"),
                                        simhash(F.col(text_column), shingle_words, seed).alias("fp")))
    smallest = printed.groupBy("fp").agg(F.min("id").alias("first_id"))
    components = connected_components(linked_fingerprints(smallest.select("fp"), max_distance), staging)
    of_print = smallest.join(components.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    of_print = staging.table(of_print)
    firsts = of_print.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = of_print.join(firsts, "component").select("fp", "component_id")
    return printed.join(named, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
