"""Near-duplicate lines across a corpus by MinHash.

A line is the set of its 5-character shingles. Its signature holds 96 minima of the
shingle hashes, each under another exclusive-or permutation, cut into 16 bands of 6.
Two lines with a similarity of 0.8 agree on a band in 99 of 100 cases, while unrelated
lines, which share frequent shingles, hardly ever do. Lines that share a band are
verified by the exact Jaccard similarity of their shingles. Linked lines form
components, of which the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.components import connected_components
from tickwise.llm.hashing import mixed, slices
from tickwise.llm.staging import Staging

SHINGLE = 5
BANDS = 16
BAND_VALUES = 6
AT_ONCE = 1 << 16
RECENT_LINES = 64
RECENT_BYTES = 1 << 14

#: Of 64 sketch bits, lines with a similarity of 0.8 differ in 6.4 on average, and in more than 17 once in 10,000 pairs.
SKETCH_BITS = 17


def line_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, row, n, line, line_id)`` for every line that is not blank, numbered from 0.

    ``row`` is a hash of id and text: it tells documents apart even where an id is
    null or used twice.
    """
    row = F.xxhash64(id_column, text_column).alias("row")
    lines = docs.select(F.col(id_column).alias("id"), row, F.posexplode(F.split(text_column, "\n")).alias("n", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("line_id", F.xxhash64("line"))


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all shingles, line by line, and where each line's begin. A shorter line is one shingle."""
    gap = "\0" * (SHINGLE - 1)
    codes = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(line) for line in lines])
    counts = np.maximum(lengths - SHINGLE + 1, 1)
    hashes = np.zeros(len(codes) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(hashes)]
    begins = np.cumsum(counts) - counts
    places = np.cumsum(lengths + SHINGLE - 1) - lengths - SHINGLE + 1
    at = np.arange(counts.sum()) + np.repeat(places - begins, counts)
    return (mixed(hashes[at]) >> np.uint64(32)).astype(np.uint32), begins


def minima(lines: list[str]) -> np.ndarray:
    """The signature of every line, one row per value."""
    values = np.empty((BANDS * BAND_VALUES, len(lines)), np.uint64)
    masks = np.random.default_rng(9).integers(0, 1 << 32, len(values), np.uint32)
    edges = np.concatenate(([0], np.cumsum([len(line) for line in lines])))
    for first, last in slices(edges, AT_ONCE):
        hashes, begins = shingle_hashes(lines[first:last])
        for value, mask in zip(values, masks):
            value[first:last] = np.minimum.reduceat(hashes ^ mask, begins)
    return values


def signatures(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """``(sketch, bands)`` of every line, given with its id. Repeats within a batch get nulls.

    The sketch has one bit of each of the first 64 minima.
    """
    salts = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
    for ids, lines in columns:
        _, first = np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)
        texts = [line.decode(errors="replace") for line in lines.cast(pa.binary()).take(pa.array(first)).to_pylist()]
        values = minima(texts)
        sketch = np.bitwise_or.reduce((values[:64] & np.uint64(1)) << np.arange(64, dtype=np.uint64)[:, None], axis=0)
        bands = np.repeat(salts[:, None], len(texts), axis=1)
        for i in range(BAND_VALUES):
            bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + values[i::BAND_VALUES])
        keys = pa.FixedSizeListArray.from_arrays(pa.array(bands.T.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
        place = np.full(len(ids), -1)
        place[first] = np.arange(len(first))
        place = pa.array(place, mask=place < 0)
        yield pa.StructArray.from_arrays([pa.array(sketch.view(np.int64)).take(place), keys.take(place)], ["sketch", "bands"])


def similarities(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The exact Jaccard similarity of the shingles of two lines."""
    def shingles(line: bytes) -> set[str]:
        text = line.decode(errors="replace")
        return {text[i:i + SHINGLE] for i in range(max(len(text) - SHINGLE + 1, 1))}

    recent = lru_cache(RECENT_LINES)(shingles)  # lines that many others are compared with
    for left, right in columns:
        found = []
        for pair in zip(left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist()):
            x, y = (recent(line) if len(line) <= RECENT_BYTES else shingles(line) for line in pair)
            common = len(x & y)
            found.append(common / (len(x) + len(y) - common))
        yield pa.array(found, pa.float64())


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` whose lines ``a`` and ``b`` are similar."""
    a = texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a"))
    b = texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b"))
    measure = F.arrow_udf(similarities, "double")
    pairs = pairs.sortWithinPartitions("b", "a")
    return pairs.join(a, "a").join(b, "b").where(measure("line_a", "line_b") >= similarity - 1e-9).select(pairs.columns)


def alike(x: str, y: str) -> Column:
    """Whether two sketches allow the lines to be similar."""
    return F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= SKETCH_BITS


def band_members(signed: DataFrame) -> DataFrame:
    """``(band, line_id, centre)`` for the bands that two lines or more share."""
    # both sides of the join read one shuffle
    keyed = signed.select("line_id", F.explode("bands").alias("band")).repartition("band")
    shared = keyed.groupBy("band").agg(F.min("line_id").alias("centre"), F.max("line_id").alias("last"))
    return keyed.join(shared.where("centre < last"), "band").select("band", "line_id", "centre").distinct()


def merged(groups: DataFrame, pairs: DataFrame, staging: Staging) -> DataFrame:
    """``groups`` after its components ``component_a`` and ``component_b`` of every pair are joined.

    A line without a group is a component of its own.
    """
    edges = pairs.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
    wider = staging.table(connected_components(edges, staging))
    moved = groups.join(wider.select(F.col("node").alias("component"), F.col("component").alias("root")), "component", "left")
    alone = wider.join(groups.select("node"), "node", "left_anti")
    return staging.table(moved.select("node", F.coalesce("root", "component").alias("component")).unionByName(alone))


def split_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(band, own, first, last)``: the lines of bands that hold several components, each with
    the first line of the smallest and the last one of the largest component."""
    own = F.struct("component", "line_id", "sketch")
    placed = (members.join(groups.withColumnRenamed("node", "line_id"), "line_id", "left")
              .withColumn("component", F.coalesce("component", "line_id")).select("band", own.alias("own")))
    ends = placed.groupBy("band").agg(F.min("own").alias("first"), F.max("own").alias("last"))
    return placed.join(ends.where("first.component < last.component"), "band")


def open_pairs(x: str, y: str) -> list[Column]:
    """The columns of a pair of lines whose components are not joined yet."""
    return [F.col(f"{side}.{field}").alias(name) for side, end in ((x, "a"), (y, "b"))
            for field, name in (("line_id", end), ("component", f"component_{end}"))]


def similar_lines(lines: DataFrame, signed: DataFrame, similarity: float, staging: Staging) -> DataFrame:
    """``(node, component)`` of every line that is linked to another.

    First every line is compared with the centre of one of its bands, which joins most
    of a large group of variants. In bands that still hold several components, all lines
    are compared with one line of two of these. What is apart even then is compared pair
    by pair, so no link is lost to the choice of a centre.
    """
    members = staging.table(band_members(signed))
    # a small table of its own, so that Spark can send it to the texts instead of shuffling them
    ids = staging.table(members.select("line_id").distinct())
    texts = staging.table(lines.select("line_id", "line").join(ids, "line_id", "left_semi").dropDuplicates(["line_id"]))
    sketches = staging.table(signed.select("line_id", "sketch").join(ids, "line_id", "left_semi").distinct())
    members = staging.table(members.join(sketches, "line_id").join(
        sketches.select(F.col("line_id").alias("centre"), F.col("sketch").alias("centre_sketch")), "centre"))

    stars = (members.where((F.col("line_id") != F.col("centre")) & alike("sketch", "centre_sketch"))
             .groupBy(F.col("line_id").alias("b")).agg(F.min("centre").alias("a")))
    groups = staging.table(connected_components(verified(stars, texts, similarity), staging))

    split = staging.table(split_bands(members, groups))
    to_ends = [split.where((F.col("own.component") != F.col(f"{end}.component")) & alike("own.sketch", f"{end}.sketch"))
               .select(open_pairs("own", end)) for end in ("first", "last")]
    groups = merged(groups, verified(to_ends[0].unionByName(to_ends[1]).distinct(), texts, similarity), staging)

    split = staging.table(split_bands(members, groups))
    sizes = split.groupBy("band", F.col("own.component").alias("component")).agg(F.count("*").alias("lines"))
    main = sizes.groupBy("band").agg(F.max(F.struct("lines", "component")).getField("component").alias("main"))
    split = split.select("band", "own").join(main, "band")
    # most lines of a large band are in its main component, and only those outside of it look for partners
    x, y = split.where("own.component <> main").alias("x"), split.alias("y")
    rest = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.own.component") != F.col("y.own.component"))
                  & alike("x.own.sketch", "y.own.sketch"))
    # a pair whose lines are both outside is found from either side
    once = (F.col("y.own.component") == F.col("y.main")) | (F.col("x.own.line_id") < F.col("y.own.line_id"))
    return merged(groups, verified(rest.where(once).select(open_pairs("x.own", "y.own")).distinct(), texts, similarity), staging)


def repeated_positions(docs: DataFrame, id_column: str, text_column: str, similarity: float) -> DataFrame:
    """``(row, removed)``: the sorted numbers of the lines that each document loses."""
    ship_package_by_value()
    staging = Staging(docs.sparkSession, "line_dedup")
    lines = line_rows(docs, id_column, text_column)
    sign = F.arrow_udf(signatures, "sketch long, bands array<long>")
    places = staging.table(lines.select("id", "row", "n", "line_id", sign("line_id", "line").alias("signature")))
    signed = places.where("signature.bands is not null").select("line_id", "signature.*")
    links = similar_lines(lines, signed, similarity, staging)
    repeated = (places.groupBy("line_id").agg(F.count("*").alias("places"))
                .join(links.withColumnRenamed("node", "line_id"), "line_id", "left")
                .where(F.col("component").isNotNull() | (F.col("places") > 1))
                .select("line_id", F.coalesce("component", "line_id").alias("component")))
    grouped = places.join(repeated, "line_id")
    place = F.struct("id", "row", "n")
    first = grouped.groupBy("component").agg(F.min(place).alias("first"))
    return (grouped.join(first, "component").where(~place.eqNullSafe(F.col("first")))
            .groupBy("row").agg(F.array_sort(F.collect_set("n")).alias("removed")))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   similarity: float = 0.8) -> DataFrame:
    """Which lines each document loses so that one line of every component stays.

    Returns one row per input row: ``(<id_column>, n_lines, removed)`` with the numbers
    of the lines to remove, from 0. The place with the smallest id, then the smallest
    line number, stays. Equal lines always link; blank lines never do. Null texts have
    no lines, empty texts one blank line. Rows that repeat id and text count as one
    document and get the same answer. Other columns of ``docs`` are not read.
    """
    removed = repeated_positions(docs, id_column, text_column, similarity)
    of_docs = docs.select(F.col(id_column), F.xxhash64(id_column, text_column).alias("row"),
                          F.coalesce(F.size(F.split(text_column, "\n")), F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    return of_docs.join(removed, "row", "left").select(id_column, "n_lines", F.coalesce("removed", none).alias("removed"))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           similarity: float = 0.8) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` names taken out of their texts.

    Columns and rows stay as they are; a text that loses every line becomes empty.
    """
    removed = repeated_positions(docs, id_column, text_column, similarity).select(
        F.struct("row", "removed").alias("cut"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(id_column, text_column).alias("key"))
    joined = keyed.join(removed, F.col("key") == F.col("cut.row"), "left")
    lines = F.split(F.col("doc").getField(text_column), "\n")
    rest = F.array_join(F.filter(lines, lambda line, n: ~F.array_contains("cut.removed", n)), "\n")
    text = F.when(F.col("cut").isNull(), F.col("doc").getField(text_column)).otherwise(rest)
    return joined.select(*[text.alias(c) if c == text_column else F.col("doc").getField(c).alias(c) for c in docs.columns])
