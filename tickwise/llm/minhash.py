"""Near-duplicate documents by MinHash over word shingles.

A document is the set of its shingles. One-permutation hashing takes a whole signature
from a single hash of every shingle: the hashes are dealt to bins by value, and a bin
holds its smallest one. An empty bin borrows from another bin, each in a random order of
its own (optimal densification: Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing", 2017).

Signatures are cut into bands, and documents with an equal band share a bucket. The pairs
of a bucket form a star: every member is compared with the first one only. What the
comparisons tell about the members' shingles then bounds how similar two of them can be.
Where the bound allows a link between different groups, they are compared too, so no link
is lost to the choice of a centre. Each comparison reads both texts whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.components import connected_components
from tickwise.llm.hashing import mixed, slices, utf8, word_hashes
from tickwise.llm.staging import Staging

BANDS = 32
BAND_BINS = 6
BINS = BANDS * BAND_BINS
AT_ONCE = 1 << 20

#: One row per text, from ``signatures``.
SIGNATURE = "id_row long, n_shingles long, print binary, bands array<long>"


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of every text; null and blank texts have none."""
    data, edges = utf8(texts)
    for first, last in slices(edges, AT_ONCE):
        words, counts = word_hashes(data[edges[first]:edges[last]], edges[first:last + 1] - edges[first])
        at = 0
        for n in counts.tolist():
            own = words[at:at + n]
            size = min(shingle_words, n)
            hashes = np.full(max(n - size + 1, 0) if n else 0, size, np.uint64)
            for i in range(size):
                hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + own[i:i + len(hashes)])
            yield np.unique(hashes)
            at += n


def borrowing_order() -> np.ndarray:
    """For every bin, all bins in the order in which it looks for one that is not empty."""
    rng = np.random.default_rng(11)
    return np.argsort(rng.random((BINS, BINS)), axis=1)


def signature(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, empty bins filled; ``hashes`` is sorted and not empty."""
    limits = np.array([(i << 64) // BINS for i in range(1, BINS)], np.uint64)
    starts = np.concatenate(([0], np.searchsorted(hashes, limits), [len(hashes)]))
    filled = starts[1:] > starts[:-1]
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    source[empty] = order[empty, filled[order[empty]].argmax(axis=1)]
    return hashes[starts[source]]


def signatures(shingle_words: int):
    """Task function: ``(id_row, text)`` to the rows of ``SIGNATURE``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = borrowing_order()
        salts = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            rows = []
            for hashes in shingle_sets(batch.column("text"), shingle_words):
                if not len(hashes):
                    rows.append((0, None, None))
                    continue
                values = mixed(signature(hashes, order) + np.arange(BINS, dtype=np.uint64))
                bands = salts.copy()
                for column in values.reshape(BANDS, BAND_BINS).T:
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + column)
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), bands.view(np.int64)))
            sizes, prints, bands = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id_row"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["id_row", "n_shingles", "print", "bands"])
    return run


def reach(percent: int, common: Column, sizes: Column) -> Column:
    """Whether sets with ``common`` elements in common and ``sizes`` in total are similar."""
    return common * (100 + percent) >= sizes * percent


def measured(pairs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """``(a, b, n_a, n_b, common, extra)`` of row pairs: set sizes, common shingles, and those of ``b`` alone."""
    def batches(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in columns:
            rows = []
            for x, y in zip(shingle_sets(a, shingle_words), shingle_sets(b, shingle_words)):
                extra = np.setdiff1d(y, x, assume_unique=True)
                rows.append((len(x), len(y), len(y) - len(extra), extra.view(np.int64)))
            n_a, n_b, common, extras = zip(*rows) if rows else ((), (), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(common, pa.int64()),
                 pa.array(extras, pa.list_(pa.int64()))], ["n_a", "n_b", "common", "extra"])

    def side(name: str) -> DataFrame:
        return texts.select(F.col("id_row").alias(name), F.col("text").alias(f"text_{name}")).hint("merge")

    answer = F.arrow_udf(batches, "n_a long, n_b long, common long, extra array<long>")
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", answer("text_a", "text_b").alias("m")).select("a", "b", "m.*")


def missed_pairs(starred: DataFrame, stars: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that share a bucket and may be similar, but are in different groups.

    What two members share lies in their bucket's centre or among the shingles that the
    centre lacks. The first part is at most what either shares with the centre, the second
    is counted within the join. Pairs that stay below the similarity even so are not made.
    """
    members = (starred.join(stars.select(F.col("a").alias("centre"), F.col("b").alias("member"), F.col("n_b").alias("n"),
                                         "common", "extra"), ["centre", "member"])
               .join(groups, "member", "left").withColumn("component", F.coalesce("component", "member")))
    several = members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    members = members.join(several.select("bucket"), "bucket", "left_semi")
    x, y = members.alias("x"), members.alias("y")
    sizes = F.col("x.n") + F.col("y.n")
    most = F.least("x.common", "y.common") + F.size(F.array_intersect("x.extra", "y.extra"))
    return (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.member") < F.col("y.member"))
                   & (F.col("x.component") != F.col("y.component"))
                   & reach(percent, F.least("x.n", "y.n"), sizes) & reach(percent, most, sizes))
            .select(F.col("x.member").alias("a"), F.col("y.member").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Words lie between ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle is one shingle. Returns one row per input row: ``(<id_column>,
    n_shingles, component_id, kept)`` with the smallest id of the group, links through
    other documents included. ``kept`` marks the rows that carry it.

    Null, empty and blank texts have no shingles and are linked with nothing, not even
    with each other. Repeated rows are equal documents, and all rows with the group's id
    are kept. A null id takes part; the group's id is null only if all its ids are. Other
    columns of ``docs`` are not read. No rows give no rows.
    """
    ship_package_by_value()
    staging = Staging(docs.sparkSession, "minhash")
    rows = staging.table(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                         .withColumn("id_row", F.monotonically_increasing_id()))
    signed = staging.table(rows.select("id_row", "text").mapInArrow(signatures(shingle_words), SIGNATURE))

    # equal sets have one representative, so copies do not fill the buckets
    same = F.min("id_row").alias("member")
    sets = staging.table(signed.where("n_shingles > 0").groupBy("print").agg(
        same, F.first("bands").alias("bands")))

    keyed = sets.select("member", F.explode("bands").alias("bucket"))
    centres = keyed.groupBy("bucket").agg(F.min("member").alias("centre"), F.count("*").alias("members")).where("members > 1")
    starred = staging.table(keyed.join(centres, "bucket").select("bucket", "member", "centre"))
    shared = starred.select(F.col("member").alias("id_row")).distinct()
    texts = staging.table(rows.select("id_row", "text").join(shared.hint("merge"), "id_row", "left_semi"))

    pairs = starred.where(F.col("member") != F.col("centre")).select(F.col("centre").alias("a"), F.col("member").alias("b"))
    stars = staging.table(measured(pairs.distinct(), texts, shingle_words))
    similar = reach(percent, F.col("common"), F.col("n_a") + F.col("n_b"))
    links = stars.where(similar).select("a", "b")
    groups = staging.table(connected_components(links, staging).withColumnRenamed("node", "member"))

    missed = staging.table(missed_pairs(starred, stars, groups, percent))
    more = measured(missed, texts, shingle_words).where(similar).select("a", "b")
    groups = connected_components(links.unionByName(more), staging).withColumnRenamed("node", "member")

    of_set = staging.table(sets.select("print", "member").join(groups, "member", "left")
                           .select("print", F.coalesce("component", "member").alias("component")))
    named = signed.select("id_row", "n_shingles", "print").join(of_set, "print", "left").select(
        "id_row", "n_shingles", F.coalesce("component", "id_row").alias("component"))
    named = staging.table(named.join(rows.select("id_row", "id"), "id_row"))
    first = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(first, "component").select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
