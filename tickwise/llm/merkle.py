"""Merkle manifest of a dataset, with the witness that proves every row.

Rows are leaves of one tree per group, and the groups' roots are leaves of a top tree.
A node joins up to three neighbours; the last run of a level may be shorter, even one
node. A witness lists the digests that lead from a leaf to the root: the other nodes of
each run on the way.

Witnesses grow while the tree does. Leaves are appended in order to a block that one
task holds. When a run is complete, its subtrees close and every witness below them is
extended by their siblings. A block covers an aligned range of leaves, so its root is a
node of the whole tree, and is appended in turn to a block of roots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.staging import Staging

ARITY = 3
BLOCK_LEVELS = 8
BLOCK = ARITY ** BLOCK_LEVELS
DIGEST_BYTES = 32


def field_digest(*values: Column) -> Column:
    """SHA-256 (binary) over all values in order: ``-`` for null, else byte count, ``:`` and text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def joined(digests: bytes) -> bytes:
    """Digest of a run of nodes: SHA-256 over their lower-case hex digits."""
    return hashlib.sha256(digests.hex().encode()).digest()


def height(leaves: int) -> int:
    """How many levels lie above the leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


class OpenTree:
    """A tree that grows by appending leaves; ``witnesses`` holds what is known of each leaf's witness."""

    def __init__(self) -> None:
        self.witnesses: list[bytearray] = []
        self.waiting: list[list[tuple[bytes, range]]] = [[]]  # for each level, subtrees whose run is incomplete

    def append(self, digest: bytes) -> None:
        leaf = len(self.witnesses)
        self.witnesses.append(bytearray())
        self._place(0, digest, range(leaf, leaf + 1))

    def _place(self, level: int, digest: bytes, leaves: range) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append((digest, leaves))
        if len(self.waiting[level]) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        for i, (_, leaves) in enumerate(run):
            siblings = b"".join(digest for j, (digest, _) in enumerate(run) if i != j)
            for leaf in leaves if siblings else ():
                self.witnesses[leaf] += siblings
        self._place(level + 1, joined(b"".join(digest for digest, _ in run)), range(run[0][1].start, run[-1][1].stop))

    def finish(self, levels: int) -> bytes:
        """Close all runs below ``levels`` and return the node there."""
        for level in range(levels):
            if self.waiting[level]:
                self._close(level)
        return self.waiting[levels][0][0]


def grow_block(group: pa.Table) -> pa.Table:
    """Append one block's nodes in order; every node gets its witness up to the block's root."""
    group = group.sort_by("place")
    tree = OpenTree()
    for digest in group.column("digest").to_pylist():
        tree.append(digest)
    root = tree.finish(min(BLOCK_LEVELS, height(group.column("size")[0].as_py())))
    return pa.table({"tree": group.column("tree"), "place": group.column("place"), "size": group.column("size"),
                     "witness": pa.array(map(bytes, tree.witnesses), pa.binary()),
                     "root": pa.array([root] * len(group), pa.binary())})


def placed(nodes: DataFrame, order: list[str], staging: Staging) -> DataFrame:
    """Add to every row its ``place`` in its tree from 0, by ``order``, and the tree's ``size``.

    Rows are sorted over all tasks and numbered within them, so a tree may span many.
    """
    ordered = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
               .withColumn("number", F.monotonically_increasing_id()))
    ordered = staging.table(ordered.withColumn("part", F.shiftright("number", 33)))
    runs = ordered.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    starts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return (ordered.join(starts, ["tree", "part"])
            .select(*nodes.columns, (F.col("number") + F.col("shift")).alias("place"), "size"))


def grown(nodes: DataFrame, staging: Staging) -> DataFrame:
    """``(tree, place, witness, root)`` for nodes ``(tree, place, size, digest)``: the whole witness and root.

    A tree of more than one block is grown once more from its blocks' roots.
    """
    block = F.floor(F.col("place") / BLOCK)
    blocks = staging.table(nodes.groupBy("tree", block.alias("block")).applyInArrow(
        grow_block, "tree long, place long, size long, witness binary, root binary"))
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        return blocks.drop("size")
    roots = blocks.where(F.col("place") % BLOCK == 0).select(
        "tree", block.alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("digest"))
    above = grown(roots, staging).select("tree", F.col("place").alias("block"), F.col("witness").alias("rest"),
                                         F.col("root").alias("top"))
    return (blocks.withColumn("block", block).join(above, ["tree", "block"])
            .select("tree", "place", F.concat("witness", "rest").alias("witness"), F.col("top").alias("root")))


def folded(digest: bytes, witness: bytes, places: list[tuple[int, int]]) -> bytes:
    """The root that a leaf and its witness lead to, through trees given as (place, size) from the bottom up."""
    at = 0
    for place, size in places:
        while size > 1:
            before = place % ARITY
            others = min(ARITY, size - place + before) - 1
            middle, end = at + before * DIGEST_BYTES, at + others * DIGEST_BYTES
            digest = joined(witness[at:middle] + digest + witness[middle:end])
            at, place, size = end, place // ARITY, -(-size // ARITY)
    return digest


def folded_root(leaf: Column, manifest_row: Column) -> Column:
    """Root recomputed from any leaf digest and the witness of a row of ``manifest``."""
    ship_package_by_value()

    def batches(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for leaves, rows in columns:
            places = [rows.field(c).to_pylist() for c in ("place", "size", "group_place", "groups")]
            yield pa.array([folded(leaf, witness, [(p, n), (q, m)]) for leaf, witness, p, n, q, m in
                            zip(leaves.to_pylist(), rows.field("witness").to_pylist(), *places)], pa.binary())

    row = F.struct(*[manifest_row.getField(c).alias(c) for c in ("witness", "place", "size", "group_place", "groups")])
    return F.arrow_udf(batches, "binary")(leaf, row)


def manifest(docs: DataFrame, columns: list[str], group_column: str = "source", id_column: str = "doc_id",
             keep: dict[str, Column] | None = None) -> DataFrame:
    """Leaf, roots and witness of every row of ``docs``.

    A leaf is the digest of ``columns``. Leaves ascend by id within their group, and
    groups by name in byte order; nulls come first in both. Returns one row per input
    row: ``(<id_column>, leaf, subroot, root, witness, place, size, group_place,
    groups)`` with binary digests, the leaf's place among the ``size`` leaves of its
    group, and the group's place among all groups. ``keep`` adds columns computed from
    ``docs``; no other column is read.

    Rows with the same id are ordered by their leaves, so the manifest does not depend
    on how rows are stored; rows that are repeated whole are leaves of their own. Null
    and empty values give different leaves. No rows give no rows.
    """
    ship_package_by_value()
    staging = Staging(docs.sparkSession, "merkle")
    keep = keep or {}
    leaves = staging.table(docs.select(F.col(id_column).alias("id"), F.col(group_column).alias("name"),
                                       field_digest(*[F.col(c) for c in columns]).alias("digest"),
                                       F.struct(F.lit(0).alias("row"), *[v.alias(k) for k, v in keep.items()]).alias("kept")))
    names = placed(leaves.select("name").distinct().withColumn("tree", F.lit(0).cast("long")), ["name"], staging)
    names = staging.table(names.select("name", F.col("place").alias("group_place"), F.col("size").alias("groups")))
    known = leaves.join(names, leaves["name"].eqNullSafe(names["name"])).select(
        F.col("group_place").alias("tree"), "groups", "id", "digest", "kept")
    known = staging.table(placed(known, ["id", "digest"], staging))

    inner = grown(known.select("tree", "place", "size", "digest"), staging)
    tops = inner.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                           F.col("root").alias("digest"))
    groups = F.lit(names.count()).cast("long").alias("size")
    outer = grown(tops.select("tree", "place", groups, "digest"), staging).select(
        F.col("place").alias("tree"), F.col("witness").alias("rest"), F.col("root").alias("top"))
    whole = known.join(inner.join(outer, "tree"), ["tree", "place"])
    return whole.select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                        F.col("top").alias("root"), F.concat("witness", "rest").alias("witness"), "place", "size",
                        F.col("tree").alias("group_place"), "groups", *[F.col("kept").getField(k).alias(k) for k in keep])
