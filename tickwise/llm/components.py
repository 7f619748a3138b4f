"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014): every step links nodes to the smallest node they
know, until each component is one star around its smallest node. All state is a
table of edges; neither the driver nor a task ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.staging import Staging


def _star(directed: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them."""
    smallest = directed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = directed.join(smallest, "u")
    if keep_larger_only:
        return linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    ends = linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return ends.unionByName(smallest.select("u", F.col("m").alias("v"))).where("u <> v")


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-loops do not matter, and rows with a null end are ignored. Returns
    ``(node, component)``, the component being its smallest node. No edges give no
    rows.
    """
    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    current = staging.table(edges.where("a <> b").select(high, low).distinct())
    before = fingerprint(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, keep_larger_only=True).distinct()
        current = staging.table(_star(large, keep_larger_only=False).distinct())
        after = fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
