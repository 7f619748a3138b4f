"""Length buckets with the least padding, and token-budget batches inside them.

The lengths of all documents form one histogram. Dynamic programming over it chooses
the bucket boundaries for which padding every document to its bucket's length adds
the fewest tokens. Documents of a bucket are then numbered across the cluster and cut
into batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.staging import Staging


def word_count(text: Column) -> Column:
    """Words between ASCII white space, and one end token; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long") + 1


def best_boundaries(longest: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Lengths that documents are padded to, ascending, given groups of documents in order of length.

    ``longest``, ``counts`` and ``totals`` are each group's largest length, number of
    documents and sum of lengths. The result has ``buckets`` entries at most.

    A bucket from ``start`` to a length costs ``fixed[start] - documents[start] * length``,
    apart from a term that all starts share: a straight line for each start. Only the
    lines that are lowest somewhere are kept, so the time grows with the number of groups.
    """
    n = len(longest)
    lengths = longest.tolist()
    documents, tokens = [0, *np.cumsum(counts).tolist()], [0, *np.cumsum(totals).tolist()]
    least: list[int | None] = [0] + [None] * n
    choices = []
    for _ in range(min(buckets, n)):
        fixed = [None if c is None else c + t for c, t in zip(least, tokens)]
        reached, choice = [0] * (n + 1), [0] * (n + 1)
        lowest: list[int] = []
        first = 0
        for end in range(1, n + 1):
            new = end - 1
            if fixed[new] is not None:
                while len(lowest) - first >= 2:
                    a, b = lowest[-2:]
                    if ((fixed[new] - fixed[a]) * (documents[b] - documents[a])
                            > (fixed[b] - fixed[a]) * (documents[new] - documents[a])):
                        break
                    lowest.pop()
                lowest.append(new)
            length = lengths[end - 1]
            while len(lowest) - first >= 2 and (fixed[lowest[first + 1]] - documents[lowest[first + 1]] * length
                                                < fixed[lowest[first]] - documents[lowest[first]] * length):
                first += 1
            start = choice[end] = lowest[first]
            reached[end] = fixed[start] - tokens[end] + length * (documents[end] - documents[start])
        least = reached
        choices.append(choice)
    boundaries, end = [], n
    for choice in reversed(choices):
        if end:
            boundaries.append(int(longest[end - 1]))
            end = choice[end]
    return boundaries[::-1]


def batches(docs: DataFrame, length: Column, id_column: str = "doc_id", buckets: int = 16,
            token_budget: int = 65_536) -> DataFrame:
    """The batch of every document.

    Returns one row per input row: ``(<id_column>, length, padded_length, batch)``.
    ``length`` is any positive number of tokens computed from a row; null counts as 1.
    Batches are numbered from 0 within each padded length. All but the last one of a
    padded length hold as many documents as the budget allows; a document longer than
    the budget is a batch of its own. Rows with null or repeated ids are documents
    like any other. No rows give no rows.
    """
    staging = Staging(docs.sparkSession, "packing")
    measured = staging.table(docs.select(F.col(id_column).alias("id"),
                                         F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)).cast("long").alias("length")))
    histogram = measured.groupBy("length").count().orderBy("length").collect()
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    boundaries = best_boundaries(lengths, counts, lengths * counts, buckets) or [1]

    padded = F.element_at(F.filter(F.lit(boundaries), lambda b: b >= F.col("length")), 1).cast("long")
    tie = F.xxhash64("id", F.monotonically_increasing_id())
    spread = measured.select("id", "length", padded.alias("padded_length"), tie.alias("tie"))
    in_order = spread.repartitionByRange("padded_length", "tie").sortWithinPartitions("padded_length")
    placed = staging.table(in_order.select("id", "length", "padded_length", F.spark_partition_id().alias("part"),
                                           F.monotonically_increasing_id().alias("place")))
    # One small row for each writing task and bucket: how many documents of the bucket earlier tasks hold.
    earlier = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("padded_length", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
            .withColumn("skipped", F.coalesce(F.sum("size").over(earlier), F.lit(0))))
    number = F.col("skipped") + F.col("place") - F.col("first")
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.col("padded_length")), F.lit(1))
    return placed.join(runs, ["padded_length", "part"]).select(
        F.col("id").alias(id_column), "length", "padded_length", F.floor(number / per_batch).alias("batch"))
