"""A text quality classifier on averaged subword embeddings.

A text is the average of learned vectors of its features, which are hashed into one
table: words, pairs of neighbouring words, and runs of 3 and 4 bytes. A softmax layer
turns the average into class probabilities. Stochastic gradient descent in NumPy fits
vectors and layer to a bounded sample of labelled texts; every text is then scored
inside Spark tasks.

Because averaging and the layer are linear, scoring looks up one number for each
feature, the difference that it makes between the two classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.hashing import EXACT, mixed, slices, span_hashes, utf8, word_hashes

TABLE_BITS = 18
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 2.0
LETTER_RUNS = (3, 4)
#: Text that is worked on at once. Its hashes take some hundred times as much memory.
BYTES_AT_ONCE = 1 << 19


def _slots(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Place in the table; the kinds of features are hashed apart."""
    return (mixed(hashes + np.uint64(kind << 56)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def feature_groups(data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(slots, edges)`` for every kind of feature: the slots of all texts in a row, and where each text starts.

    A pair of words is hashed by the difference of their hashes, so all repetitions of
    a word right after itself are one feature, whatever the word.
    """
    words, counts = word_hashes(data, edges, EXACT)
    word_edges = np.concatenate(([0], np.cumsum(counts)))
    yield _slots(words, 1), word_edges
    inner = np.ones(len(words), bool)
    inner[word_edges[:-1][counts > 0]] = False  # a text's first word follows none
    pairs = np.diff(words, prepend=np.uint64(0))[inner]
    yield _slots(pairs, 2), np.concatenate(([0], np.cumsum(np.maximum(counts - 1, 0))))
    letters = np.flatnonzero(data & 0xC0 != 0x80)  # where characters start in UTF-8
    first_letters = np.searchsorted(letters, edges)
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(first_letters))
    ends = np.append(letters[1:], len(data))
    for run in LETTER_RUNS:
        whole = np.flatnonzero(owner[:max(len(owner) - run + 1, 0)] == owner[run - 1:])
        sizes = np.maximum(np.diff(first_letters) - run + 1, 0)
        hashes = span_hashes(data, letters[whole], ends[whole + run - 1], EXACT)
        yield _slots(hashes, run), np.concatenate(([0], np.cumsum(sizes)))


def scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of class 1 for every text; one without features has that of the bias alone."""
    data, edges = utf8(texts)
    result = np.empty(len(texts))
    for first, last in slices(edges, BYTES_AT_ONCE):
        sums, counts = np.zeros(last - first), np.zeros(last - first)
        for slots, ends in feature_groups(data[edges[first]:edges[last]], edges[first:last + 1] - edges[first]):
            running = np.concatenate(([0.0], np.cumsum(weights[slots], dtype=np.float64)))
            sums += np.diff(running[ends])
            counts += np.diff(ends)
        result[first:last] = 1 / (1 + np.exp(-(sums / np.maximum(counts, 1) + bias)))
    return result


def fit(texts: list[str | None], labels: list[int], seed: int = 4) -> tuple[np.ndarray, float]:
    """Learn from labelled texts; returns each slot's weight and the bias, both for class 1 against class 0.

    Both classes weigh alike in the vectors' updates whatever their shares. Without
    texts of both classes every text scores the share of class 1 (one half if there are none).
    """
    share = (sum(labels) + 1) / (len(labels) + 2)
    if len(set(labels)) < 2:
        return np.zeros(1 << TABLE_BITS, np.float32), 0.0 if not labels else float(np.log(share / (1 - share)))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / DIMENSIONS, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2)
    examples = []
    for text in texts:
        groups = [slots for slots, _ in feature_groups(*utf8(pa.array([text], pa.string())))]
        slots, counts = np.unique(np.concatenate(groups), return_counts=True)
        examples.append((slots, (counts / max(counts.sum(), 1)).astype(np.float32)))
    balance = np.where(np.array(labels) == 1, 0.5 / np.mean(labels), 0.5 / (1 - np.mean(labels)))
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            slots, share_of = examples[i]
            rate = LEARNING_RATE * (1 - done / steps)
            average = share_of @ vectors[slots]
            logits = average @ layer + bias
            chances = np.exp(logits - logits.max())
            error = chances / chances.sum()
            error[labels[i]] -= 1
            error *= balance[i]
            back = (layer @ error).astype(np.float32)
            layer -= 0.1 * rate * np.outer(average, error).astype(np.float32)
            bias -= 0.01 * rate * error
            # Scaled by the largest share, so that long texts move their many features as well.
            vectors[slots] -= rate * np.outer(share_of / share_of.max(initial=1e-9), back) * 0.1
            done += 1
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "label", max_texts: int = 6000) -> tuple[np.ndarray, float]:
    """Fit to at most ``max_texts`` texts of ``docs`` that ``labels`` names, the ones whose hash is smallest.

    A text that is repeated with the same label counts once, so it cannot crowd out others.
    Labels are 0 or 1; rows with another or null label are left out. The sample is drawn
    from ids and hashes, and only its texts leave their place.
    """
    hashed = F.xxhash64(text_column).alias("hash")
    label = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    keyed = (docs.select(F.col(id_column).alias("id"), hashed).join(label.where("label in (0, 1)"), "id")
             .groupBy("hash", "label").agg(F.min("id").alias("id")))
    drawn = keyed.orderBy(F.xxhash64("hash", "label"), "hash", "label").limit(max_texts)
    texts = docs.select(F.col(id_column).alias("id"), hashed, F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(drawn), ["id", "hash"]).distinct().orderBy("hash", "label").collect()
    return fit([r.text for r in rows], [r.label for r in rows])


def quality(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a text has label 1, between 0 and 1; null counts as empty."""
    ship_package_by_value()
    weights, bias = model

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(scores(batch, weights, bias))

    return F.arrow_udf(batches, "double")(text)
