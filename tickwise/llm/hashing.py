"""Hashes of all words of many texts at once, for use inside tasks.

A word's hash is a polynomial in its bytes, read off prefix sums modulo 2^64, so no
word becomes a Python object. Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
AT_ONCE = 1 << 20

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
EXACT = np.arange(256, dtype=np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _powers(length: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2^64. They are cheap, and a cache would travel to every task."""
    factors = np.ones((2, length + 1), np.uint64)
    factors[0, 1:], factors[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return np.cumprod(factors, axis=1, dtype=np.uint64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and where each text starts, with the end last; null counts as empty."""
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    buffer = flat.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[edges[0]:edges[-1]] if buffer else np.zeros(0, np.uint8)
    return data, edges - edges[0]


def slices(edges: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs ``(first, last)`` of texts of about ``size`` bytes; a longer text is a run of its own."""
    first = 0
    while first < len(edges) - 1:
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + size, side="right")) - 1)
        yield first, last
        first = last


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, so that a task holds no more than one large row outside the batch."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def word_spans(data: np.ndarray, edges: np.ndarray, is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end. ``is_gap`` tells for each byte value whether it parts words."""
    gap = is_gap[data]
    after_gap = np.ones(len(data) + 1, bool)
    after_gap[1:] = gap
    after_gap[edges] = True
    before_gap = np.append(gap, True)
    before_gap[edges] = True
    return np.flatnonzero(~gap & after_gap[:-1]), np.flatnonzero(~gap & before_gap[1:]) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = LOWER) -> np.ndarray:
    """Hashes of spans in order. ``letters`` maps bytes before hashing; by default it lower-cases A-Z."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        offset = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, offset + AT_ONCE, side="right")))
        length = int(ends[last - 1] - offset)
        powers, inverses = _powers(length)
        terms = (letters[data[offset:offset + length]].astype(np.uint64) + np.uint64(1)) * powers[:length]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        a, b = starts[first:last] - offset, ends[first:last] - offset
        hashes[first:last] = (sums[b] - sums[a]) * inverses[a]
        first = last
    return mixed(hashes)


def word_hashes(data: np.ndarray, edges: np.ndarray, letters: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and how many words each text has."""
    starts, ends = word_spans(data, edges)
    return span_hashes(data, starts, ends, letters), np.diff(np.searchsorted(starts, edges))
