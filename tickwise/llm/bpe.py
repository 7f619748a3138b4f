"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into words, and every distinct word is merged once per task. A short
word keeps its part boundaries and the ranks of adjacent parts in two arrays: the
smallest rank is found by scanning, its boundary is deleted and the neighbouring
ranks are refreshed. Long words keep the ranks in a heap, as scanning would take time
with the square of their length.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value

#: How byte-level vocabularies split text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT_WORD = 128
CACHED_WORDS = 500_000
NO_MERGE = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the others follow from 256 up.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Ids, merges and added tokens of a tokenizer file; ``words`` maps a word to its packed ids."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        model = content["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.ids = model["vocab"]
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.packed = {part: i.to_bytes(4, "little") for part, i in (self.ids | self.added).items()}
        self.letters = dict(enumerate(byte_letters()))
        self.words: dict[str, bytes] = {}

    def merge_short(self, word: str) -> list[str]:
        rank_of = self.ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(word, word[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            del bounds[i + 1], ranks[i]
            start, end = bounds[i], bounds[i + 1]
            merged = word[start:end]
            if i:
                ranks[i - 1] = rank_of((word[bounds[i - 1]:start], merged), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of((merged, word[end:bounds[i + 2]]), NO_MERGE)
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def merge_long(self, word: str) -> list[str]:
        """The same merges; ``end[i]`` is where the part that starts at ``i`` ends, 0 if none starts there."""
        n = len(word)
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap: list[tuple[int, int, int, int]] = []

        def push(a: int) -> None:
            if a >= 0 and (b := end[a]) < n:
                rank = self.ranks.get((word[a:b], word[b:end[b]]))
                if rank is not None:
                    heapq.heappush(heap, (rank, a, b, end[b]))

        for i in range(n):
            push(i)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if end[a] == b and end[b] == c:
                end[a], end[b], before[c] = c, 0, a
                push(before[a])
                push(a)
        return [word[a:b] for a, b in enumerate(end) if b]

    def encode_word(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self.letters)
        parts = self.merge_short(spelled) if len(spelled) <= SHORT_WORD else self.merge_long(spelled)
        return b"".join([self.packed[p] for p in parts])

    def encode(self, text: str, split: regex.Pattern, added: regex.Pattern | None) -> bytes:
        packed = []
        known = self.words
        for piece in added.split(text) if added else [text]:
            if piece in self.added:
                packed.append(self.packed[piece])
                continue
            words = split.findall(piece)
            for word, ids in zip(words, map(known.get, words)):
                if ids is None:
                    ids = self.encode_word(word)
                    if len(known) < CACHED_WORDS:  # frequent words come early, so the first ones stay
                        known[word] = ids
                packed.append(ids)
        return b"".join(packed)

    def spelling(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        byte_of = {letter: b for b, letter in self.letters.items()}
        spelled = {i: bytes([byte_of[letter] for letter in part]) for part, i in self.ids.items()
                   if part not in self.added}
        return spelled | {i: part.encode() for part, i in self.added.items()}


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of a text as packed little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer; the session's
    machine reads it, and tasks receive its content. Added tokens spelled out in a text
    become their ids. Null and empty texts have no ids (empty binary).
    """
    ship_package_by_value()
    content = Path(tokenizer_file).read_text(encoding="utf-8")

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(content)
        split = regex.compile(WORDS)
        spelled = "|".join(regex.escape(t) for t in sorted(vocabulary.added, key=len, reverse=True))
        added = regex.compile(f"({spelled})") if spelled else None
        for batch in texts:
            yield pa.array([vocabulary.encode(t.as_py() or "", split, added) for t in batch], pa.binary())

    return F.arrow_udf(batches, "binary")(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text that packed ids stand for; bytes that are not UTF-8 become U+FFFD. Null gives an empty text."""
    ship_package_by_value()
    content = Path(tokenizer_file).read_text(encoding="utf-8")

    def batches(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelling = Vocabulary(content).spelling()
        spelled = np.array([spelling.get(i, b"") for i in range(max(spelling) + 1)], object)
        for batch in packed:
            yield pa.array([b"".join(spelled[np.frombuffer(p or b"", "<u4")].tolist()).decode("utf-8", "replace")
                            for p in batch.to_pylist()], pa.string())

    return F.arrow_udf(batches, "string")(ids)
