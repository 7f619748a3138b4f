"""Licence texts and notices inside documents.

A passage is a document, a paragraph, a line or a sentence, which may run over several
lines of its paragraph. It is compared with
licence templates by the Dice coefficient of their sets of word bigrams. Two sets can
reach the wanted coefficient only if their sizes are close, so most templates are
left out by size alone. A line with an SPDX licence identifier names its licences itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.shipping import ship_package_by_value
from tickwise.llm.license_templates import UNNAMED, all_templates

#: Notices, file headers and licence texts by SPDX identifier.
TEMPLATES = all_templates()

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?:;])(?:[ \t\r]+|$)")
SPDX_LINE = re.compile(r"SPDX-License-Identifier:(.*)", re.IGNORECASE)
SPDX_NAME = re.compile(r"[a-z0-9][a-z0-9.-]*[a-z0-9]")

FOUND = "array<struct<license: string, similarity: double, line: int>>"


def bigrams(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


def normalised(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    return WORD.findall(text.lower())


def spdx_names(line: str) -> list[str]:
    """Lower-case licence identifiers that follow the SPDX tag in a line, without "only" and "or later"."""
    return [name.removesuffix("-only").removesuffix("-or-later")
            for expression in SPDX_LINE.findall(line) for name in SPDX_NAME.findall(expression.lower())]


def paragraphs(text: str) -> Iterator[tuple[int, list[str]]]:
    """``(number of the first line, lines)`` of every run of lines with words."""
    for has_words, run in groupby(enumerate(text.split("\n")), lambda line: WORD.search(line[1]) is not None):
        if has_words:
            numbers, lines = zip(*run)
            yield numbers[0], list(lines)


def line_sentences(line: str) -> list[tuple[list[str], bool]]:
    """The words of each sentence or part of one in a line, and whether the sentence ends there."""
    *ended, rest = SENTENCE_END.split(line)
    parts = [(normalised(part), True) for part in ended]
    return parts + [(normalised(rest), False)] if rest else parts


class Templates:
    """Templates in order of size, for lookups by size bounds."""

    def __init__(self, texts: dict[str, list[str]], similarity: float):
        sets = [(bigrams(normalised(t)), name) for name, of_name in texts.items() for t in of_name]
        self.sets = sorted(sets, key=lambda s: (len(s[0]), s[1]))
        self.sizes = [len(s) for s, _ in self.sets]
        self.known = set().union(*(s for s, _ in self.sets))
        self.names = {name.lower(): name for name in texts}
        self.similarity = similarity
        self.ratio = similarity / (2 - similarity)  # the smaller set has this share of the larger one at least

    def best(self, words: list[str]) -> tuple[float, str] | None:
        """The most similar template that reaches the wanted similarity; ties go to the first name."""
        if not self.sizes or len(words) - 1 < self.ratio * self.sizes[0]:
            return None
        passage = bigrams(words)
        size = len(passage)
        shared = passage & self.known
        if 2 * len(shared) < self.similarity * size:
            return None
        low, high = bisect_left(self.sizes, self.ratio * size - 1e-9), bisect_right(self.sizes, size / self.ratio + 1e-9)
        scored = [(2 * len(shared & s) / (size + len(s)), name) for s, name in self.sets[low:high]]
        return min((s for s in scored if s[0] >= self.similarity), key=lambda s: (-s[0], s[1]), default=None)

    def scan(self, text: str) -> list[tuple[str, float, int]]:
        """``(license, similarity, line)`` for each licence found: its best passage, the first of equals."""
        found: dict[str, tuple[float, int]] = {}

        def note(match: tuple[float, str] | None, line: int) -> None:
            if match and match[1] != UNNAMED and (-match[0], line) < (-found.get(match[1], (0.0, 0))[0], found.get(match[1], (0.0, 0))[1]):
                found[match[1]] = (match[0], line)

        def look(words: list[str], line: int) -> None:
            note(self.best(words), line)

        whole: list[str] = []
        for begin, lines in paragraphs(text):
            paragraph: list[str] = []
            sentence: list[str] = []
            start = begin
            for number, line in enumerate(lines, begin):
                words: list[str] = []
                parts = line_sentences(line)
                for part, ends in parts:
                    if not sentence:
                        start = number
                    words += part
                    sentence += part
                    if len(parts) > 1:
                        look(part, number)
                    if ends:
                        if start < number:
                            look(sentence, start)
                        sentence = []
                look(words, number)
                for name in spdx_names(line):
                    if name in self.names:
                        note((1.0, self.names[name]), number)
                paragraph += words
            look(sentence, start)
            look(paragraph, begin)
            whole += paragraph
        look(whole, 0)
        return [(name, *found[name]) for name in sorted(found)]


def licenses(text: Column, templates: dict[str, list[str]] | None = None, similarity: float = 0.8) -> Column:
    """Licences found in a text: name, similarity, and the line (from 0) where the best passage starts."""
    ship_package_by_value()
    texts = TEMPLATES if templates is None else templates
    kind = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("line", pa.int32())]))

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Templates(texts, similarity)
        for batch in batches:
            found = [[dict(zip(("license", "similarity", "line"), f)) for f in known.scan(t or "")]
                     for t in batch.to_pylist()]
            yield pa.array(found, kind)

    return F.arrow_udf(scan, FOUND)(text)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: dict[str, list[str]] | None = None, similarity: float = 0.8) -> DataFrame:
    """The licences that every document names or contains.

    Returns one row per input row: ``(<id_column>, licenses)``, sorted by licence name.
    ``templates`` maps names to texts, of two words or more; a passage that is most
    similar to a text under the empty name does not count. Null and empty texts, and
    texts that match no template, have an empty list. Other columns of ``docs`` are
    not read.
    """
    return docs.select(F.col(id_column), licenses(F.col(text_column), templates, similarity).alias("licenses"))
