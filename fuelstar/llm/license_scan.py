"""Licence notices in texts, found by templates whose mandatory words must all match.

A template is compiled into an automaton over words: optional regions can be
passed by, replaceable regions take a stated wording or a stated number of any
words.  The longest run of words that every match holds is searched for first
in the whole text; only around it does the automaton run, so texts without
licence wording cost one search a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.license_templates import NAMES, NOTICES
from fuelstar.llm.terms import folded

NAME, NOTICE = "name", "notice"
SCHEMA = "doc_id long, n_words long, matches array<struct<label: string, kind: string, first_word: long, n_words: long>>"
_ARROW_MATCH = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
_MARKUP = re.compile(r"[\[\]{}|]|[^\s\[\]{}|]+")
_ANY_WORDS = re.compile(r"(\d+)-(\d+)")


class Template:
    """One licence's wording as an automaton over words.

    A state is a place in the template.  ``follow[state]`` has the states that
    a word leads to; the key ``None`` stands for any word.
    """

    def __init__(self, label: str, kind: str, wording: str):
        self.label, self.kind = label, kind
        self.follow: list[dict[bytes | None, set[int]]] = [{}]
        self._runs: list[tuple[list[bytes], int, int]] = [([], 0, 0)]
        self._marks = _MARKUP.findall(wording)
        self._at = 0
        self.final, _, _ = self._sequence({0}, top=True)
        if 0 in self.final or self._at < len(self._marks):
            raise ValueError(f"template without mandatory words or with an unopened region: {wording}")
        # The words that every match holds, and how many words may stand before them in a match.
        words, self.least_before, self.most_before = max(self._runs, key=lambda run: sum(map(len, run[0])))
        if not words:
            raise ValueError(f"template without mandatory words: {wording}")
        self.anchor = b" " + b" ".join(words) + b" "

    def _step(self, states: set[int], word: bytes | None) -> set[int]:
        self.follow.append({})
        for state in states:
            self.follow[state].setdefault(word, set()).add(len(self.follow) - 1)
        return {len(self.follow) - 1}

    def _sequence(self, states: set[int], top: bool = False) -> tuple[set[int], int, int]:
        """Take in marks up to the region's end; returns the last states, and the fewest and most words."""
        least = most = 0
        while self._at < len(self._marks) and self._marks[self._at] not in "]}|":
            mark = self._marks[self._at]
            self._at += 1
            if mark in "[{":
                states, low, high = self._region(states, optional=mark == "[")
                if top:
                    self._runs.append(([], least + low, most + high))
            else:
                words = folded(mark).split()
                for word in words:
                    states = self._step(states, word)
                low = high = len(words)
                if top:
                    self._runs[-1][0].extend(words)
            least, most = least + low, most + high
        return states, least, most

    def _region(self, before: set[int], optional: bool) -> tuple[set[int], int, int]:
        if not optional and (count := _ANY_WORDS.fullmatch(self._marks[self._at])):
            self._at += 2
            low, high = int(count[1]), int(count[2])
            after, states = set(before if low == 0 else ()), before
            for i in range(1, high + 1):
                states = self._step(states, None)
                after |= states if i >= low else set()
            return after, low, high
        after, sizes = set(before if optional else ()), [(0, 0)] if optional else []
        while True:
            states, low, high = self._sequence(before)
            after |= states
            sizes.append((low, high))
            if self._at == len(self._marks):
                raise ValueError("region without an end")
            self._at += 1
            if self._marks[self._at - 1] != "|":
                return after, min(s[0] for s in sizes), max(s[1] for s in sizes)

    def end(self, words: Sequence[bytes], start: int) -> int:
        """Where the longest match that begins at ``start`` ends; ``start`` if there is none."""
        states, found = {0}, start
        for at in range(start, len(words)):
            states = {s for state in states for key in (words[at], None) for s in self.follow[state].get(key, ())}
            if not states:
                break
            if states & self.final:
                found = at + 1
        return found

    def matches(self, text: bytes, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """First and past-the-end words of the matches in a text, leftmost and longest first, none inside another."""
        at = text.find(self.anchor)
        index = counted = done = 0
        while at >= 0:
            index += text.count(b" ", counted, at)
            counted = at
            for start in range(max(done, index - self.most_before), index - self.least_before + 1):
                if (end := self.end(words, start)) > index:
                    yield start, end
                    done = end
                    break
            at = text.find(self.anchor, at + 1)


@dataclass(frozen=True)
class Scanner:
    templates: tuple[Template, ...]

    def scan(self, text: str | bytes | None) -> tuple[int, list[dict]]:
        """The number of words, and all matches in order of their first words."""
        words = folded(text).split()
        joined = b" " + b" ".join(words) + b" "
        found = [
            {"label": t.label, "kind": t.kind, "first_word": start, "n_words": end - start}
            for t in self.templates
            if t.anchor in joined
            for start, end in t.matches(joined, words)
        ]
        return len(words), sorted(found, key=lambda m: (m["first_word"], m["label"], m["kind"]))


def scanner(names=NAMES, notices=NOTICES) -> Scanner:
    """The templates, compiled.  Names may stand anywhere; notices state that something is under a licence."""
    return Scanner(tuple([Template(label, NAME, text) for label, text in names] + [Template(label, NOTICE, text) for label, text in notices]))


def scan_licenses(docs: DataFrame, compiled: Scanner | None = None) -> DataFrame:
    """Licence wording in every text: ``doc_id, n_words`` and ``matches``.

    A match has its ``label``, its ``kind`` ('name' or 'notice'), the place of
    its ``first_word``, counted from 0, and ``n_words``.  Words are runs of
    letters and digits, compared with A to Z in lower case.  Matches of one
    template don't overlap; those of different templates may.  NULL and empty
    texts have no words and no matches.  Every row is scanned on its own, so
    repeated rows and rows without an id each give their row; other columns
    are ignored, and an empty table gives an empty result.
    """
    compiled = compiled or scanner()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [compiled.scan(text.as_py()) for text in batch["text"]]
            counts = pa.array([n for n, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, pa.array([m for _, m in found], _ARROW_MATCH)], ["doc_id", "n_words", "matches"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(scan, SCHEMA)
