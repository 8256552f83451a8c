"""Words of UTF-8 texts as arrays of 64-bit hashes, computed with numpy over whole texts.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Hashes of words and of windows of words come from prefix sums of a polynomial,
so each costs the same whatever its length.
"""

from __future__ import annotations

import re

import numpy as np

SPACES = b"\t\n\x0b\x0c\r "
_SPACE = re.compile(b"[\t-\r ]")
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
# Longest stretch of text hashed in one go; longer texts are cut between words.
PIECE = 1 << 20
BYTE_FACTOR = 0x9E3779B97F4A7C15
WINDOW_FACTOR = 0xD6E8FEB86659FD93

_power_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd factor modulo 2**64, and those of its inverse."""
    found = _power_tables.get(factor)
    if found is None or len(found[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        tables = []
        for base in (factor, pow(factor, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        found = _power_tables[factor] = (tables[0], tables[1])
    return found


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte positions of the words in a byte array."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=solid[1:-1])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def _hash_piece(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data)
    power, inverse = _powers(BYTE_FACTOR, len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def hash_words(text: bytes) -> np.ndarray:
    """One hash per word, in text order."""
    if len(text) <= PIECE:
        return _hash_piece(text)
    parts, at = [], 0
    while at < len(text):
        space = _SPACE.search(text, at + PIECE)
        end = space.start() if space else len(text)
        parts.append(_hash_piece(text[at:end]))
        at = end
    return np.concatenate(parts)


def hash_windows(words: np.ndarray, size: int, factor: int = WINDOW_FACTOR) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    power, inverse = _powers(factor, len(words) + 1)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * power[: len(words)], out=total[1:])
    return mix((total[size:] - total[:n]) * inverse[:n] + np.uint64(size))


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in ascending order, each once."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; a shorter text is one shingle, an empty one none."""
    words = hash_words(text)
    return distinct(hash_windows(words, min(size, len(words)))) if len(words) else words
