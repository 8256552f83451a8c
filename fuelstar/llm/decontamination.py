"""Benchmark items that stand in documents, whole or nearly so.

Documents are read through windows as long as the items.  Each window has a
SimHash fingerprint; cut into blocks, two fingerprints within the search radius
must nearly agree in one block, so a table of the items' blocks with a few bits
flipped finds every item in reach.  Found pairs are decided by the weighted
Jaccard similarity of their word shingles.  A document shorter than an item is
one window, compared with all longer items that share a shingle with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.wordhash import distinct, hash_windows, hash_words

SHINGLE = 5
# Four blocks of 16 bits, each searched with up to FLIPS bits flipped, find all fingerprints up to RADIUS bits away.
BLOCKS, FLIPS = 4, 3
RADIUS = BLOCKS * (FLIPS + 1) - 1
# Items whose tables are held by a task at a time; more items take more passes.
ITEMS_AT_ONCE = 2_000
_BITS = np.arange(64, dtype=np.uint64)
_FLIPPED = np.array([sum(1 << b for b in bits) for n in range(FLIPS + 1) for bits in combinations(range(16), n)], dtype=np.int64)


def shingle_size(words: int) -> int:
    return min(SHINGLE, words)


def bit_sums(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums, per bit, of the shingles' weights with the sign of their bits."""
    signs = ((shingles[:, None] >> _BITS) & np.uint64(1)).astype(np.float32) * 2 - 1
    return np.concatenate((np.zeros((1, 64)), np.cumsum(signs * weights[:, None], axis=0, dtype=np.float64)))


def fingerprints(sums: np.ndarray, shingles: int) -> np.ndarray:
    """SimHash of every run of ``shingles`` neighbours."""
    positive = (sums[shingles:] - sums[:-shingles]) > 1e-6
    return np.packbits(positive, axis=1, bitorder="little").view(np.uint64).ravel()


class ItemTables:
    """Benchmark items by length, with tables of their fingerprint blocks.

    ``shared`` has, in ascending order, the shingles that several items of the
    whole benchmark hold, and how many do; ``total`` is the number of its items.
    """

    def __init__(self, items: list[tuple[int, bytes]], shared: tuple[np.ndarray, np.ndarray], total: int):
        self.by_length: dict[int, dict] = {}
        words = {item: hash_words(text.lower()) for item, text in items}
        sets = {item: distinct(hash_windows(w, shingle_size(len(w)))) for item, w in words.items() if len(w)}
        self.shingles = distinct(np.concatenate(list(sets.values()))) if sets else np.empty(0, np.uint64)
        # A shingle that many items share says less about each of them.
        self.shared, self.full, self.known = shared[0], np.log1p(max(total, 1)), np.log1p(total / shared[1])
        for item, w in words.items():
            if len(w):
                held = hash_windows(w, shingle_size(len(w)))
                print_ = fingerprints(bit_sums(held, self.weights(held)), len(held))[0]
                group = self.by_length.setdefault(len(w), {"ids": [], "sets": [], "prints": []})
                group["ids"].append(item)
                group["sets"].append(sets[item])
                group["prints"].append(print_)
        # Which items have each shingle, for documents shorter than an item.
        self.items = [item for item in sets if len(words[item]) > SHINGLE]
        self.lengths = np.array([len(words[item]) for item in self.items], dtype=np.int64)
        self.totals = np.array([self.weights(sets[item]).sum() for item in self.items])
        held = np.concatenate([sets[item] for item in self.items]) if self.items else np.empty(0, np.uint64)
        order = np.argsort(held, kind="stable")
        self.held, self.holders = held[order], np.repeat(np.arange(len(self.items)), [len(sets[item]) for item in self.items])[order]
        for group in self.by_length.values():
            prints = np.array(group["prints"], dtype=np.uint64)
            group["prints"] = prints
            group["tables"] = []
            for block in range(BLOCKS):
                keys = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)[:, None] ^ _FLIPPED
                order = np.argsort(keys, axis=None, kind="stable")
                group["tables"].append((keys.ravel()[order], np.repeat(np.arange(len(prints)), len(_FLIPPED))[order]))

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shared):
            return np.full(len(shingles), self.full)
        at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
        return np.where(self.shared[at] == shingles, self.known[at], self.full)

    def near(self, group: dict, prints: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a window and an item whose fingerprints are at most ``RADIUS`` bits apart."""
        found = set()
        for block, (keys, owners) in enumerate(group["tables"]):
            wanted = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
            count = high - low
            window = np.repeat(np.arange(len(prints)), count)
            item = owners[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
            close = np.bitwise_count(prints[window] ^ group["prints"][item]) <= RADIUS
            found.update(zip(window[close].tolist(), item[close].tolist(), strict=True))
        return found

    def longer(self, words: np.ndarray, least: float) -> Iterator[tuple[int, int, int, float]]:
        """Items longer than a whole text that are similar to it."""
        if len(words) < SHINGLE or not (self.lengths > len(words)).any():
            return
        own = distinct(hash_windows(words, SHINGLE))
        weights = self.weights(own)
        low, high = np.searchsorted(self.held, own), np.searchsorted(self.held, own, side="right")
        count = high - low
        holders = self.holders[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
        common = np.bincount(holders, np.repeat(weights, count), len(self.items))
        similarity = common / (weights.sum() + self.totals - common)
        for at in np.flatnonzero((similarity >= least - 1e-9) & (self.lengths > len(words))):
            yield self.items[at], 0, len(words), float(similarity[at])

    def matches(self, text: bytes, least: float) -> Iterator[tuple[int, int, int, float]]:
        """The best window for each item that the text holds: item, first word, words, similarity."""
        words = hash_words(text.lower())
        yield from self.longer(words, least)
        held: dict[int, tuple] = {}
        for size in {shingle_size(n) for n in self.by_length if n <= len(words)}:
            shingles = hash_windows(words, size)
            at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
            held[size] = shingles, np.flatnonzero(self.shingles[at] == shingles)
        for length, group in self.by_length.items():
            size = shingle_size(length)
            if length > len(words) or not len(held[size][1]):
                continue
            shingles, hits = held[size]
            run = length - size + 1
            # A similar window shares a shingle with an item, so only stretches around such shingles are read.
            cuts = np.flatnonzero(np.diff(hits) > run) + 1
            for part in np.split(hits, cuts):
                start = max(0, part[0] - run + 1)
                near = shingles[start : part[-1] + run]
                if len(near) < run:
                    continue
                weights = self.weights(near)
                best: dict[int, tuple[float, int]] = {}
                for window, item in self.near(group, fingerprints(bit_sums(near, weights), run)):
                    own, other = distinct(near[window : window + run]), group["sets"][item]
                    common = self.weights(np.intersect1d(own, other, assume_unique=True)).sum()
                    similarity = common / (self.weights(own).sum() + self.weights(other).sum() - common)
                    if similarity >= least - 1e-9:
                        best[item] = max(best.get(item, (0.0, 0)), (float(similarity), -window))
                for item, (similarity, window) in best.items():
                    yield group["ids"][item], int(start - window), length, similarity


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each item, and a NULL for the item itself."""
    for batch in batches:
        words = [hash_words(text.as_py().lower()) for text in batch["text"]]
        sets = [distinct(hash_windows(w, shingle_size(len(w)))).view(np.int64) for w in words if len(w)]
        held = pa.array(np.concatenate(sets) if sets else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([held, pa.nulls(len(sets), pa.int64())])], ["shingle"])


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Places where documents hold a benchmark item at a similarity of ``least`` or more.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Returns ``doc_id, item_id, start_word, n_words, similarity``,
    one row for each item and stretch of a document.  Words are compared with
    A to Z in lower case; an item of fewer than five words is one shingle.  A
    document shorter than an item is compared as a whole.
    Empty or NULL texts hold nothing and are held by nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    wanted = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
    passes = max(1, -(-wanted.count() // (ITEMS_AT_ONCE * 3 // 4)))
    counts = wanted.select("text").mapInArrow(_item_shingles, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
    counts = counts.where("n > 1 or shingle is null").toArrow()
    total = sum(counts.filter(pc.is_null(counts["shingle"]))["n"].to_pylist())
    counts = counts.filter(pc.is_valid(counts["shingle"]))
    shingles, times = counts["shingle"].to_numpy().astype(np.int64).view(np.uint64), counts["n"].to_numpy()
    weighed = spark.sparkContext.broadcast((np.sort(shingles), times[np.argsort(shingles)]))
    kind = "doc_id long, item_id long, start_word long, n_words long, similarity double"
    schema = pa.schema([(x.split()[0], pa.float64() if x.endswith("double") else pa.int64()) for x in kind.split(", ")])
    found = None
    for turn in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast([(r["item_id"], bytes(r["text"])) for r in part])

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            tables = ItemTables(shared.value, weighed.value, total)
            for batch in batches:
                rows = [(doc, *m) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True) for m in tables.matches(text.as_py() or b"", least)]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

        one = texts.mapInArrow(search, kind)
        found = one if found is None else found.unionByName(one)
    return found
