"""Documents linked by the Jaccard similarity of their word n-grams.

The join finds every pair whose sets of word shingles are similar enough,
without listing the pairs of a group of copies:

1. Documents with equal shingle sets become one *text*.
2. Each set is dealt by hash into parts of a few shingles.  A shingle that only
   one of two sets has spoils one part, so similar sets have equal parts, and
   one of these is among the fullest few of each.  Texts that share such a part
   and have compatible sizes are chained together.  The connected groups of
   these chains hold every similar pair.  Unlike texts may share single
   shingles, the more the larger the corpus, but hardly ever a whole part, so
   groups don't grow together.
3. Inside a group, an adaptive multi-match prefix decides which texts are
   compared: a longer prefix costs more lookups but asks for more shared
   shingles, and each text takes the length with the least estimated cost.
   Large groups are cut into blocks, and each pair of blocks is one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.components import Forest, connected_components
from fuelstar.llm.storage import bit_table, has_bit, stored
from fuelstar.llm.wordhash import mix, shingle_set

# Share of a set's parts that are compared at most; the others may hold too few shingles to tell texts apart.
COMPARED = 0.75
LEAST_PARTS = 8
# Text bytes that a block of a group holds on average.
BLOCK_BYTES = 8 << 20
SALTS = 32
# Longest prefix extension that is tried, in shingles.
MOST_MATCHES = 6
# Cost of checking one candidate, in prefix lookups.
CHECK_COST = 40


def text_key(shingles: np.ndarray) -> int:
    """A 63-bit key of a shingle set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little") >> 1


def most_apart(n: int, other: int, percent: int) -> int:
    """Most shingles that only one of two sets of these sizes has if they are ``percent`` percent similar."""
    return (100 - percent) * (n + other) // (100 + percent)


def fullest_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts by which a set finds all sets at least ``percent`` percent similar.

    The number of parts is the same for all sizes with equally many binary
    digits.  A set that may be similar to one with a digit less is dealt into
    that one's number of parts too.
    """
    n, digits = len(shingles), len(shingles).bit_length()
    found = [_parts(shingles, digits, most_apart(n, 100 * n // percent, percent), percent)]
    shorter = (1 << (digits - 1)) - 1
    if 100 * shorter >= percent * n:
        found.append(_parts(shingles, digits - 1, most_apart(n, shorter, percent), percent))
    return np.concatenate(found)


def _parts(shingles: np.ndarray, digits: int, apart: int, percent: int) -> np.ndarray:
    """Keys of the ``apart + 1`` fullest parts; sets with at most ``apart`` shingles not in common share one of them."""
    n_parts = max(LEAST_PARTS, math.ceil((1 << digits) * (100 - percent) / (COMPARED * percent)))
    # The shingles are sorted, so those of a part stand together.
    part = ((shingles >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
    ends = np.searchsorted(part, np.arange(n_parts + 1, dtype=np.uint64))
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(shingles, dtype=np.uint64)))[ends]
    keys = mix(mix(np.arange(n_parts, dtype=np.uint64) + np.uint64(digits << 32)) + total[1:] - total[:-1])
    return keys[np.lexsort((keys, ends[:-1] - ends[1:]))[: apart + 1]]


def _profiles(size: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set((text.as_py() or b"").lower(), size) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "text_key": pa.array([text_key(s) if len(s) else None for s in sets], pa.int64()),
                "bytes": pa.array([len(text.as_py() or b"") for text in batch["text"]], pa.int64()),
            })

    return profile


def _part_keys(size: int, percent: int):
    def part_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies in one task are sent once
        for batch in batches:
            parts, keys, sizes = [], [], []
            for text in batch["text"]:
                found = shingle_set((text.as_py() or b"").lower(), size)
                if not len(found) or (key := text_key(found)) in done:
                    continue
                done.add(key)
                parts.append(fullest_parts(found, percent))
                keys.append(np.full(len(parts[-1]), key))
                sizes.append(np.full(len(parts[-1]), len(found)))
            if parts:
                yield pa.RecordBatch.from_pydict({
                    "part": np.concatenate(parts).view(np.int64), "size": np.concatenate(sizes), "text_key": np.concatenate(keys)
                })

    return part_keys


def _chains(percent: int):
    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link neighbours among the texts of a part, ordered by size, whose sizes allow the similarity."""
        forest, last = Forest(), None
        for batch in batches:
            part, size, key = (batch[c].to_numpy() for c in ("part", "size", "text_key"))
            if last is not None:
                part, size, key = (np.concatenate(([x], y)) for x, y in zip(last, (part, size, key), strict=True))
            near = (part[1:] == part[:-1]) & (100 * size[:-1] >= percent * size[1:]) & (key[1:] != key[:-1])
            for a, b in set(zip(key[:-1][near].tolist(), key[1:][near].tolist(), strict=True)):
                forest.join(a, b)
            if len(part):
                last = part[-1], size[-1], key[-1]
        yield _edge_batch(forest)

    return chains


def _edge_batch(forest: Forest) -> pa.RecordBatch:
    pairs = list(forest.edges())
    return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def similar_texts(sets: list[np.ndarray], percent: int, own: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the earlier sets at least ``percent`` percent similar to it.

    ``own`` holds a block number for each set; if given, only sets of
    different blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    _, ids, counts = np.unique(flat, return_inverse=True, return_counts=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    # Positions of the shingles in each set, rare ones first, and the prefix extension that takes them in.
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((ids, counts[ids], owner))
    ids = ids[order]
    base = sizes - (-(-percent * sizes // 100)) + 1
    level = np.maximum(np.arange(len(ids)) - starts[owner] - base[owner] + 2, 1)
    kept = np.flatnonzero(level <= MOST_MATCHES)
    by_id = kept[np.argsort(ids[kept], kind="stable")]
    first = np.searchsorted(ids[by_id], np.arange(len(counts) + 1))
    by_owner, by_level = owner[by_id], level[by_id]
    mark = np.zeros(len(counts), dtype=bool)
    for i in range(len(sets)):
        mine = ids[starts[i] : starts[i + 1]]
        reach = level[starts[i] : starts[i + 1]]
        spans = [np.arange(first[t], first[t + 1]) for t in mine[reach <= MOST_MATCHES]]
        at = np.concatenate(spans)
        deep = np.maximum(by_level[at], np.repeat(reach[reach <= MOST_MATCHES], [len(s) for s in spans]))
        who = by_owner[at]
        good = who < i
        if own is not None:
            good &= own[who] != own[i]
        who, deep = who[good], deep[good]
        if not len(who):
            continue
        # A prefix extended by m - 1 shingles on both sides must give m matches.
        best = None
        for m in range(1, MOST_MATCHES + 1):
            matched = np.bincount(who[deep <= m], minlength=i)
            # Sets too small for m matches have all their shingles in the prefix and share as many as they need.
            found = np.flatnonzero((matched >= np.minimum(m, -(-percent * np.maximum(sizes[:i], sizes[i]) // 100))) & (matched > 0))
            cost = np.count_nonzero(deep <= m) + CHECK_COST * len(found)
            if best is None or cost < best[0]:
                best = cost, found
            elif cost > 2 * best[0]:
                break
        found = best[1]
        found = found[(100 * np.minimum(sizes[found], sizes[i])) >= percent * np.maximum(sizes[found], sizes[i])]
        if not len(found):
            continue
        mark[mine] = True
        spans = [ids[starts[j] : starts[j + 1]] for j in found]
        common = np.add.reduceat(mark[np.concatenate(spans)].astype(np.int64), np.concatenate(([0], np.cumsum(sizes[found])[:-1])))
        mark[mine] = False
        yes = found[100 * common >= percent * (sizes[found] + sizes[i] - common)]
        if len(yes):
            yield i, yes


def _linked(size: int, percent: int):
    def linked(table: pa.Table) -> pa.Table:
        """Edges between the similar texts of a block or of two blocks, and for each text the documents it's linked to (``b`` NULL)."""
        unlike = table["left"][0].as_py() != table["right"][0].as_py()
        sets, keys, blocks, copies = [], [], [], []
        done: set[int] = set()
        for text, key, block, same in zip(table["text"], *(table[name].to_pylist() for name in ("text_key", "block", "copies")), strict=True):
            found = shingle_set((text.as_py() or b"").lower(), size)
            # Rows that repeat a document's id come along with it; each text counts once, by its own row.
            if len(found) and key not in done and text_key(found) == key:
                done.add(key)
                sets.append(found)
                keys.append(key)
                blocks.append(block)
                copies.append(same)
        forest, copies = Forest(), np.array(copies, dtype=np.int64)
        links = np.zeros(len(sets), dtype=np.int64)
        if sets:
            for i, others in similar_texts(sets, percent, np.array(blocks) if unlike else None):
                links[i] += copies[others].sum()
                links[others] += copies[i]
                for j in others.tolist():
                    forest.join(keys[i], keys[j])
        edges, some = _edge_batch(forest), np.flatnonzero(links)
        counted = pa.table({"a": pa.array([keys[i] for i in some], pa.int64()), "b": pa.nulls(len(some), pa.int64()), "links": links[some]})
        return pa.concat_tables([pa.Table.from_batches([edges]).append_column("links", pa.nulls(edges.num_rows, pa.int64())), counted])

    return linked


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` percent similar.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns,
    for every row, ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id``, the smallest ``doc_id`` reachable by links, itself
    included, and ``n_links``, the number of other rows similar to it.  Words are compared with A to Z in lower case.  A text with
    fewer than ``size`` words is one shingle.  Empty and NULL texts have none
    and link to nothing.  Rows that repeat a ``doc_id`` are judged by their
    own texts.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    spark = docs.sparkSession
    profile = stored(texts.mapInArrow(_profiles(size), "doc_id long, n_shingles long, text_key long, bytes long"), "profiles")
    parts = texts.select("text").mapInArrow(_part_keys(size, percent), "part long, size long, text_key long")
    chained = parts.repartition("part").sortWithinPartitions("part", "size", "text_key").mapInArrow(_chains(percent), "a long, b long")
    groups = connected_components(chained)

    # One document stands for each text; its group is cut into blocks by the bytes it holds.
    first = profile.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes"), F.count("*").alias("copies"))
    members = first.join(groups.withColumnRenamed("node", "text_key"), "text_key").select("doc_id", "text_key", "component", "bytes", "copies")
    members = stored(members, "members")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks")).where("blocks > 1")
    # The members of a large group meet its number of blocks in several tasks.
    salted = blocks.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = members.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    placed = dealt.join(salted, ["component", "salt"], "left").select("doc_id", "text_key", "component", "copies", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    wanted = spark.sparkContext.broadcast(bit_table(members, F.xxhash64("doc_id")))

    def may_be_member(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(has_bit(wanted.value, batch["key"].to_numpy()))).select(["doc_id", "text"])

    # Most texts are in no group; they stay where they are.
    likely = texts.withColumn("key", F.xxhash64("doc_id")).mapInArrow(may_be_member, "doc_id long, text binary")
    held = likely.join(placed, "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).cast("int"))
    paired = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "text_key", "copies", "text"
    )
    links = stored(paired.groupBy("component", "left", "right").applyInArrow(_linked(size, percent), "a long, b long, links long"), "links")
    counted = links.where("b is null").groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))
    linked = connected_components(links.where("b is not null").select("a", "b")).withColumnRenamed("node", "text_key")

    named = first.select("text_key", F.col("doc_id").alias("first_id"), "copies").join(linked, "text_key", "left").join(counted, "text_key", "left")
    # Copies of a text are linked to each other too.
    named = named.select("text_key", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "text_key").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(lowest, "component").select("text_key", "component_id", "n_links")
    return profile.join(labels, "text_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
