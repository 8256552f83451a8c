"""Removal of long passages that an earlier document already holds.

Every window of consecutive words has a *minimiser*, the smallest hash among
its short word n-grams.  Neighbouring windows mostly share it, so a run of them
travels as one packed string to the bucket of its minimiser, where equal
windows meet and are compared word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.storage import bit_table, has_bit, stored
from fuelstar.llm.wordhash import hash_windows, hash_words

# Words of the n-grams that minimisers are chosen from.
GRAM = 8
# A minimiser with more than this share of all entries sends its windows one by one.
HEAVY_SHARE = 1e-4


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every ``size`` consecutive ones."""
    n, width = len(values) - size + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[size - width : size - width + n])


def minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of every window of ``window`` words."""
    gram = min(GRAM, window)
    return sliding_min(hash_windows(words, gram), window - gram + 1)


def _entries(window: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(minimisers(hash_words(text.as_py() or b""), window).view(np.int64)) for text in batch["text"]]
            docs = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), [len(x) for x in found])
            yield pa.RecordBatch.from_pydict({"minimiser": pa.array(np.concatenate(found) if found else [], pa.int64()), "doc_id": pa.array(docs, pa.int64())})

    return entries


ROWS = "minimiser long, doc_id long, text_key long, start long, windows long, packed binary"


def _cut(window: int, shared, heavy: np.ndarray):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of windows with one minimiser, packed; copies within a batch are settled here.

        A row without a packed string says that its windows are known to start in a smaller document;
        it needs no bucket and goes where its document id sends it.
        """
        for batch in batches:
            rows: list[tuple] = []
            first: dict[bytes, int] = {}
            batch = batch.sort_by("doc_id")
            for doc, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                hashes = hash_words(text)
                low = minimisers(hashes, window)
                common = has_bit(shared.value, low)
                if not common.any():
                    continue
                alone = np.isin(low, heavy)
                starts = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | alone[1:])))
                ends = np.append(starts[1:], len(low))
                own = np.where(alone, hash_windows(hashes, window), low).view(np.int64) if alone.any() else low.view(np.int64)
                words = text.split()
                keep = common[starts]
                for a, b in zip(starts[keep].tolist(), ends[keep].tolist(), strict=True):
                    packed = b" ".join(words[a : b + window - 1])
                    known = first.setdefault(packed, doc) < doc
                    rows.append((int(own[a]) if not known else doc, doc, key, a, b - a, None if known else packed))
                    if len(rows) >= 20_000:
                        yield _batch(rows, ROWS)
                        rows = []
            yield _batch(rows, ROWS)

    return cut


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * (schema.count(",") + 1)
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[kind]) for x, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


SPANS = "doc_id long, text_key long, start long, windows long"


def _repeats(window: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows that a smaller document holds; rows come by minimiser, then by document."""
        current, first = None, {}
        for batch in batches:
            out: list[tuple] = []
            for minimiser, doc, key, start, windows, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if packed is None:
                    out.append((doc, key, start, windows))
                    continue
                if minimiser != current:
                    current, first = minimiser, {}
                ends = [-1]
                for word in packed.split(b" "):
                    ends.append(ends[-1] + len(word) + 1)
                run = 0
                for i in range(windows):
                    if first.setdefault(packed[ends[i] + 1 : ends[i + window]], doc) < doc:
                        run += 1
                    elif run:
                        out.append((doc, key, start + i - run, run))
                        run = 0
                if run:
                    out.append((doc, key, start + windows - run, run))
            yield _batch(out, SPANS)

    return repeats


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Runs of windows whose words also start in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id, text_key, start,
    windows``: the windows that start at word ``start`` (from 0) and the next
    ``windows - 1`` words are repeats.  ``text_key`` tells rows apart that
    share a ``doc_id``.  Rows without an id or a text have no repeats, and
    texts shorter than a window none either.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")
    )
    # Only minimisers of two documents or more can hold repeats.  The filter's size is fixed; a false positive
    # sends a run that finds no partner.
    entries = texts.select("doc_id", "text").mapInArrow(_entries(window), "minimiser long, doc_id long")
    counted = entries.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    counted = stored(counted.where("low < high"), "shared-minimisers")
    shared = spark.sparkContext.broadcast(bit_table(counted, F.col("minimiser")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    heavy = np.array([r[0] for r in counted.where(F.col("n") > max(100, HEAVY_SHARE * total)).select("minimiser").collect()], dtype=np.int64)

    runs = texts.mapInArrow(_cut(window, shared, heavy.view(np.uint64)), ROWS)
    dealt = runs.repartition("minimiser").sortWithinPartitions("minimiser", "doc_id")
    return dealt.mapInArrow(_repeats(window), SPANS)


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Texts without the words that lie in a window repeated from a smaller document.

    Returns ``doc_id, n_words, n_removed, kept`` for every row of ``docs``;
    ``kept`` holds the other words as UTF-8, joined by one space.  Windows are
    judged on the input, not on what is left of it.  A NULL text has no words.
    """
    spans = repeated_passages(docs, window).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("spans")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                words = (text.as_py() or b"").split()
                out, at = [], 0
                for span in spans or ():
                    out += words[at : span["start"]]
                    at = max(at, span["start"] + span["windows"] + window - 1)
                out += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(out))
                kept.append(b" ".join(out))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary())
            })

    joined = texts.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept binary")
