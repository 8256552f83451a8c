"""Scores of documents by prediction with partial matching (PPM) over bytes.

Context counts come from all training texts.  A context predicts the bytes that
followed it, gives the rest an escape probability (method C), and hands them to
its next shorter context without the bytes it has already predicted (symbol
exclusion).  The cost of a byte thus depends on its longest context only, so
it's worked out once for each distinct run of context and byte.

Every context counts, however rare, so the counts grow with the corpus and stay
in tables.  Texts are listed in chunks; a chunk sends its distinct runs to the
tables, dealt by context, and gets their costs back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.storage import stored
from fuelstar.llm.wordhash import hash_words, mix

# Bytes of context; a run of context and next byte takes six bytes of a code, the chunk's document the other two.
ORDER = 5
# Contexts up to this length have a bounded number of counts, which every task holds.
SHORT = 2
# Text of the documents whose words and runs are listed together; a task needs about 30 times as much memory.
CHUNK_BYTES = 6 << 20
# Parts that runs are dealt to: as many as keep a part's share of the text under PART_BYTES, and at least LEAST_PARTS.
PART_BYTES, LEAST_PARTS = 64 << 20, 512


def plain(text: bytes | None) -> bytes:
    """The modelled form of a text: A to Z in lower case, one space between words, no NUL bytes."""
    return b" ".join((text or b"").lower().replace(b"\0", b"\x01").split())


def _sum_by(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, in ascending order, with the sum of its times."""
    order = np.argsort(codes, kind="stable")
    codes, times = codes[order], times[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.empty(0, np.int64)
    return codes[first], np.add.reduceat(times, first) if len(first) else times


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``codes`` stand in a sorted table, and whether they do."""
    if not len(table):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


def _latest(codes: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of codes, which hold one byte in eight bits, the latest lowest."""
    return codes & np.int64((1 << 8 * size) - 1)


class ContextModel:
    """Predictions from ``counts``: for each context length, sorted codes of context and next byte, and how often they occur.

    Lengths start at 0, or go on from those of the model ``shorter``.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], shorter: ContextModel | None = None):
        if shorter:
            self.unseen, self.levels = shorter.unseen, list(shorter.levels)
        else:
            (grams, times), counts = counts[0], counts[1:]
            total, kinds = times.sum(), len(grams)
            # Bytes never seen share the escape evenly.
            self.unseen = (kinds / (total + kinds) if total else 1.0) / max(256 - kinds, 1)
            self.levels = [(grams, times / (total + kinds if kinds < 256 else total), np.empty(0, np.int64), np.empty(0))]
        for length, (grams, times) in enumerate(counts, len(self.levels)):
            contexts, index = np.unique(grams >> 8, return_inverse=True)
            sums, kinds = np.bincount(index, times, len(contexts)), np.bincount(index, minlength=len(contexts))
            # A byte that followed a context also followed its shorter ones.
            known, chances = self.levels[-1][:2]
            ruled_out = np.bincount(index, chances[_find(known, _latest(grams, length))[0]] if len(grams) else None, len(contexts))
            escape = kinds / (sums + kinds) / np.maximum(1 - ruled_out, 1e-9)
            self.levels.append((grams, times / (sums + kinds)[index], contexts, escape))

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Negative log10 probability of the last byte of each code after the bytes before it."""
        chance, open_ = np.ones(len(grams)), np.arange(len(grams))
        for length in range(len(self.levels) - 1, -1, -1):
            seen, chances, contexts, escape = self.levels[length]
            code = _latest(grams[open_], length + 1)
            at, found = _find(seen, code)
            chance[open_[found]] *= chances[at[found]]
            open_, code = open_[~found], code[~found]
            at, found = _find(contexts, code >> 8)
            chance[open_[found]] *= escape[at[found]]
        chance[open_] *= self.unseen
        return -np.log10(chance)


def text_runs(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes of ``order`` bytes and the next in texts with their ends: codes, and for each code and text that has it,
    the code's index and the text's, once for each time.

    Each text follows ``order`` zeros.
    """
    data = np.frombuffer(b"".join(bytes(order) + text + b"\0" for text in texts), dtype=np.uint8)
    sizes = np.array([len(text) + 1 for text in texts], dtype=np.int64)
    codes = np.zeros(len(data) - order, dtype=np.uint64)
    for k in range(order + 1):
        codes <<= np.uint64(8)
        codes |= data[k : k + len(codes)]
    # Codes that end in the zeros before a text belong to no text.
    own = np.ones(len(codes), dtype=bool)
    own[(np.cumsum(sizes + order)[:-1, None] - order + np.arange(order)).ravel()] = False
    codes = codes[own]
    codes <<= np.uint64(16)
    codes |= np.repeat(np.arange(len(texts), dtype=np.uint16), sizes)
    codes.sort()
    text = (codes & np.uint64(0xFFFF)).astype(np.uint16)
    codes >>= np.uint64(16)
    new = np.concatenate(([True], codes[1:] != codes[:-1]))
    return codes[new].astype(np.int64), np.cumsum(new, dtype=np.int32) - 1, text


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    return (mix(codes.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes: first the lowest byte of all, last the highest, so that sorted or small ones compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _dealt(part: np.ndarray, *columns: np.ndarray) -> tuple[pa.Array, list[pa.Array]]:
    """The parts that occur, and for each its packed values of every column in their order."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))) if len(part) else np.empty(0, np.int64)
    edges = np.append(first, len(part)).tolist()
    out = []
    for column in columns:
        column = column[order]
        out.append(pa.array([_packed(column[start:end]) for start, end in zip(edges[:-1], edges[1:], strict=True)], pa.binary()))
    return pa.array(part[first], pa.int32()), out


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_unpacked(value, kind) for value in column.to_pylist()] or [np.empty(0, kind)])


def _add_counts(parts: int):
    def add_counts(table: pa.Table) -> pa.Table:
        """Sum the counts of one part's codes and deal them by the last bytes of their contexts."""
        grams, times = _sum_by(_joined(table["grams"], np.int64), _joined(table["times"], np.int32).astype(np.int64))
        part, (grams, times) = _dealt(_part(_latest(grams >> 8, SHORT + 1), parts), grams, times)
        return pa.table({"ending": part, "grams": grams, "times": times})

    return add_counts


def _short_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams, times = _sum_by(_latest(_joined(batch["grams"], np.int64), SHORT + 1), _joined(batch["times"], np.int64))
        yield pa.RecordBatch.from_pydict({"gram": grams[times > 0], "n": times[times > 0]})


def _predict(short, order: int, parts: int):
    def predict(table: pa.Table) -> pa.Table:
        """Costs of the codes whose contexts end alike, dealt by context again."""
        grams, times = _joined(table["grams"], np.int64), _joined(table["times"], np.int64)
        seen = times > 0
        model = ContextModel([_sum_by(_latest(grams[seen], length + 1), times[seen]) for length in range(SHORT + 1, order + 1)], short.value)
        part, (codes, costs) = _dealt(_part(grams >> 8, parts), grams, model.costs(grams).astype(np.float32))
        return pa.table({"part": part, "chunk": pa.nulls(len(part), pa.int64()), "grams": codes, "costs": costs})

    return predict


def _hand_back(table: pa.Table) -> pa.Table:
    """The costs of one part's codes for every chunk that has them, in the chunk's order."""
    known = pc.is_null(table["chunk"])
    costs, asked = table.filter(known), table.filter(pc.invert(known))
    grams, costs = _joined(costs["grams"], np.int64), _joined(costs["costs"], np.float32)
    order = np.argsort(grams)
    grams, costs = grams[order], costs[order]
    found = [_packed(costs[np.searchsorted(grams, _unpacked(codes, np.int64))]) for codes in asked["grams"].to_pylist()]
    return pa.table({"chunk": asked["chunk"], "part": asked["part"], "costs": pa.array(found, pa.binary())})


def run_costs(listed: DataFrame, order: int, parts: int) -> DataFrame:
    """``chunk, part, costs`` for ``listed`` (``chunk, part, grams, times``): what each code costs by the counts of all chunks."""
    spark = listed.sparkSession
    summed = listed.select("part", "grams", "times").groupBy("part").applyInArrow(_add_counts(parts), "ending int, grams binary, times binary")
    counts = stored(summed, "context-counts")
    short = counts.select("grams", "times").mapInArrow(_short_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    grams, times = (short[name].to_numpy().astype(np.int64) for name in ("gram", "n"))
    shared = spark.sparkContext.broadcast(ContextModel([_sum_by(_latest(grams, length + 1), times) for length in range(min(SHORT, order) + 1)]))
    costs = counts.groupBy("ending").applyInArrow(_predict(shared, order, parts), "part int, chunk long, grams binary, costs binary")
    asked = listed.select("part", "chunk", "grams", F.lit(None).cast("binary").alias("costs"))
    return asked.unionByName(costs).groupBy("part").applyInArrow(_hand_back, "chunk long, part int, costs binary")


# Rows of a chunk: its documents have a negative place, its words WORDS, its context codes none.
WORDS = 0
LISTED = "chunk long, place int, documents binary, part int, grams binary, times binary"
_LISTED = pa.schema([("chunk", pa.int64()), ("place", pa.int32()), ("documents", pa.binary()), ("part", pa.int32()), ("grams", pa.binary()), ("times", pa.binary())])


def _rows(chunk: int, n: int, **columns: pa.Array) -> pa.RecordBatch:
    """``n`` rows of a chunk, NULL in the columns not given."""
    columns["chunk"] = pa.array(np.full(n, chunk))
    return pa.record_batch([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in _LISTED], schema=_LISTED)


def _stream(*batches: pa.RecordBatch) -> list[bytes]:
    """Record batches as compressed bytes."""
    out = []
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        out.append(sink.getvalue().to_pybytes())
    return out


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of at most 2**16 rows whose texts hold about ``CHUNK_BYTES``."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // CHUNK_BYTES + np.arange(len(sizes)) // (1 << 15)
    edges = np.append(np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))), len(sizes)) if len(sizes) else []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(start, end - start)


def _list(order: int, parts: int):
    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per chunk of documents: a row for each part of its words and of its codes, and three that hold the texts, the documents, and where words occur."""
        for whole in batches:
            for batch in _chunks(whole):
                ids: dict[bytes, int] = {b"": 0}  # the end of a text is a token too
                tokens, lengths, texts = [], [], []
                for text in batch["text"]:
                    text = plain(text.as_py())
                    words = text.split(b" ") if text else []
                    found = [ids.setdefault(word, len(ids)) for word in words]
                    tokens.append(np.array([*found, 0], dtype=np.int64))
                    lengths.append(len(found) + 1)
                    texts.append(text)
                if not tokens:
                    continue
                held_out = batch["held_out"].to_numpy(zero_copy_only=False)
                # Words are numbered in the order in which they are dealt, so their counts come back in it.
                keys = mix(np.array([0, *hash_words(b" ".join(ids))], dtype=np.uint64)).view(np.int64)
                dealt = np.argsort(_part(keys, parts), kind="stable")
                keys, number = keys[dealt], np.empty(len(keys), dtype=np.int64)
                number[dealt] = np.arange(len(keys))
                pairs = np.sort((number[np.concatenate(tokens)] << 16) | np.repeat(np.arange(len(tokens)), lengths))
                edges = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
                times = np.diff(np.append(edges, len(pairs)))
                word, place = pairs[edges] >> 16, pairs[edges] & 0xFFFF
                first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
                trained = np.add.reduceat(np.where(held_out[place], 0, times), first)
                chunk = uuid.uuid4().int >> 65
                part, (words, trained) = _dealt(_part(keys, parts), keys, trained.astype(np.int32))
                yield _rows(chunk, len(part), place=pa.array([WORDS] * len(part), pa.int32()), part=part, grams=words, times=trained)
                about = pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(lengths, pa.int64())], names=["doc_id", "held_out", "n_tokens"])
                # Steps between words and between places are small numbers, which compress well.
                step = np.diff(place, prepend=0).astype(np.int32)
                occurs = pa.record_batch([np.diff(word, prepend=0).astype(np.int32), step, times.astype(np.int32)], names=["word", "place", "times"])
                del tokens, pairs
                held = pa.record_batch([pa.array(texts, pa.large_binary())], names=["text"])
                yield _rows(chunk, 3, place=pa.array([-3, -2, -1], pa.int32()), documents=pa.array(_stream(held, about, occurs), pa.binary()))
                codes, index, text = text_runs(texts, order)
                times = np.bincount(index[~held_out[text]], minlength=len(codes)).astype(np.int32)
                part, (grams, times) = _dealt(_part(codes >> 8, parts), codes, times)
                yield _rows(chunk, len(part), part=part, grams=grams, times=times)

    return list_chunks


COUNTED = "chunk long, part int, counts binary, tokens long, distinct long"


def _count_words(table: pa.Table) -> pa.Table:
    """The counts of one part's words over all chunks, for every chunk that has them, in the chunk's order."""
    words, times = _sum_by(_joined(table["grams"], np.int64), _joined(table["times"], np.int32).astype(np.int64))
    found = [_packed(times[np.searchsorted(words, _unpacked(own, np.int64))]) for own in table["grams"].to_pylist()]
    # The part's totals stand in its first row.
    once = lambda n: pa.array([int(n)] + [0] * (len(found) - 1), pa.int64())
    return pa.table({"chunk": table["chunk"], "part": table["part"], "counts": pa.array(found, pa.binary()), "tokens": once(times.sum()), "distinct": once(np.count_nonzero(times))})


RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _add_up(tokens: int, distinct: int, order: int, parts: int):
    def add_up(table: pa.Table) -> pa.Table:
        """The scores of a chunk's documents from the counts of their words and the costs of their codes."""
        words = table.filter(pc.equal(table["place"], WORDS)).sort_by("part")
        dealt = table.filter(pc.is_null(table["place"])).sort_by("part")
        table = table.filter(pc.less(table["place"], WORDS)).sort_by("place")
        held, about, occurs = (pa.ipc.open_stream(table["documents"][i].as_py()).read_all() for i in range(3))
        codes, index, text = text_runs(held["text"].to_pylist(), order)
        costs = np.empty(len(codes))
        costs[np.argsort(_part(codes >> 8, parts), kind="stable")] = _joined(dealt["documents"], np.float32)
        score = -np.bincount(text, costs[index], about.num_rows)
        count = _joined(words["documents"], np.int64)
        word, place = (np.cumsum(occurs[name].to_numpy(), dtype=np.int64) for name in ("word", "place"))
        times = occurs["times"].to_numpy().astype(np.float64)
        logs = np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
        known = np.bincount(place, times * (count > 0)[word], about.num_rows).astype(np.int64)
        base = np.bincount(place, times * logs[word], about.num_rows)
        return pa.table({"doc_id": about["doc_id"], "held_out": about["held_out"], "n_tokens": about["n_tokens"], "n_known": known, "base_score": base, "score": score})

    return add_up


def score_documents(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Score every text by a PPM model and by word frequencies, both learned from the rows that aren't ``held_out``.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id, held_out,
    n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed token
    counts) and ``score`` (log10 probability by the PPM model of the text in
    lower case with one space between words, with contexts of ``order`` bytes, 5
    at most).  NULL texts are empty and consist of their end.  A NULL
    ``held_out`` counts as false.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    parts = max(LEAST_PARTS, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    listed = stored(rows.mapInArrow(_list(order, parts), LISTED), "words")
    words = listed.where(F.col("place") == WORDS).select("chunk", "part", "grams", "times")
    counts = stored(words.groupBy("part").applyInArrow(_count_words, COUNTED), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct")).first()
    costs = run_costs(listed.where("place is null").select("chunk", "part", "grams", "times"), order, parts)
    documents = listed.where(F.col("place") < WORDS).select("chunk", "place", "part", "documents")
    both = documents.unionByName(counts.select("chunk", F.lit(WORDS).alias("place"), "part", F.col("counts").alias("documents")))
    both = both.unionByName(costs.select("chunk", F.lit(None).cast("int").alias("place"), "part", F.col("costs").alias("documents")))
    scored = both.groupBy("chunk").applyInArrow(_add_up(totals["tokens"], totals["distinct"], order, parts), RESULT)
    return scored.withColumn("train_tokens", F.lit(totals["tokens"]).cast("long"))
