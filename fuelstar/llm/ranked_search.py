"""The best documents for each query text by whole-number BM25 scores, exact.

All documents are read once.  A document keeps its length and, for terms that
may be in a query, how often it holds them; a bit table of fixed size tells
these terms, however many queries there are.

The search packs these rows into segments.  A segment lists the documents of
each term with their impacts (the parts of their scores), and joins the lists
of its most frequent terms pair by pair: a pair's bound is the highest sum that
any document reaches with both.  For a query, terms are taken in order of
their highest impacts.  Terms whose bounds together stay below the score that a
hit needs are not searched; pairs of them count with their joint bound, which
is lower than the sum of their own.  Other documents are left out as soon as
the bound of what is still to be added can't lift them that high.

The score that a hit needs is first found in a small part of the documents,
so that the search of the others returns few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelstar.llm.storage import bit_table, has_bit, new_folder
from fuelstar.llm.terms import folded
from fuelstar.llm.wordhash import hash_words

# Terms of a segment before it is searched; a term takes about 100 bytes then.
SEGMENT_TERMS = 1 << 20
# So many most frequent terms of a segment are joined pair by pair.
PAIRED = 64
# One document in so many is searched first.
FIRST_PART = 32
# Distinct terms of the queries searched at a time.
QUERY_TERMS = 1 << 20


def _term_counts(may_be_asked: np.ndarray | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch["text"]:
                words = hash_words(folded(text.as_py())).view(np.int64)
                lengths.append(len(words))
                if may_be_asked is not None and len(words):
                    words = words[has_bit(may_be_asked.value, words)]
                found, n = np.unique(words, return_counts=True)
                terms.append(found)
                times.append(n)
            ends = np.concatenate(([0], np.cumsum([len(t) for t in terms]))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([*parts, np.empty(0, np.int64)])) for parts in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lengths, pa.int64()), *lists], ["id", "length", "terms", "times"])

    return count


def _counted(texts: DataFrame, may_be_asked=None) -> DataFrame:
    return texts.mapInArrow(_term_counts(may_be_asked), "id long, length long, terms array<long>, times array<long>")


@dataclass
class Queries:
    """Weighted queries: sorted distinct ``terms`` with ``weights``, and each query's places in them with repeats."""

    ids: list[int | None]
    terms: np.ndarray
    weights: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]
    needed: np.ndarray


class Segment:
    """Lists of some documents by term, with impacts and bounds."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, owner: np.ndarray, term: np.ndarray, times: np.ndarray, weights: np.ndarray):
        """``term`` has places in ``weights``; ``owner`` the place of the document that holds it ``times`` times."""
        self.ids = ids
        order = np.argsort(term, kind="stable")
        self.docs, term = owner[order], term[order]
        self.impacts = weights[term] * (1_000_000_000 * times[order] // (1000 * times[order] + 12 * norms[self.docs]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        sizes = np.diff(self.starts)
        self.highest = np.zeros(len(weights), dtype=np.int64)
        held = np.flatnonzero(sizes)
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.impacts, self.starts[held])
        self._join_pairs(held[np.argsort(-sizes[held], kind="stable")[:PAIRED]])

    def _join_pairs(self, frequent: np.ndarray) -> None:
        """The highest joint impact of each two of the terms over the documents that hold both."""
        self.paired = np.full(len(self.highest), -1)
        self.paired[frequent] = np.arange(len(frequent))
        table = np.full((len(frequent), len(self.ids)), -(1 << 60), dtype=np.int64)
        for i, t in enumerate(frequent):
            table[i, self.listed(t)] = self.impacts[self.starts[t] : self.starts[t + 1]]
        self.joint = np.zeros((len(frequent), len(frequent)), dtype=np.int64)
        for i, t in enumerate(frequent):
            both = table[:, self.listed(t)] + self.impacts[self.starts[t] : self.starts[t + 1]]
            self.joint[i] = np.maximum(both.max(axis=1), 0)

    def listed(self, term: int) -> np.ndarray:
        return self.docs[self.starts[term] : self.starts[term + 1]]

    def bounds(self, terms: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """The most that a document can score with the first 0, 1, 2... of the terms."""
        own = repeats * self.highest[terms]
        bounds = [0]
        for i, bound in enumerate(own.tolist()):
            best = bounds[-1] + bound
            if i and min(self.paired[terms[i - 1]], self.paired[terms[i]]) >= 0:
                # A document holds both, or one of the two.
                joint = int(self.joint[self.paired[terms[i - 1]], self.paired[terms[i]]]) * int(max(repeats[i - 1], repeats[i]))
                best = min(best, bounds[-2] + max(joint, int(own[i - 1]), bound))
            bounds.append(best)
        return np.array(bounds)

    def search(self, terms: np.ndarray, repeats: np.ndarray, needed: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that reach ``needed``, at least 1."""
        held = self.highest[terms] > 0
        terms, repeats = terms[held], repeats[held]
        order = np.argsort(repeats * self.highest[terms], kind="stable")
        terms, repeats = terms[order], repeats[order]
        bounds = self.bounds(terms, repeats)
        skipped = int(np.searchsorted(bounds, needed)) - 1
        if skipped == len(terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for t, n in zip(terms[skipped:], repeats[skipped:], strict=True):
            scores[self.listed(t)] += n * self.impacts[self.starts[t] : self.starts[t + 1]]
        found = np.flatnonzero(scores)
        for i in range(skipped - 1, -1, -1):
            found = found[scores[found] + bounds[i + 1] >= needed]
            if not len(found):
                break
            docs = self.listed(terms[i])
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores[found] += np.where(docs[at] == found, repeats[i] * self.impacts[self.starts[terms[i]] + at], 0)
        found = found[scores[found] >= needed]
        return found, scores[found]


def _segments(batches: Iterator[pa.RecordBatch], queries: Queries, n_docs: int, n_terms: int) -> Iterator[Segment]:
    held, size = [], 0

    def segment() -> Segment:
        ids, length, term, times = (np.concatenate([(b[c].flatten() if c in ("terms", "times") else b[c]).to_numpy() for b in held]) for c in ("id", "length", "terms", "times"))
        owner = np.repeat(np.arange(len(ids)), np.concatenate([pc.list_value_length(b["terms"]).to_numpy() for b in held]))
        place = np.minimum(np.searchsorted(queries.terms, term), len(queries.terms) - 1)
        asked = queries.terms[place] == term
        return Segment(ids, 75 + 25 * length * n_docs // n_terms, owner[asked], place[asked], times[asked], queries.weights)

    for batch in batches:
        # A batch of long texts is a segment by itself.
        held.append(batch)
        size += len(batch["terms"].flatten())
        if size >= SEGMENT_TERMS:
            yield segment()
            held, size = [], 0
    if size:
        yield segment()


def _search(queries, k: int, n_docs: int, n_terms: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Queries = queries.value
        needed = asked.needed.copy()
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked.ids]
        for segment in _segments(batches, asked, n_docs, n_terms):
            for q, (terms, repeats) in enumerate(zip(asked.places, asked.repeats, strict=True)):
                found, scores = segment.search(terms, repeats, int(needed[q]))
                if not len(found):
                    continue
                ids, scores = np.concatenate((best[q][0], segment.ids[found])), np.concatenate((best[q][1], scores))
                first = np.lexsort((ids, -scores))[:k]
                best[q] = ids[first], scores[first]
                if len(first) == k:
                    needed[q] = max(needed[q], scores[first[-1]])
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(query), *[np.concatenate([b[i] for b in best] or [np.empty(0, np.int64)]) for i in (0, 1)]], ["query", "doc_id", "score"])

    return search


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the ``k`` documents with the highest scores: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``;
    other columns are ignored.  Terms are runs of letters and digits, compared
    with A to Z in lower case.  With N documents that have terms, L terms in
    them all, n terms in a document and df documents that hold a term, the term
    weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, the document's length
    counts as ``m = 75 + 25nN div L``, and a term that it holds tf times adds
    ``w * (10**9 tf div (1000tf + 12m))`` for each time the query has it.

    Equal scores are ranked by ascending ``doc_id``; documents that score 0
    aren't returned.  Rows without an id take no part; rows that repeat an id
    are documents of their own.  Of queries that repeat an ``item_id`` the
    smallest text counts.  NULL and empty texts have no terms.  Without
    documents or queries the result is empty.
    """
    spark = docs.sparkSession
    asked = queries.groupBy(F.col("item_id").cast("long").alias("id")).agg(F.min("text").cast("binary").alias("text"))
    asked = asked.repartition("id")
    asked_terms = _counted(asked).select("id", F.explode(F.arrays_zip("terms", "times"))).select("id", "col.*").persist()
    wanted = spark.sparkContext.broadcast(bit_table(asked_terms, F.col("terms")))

    path = new_folder(spark, "term-counts")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    counted = _counted(texts, wanted).where("length > 0").withColumn("first", F.pmod(F.xxhash64("id"), F.lit(FIRST_PART)) == 0)
    counted.write.option("compression", "zstd").partitionBy("first").parquet(path)
    wanted.destroy()
    schema = "id long, length long, terms array<long>, times array<long>, first boolean"
    rows = spark.read.schema(schema).parquet(path)
    n_docs, n_terms = rows.agg(F.count("*"), F.sum("length")).first()

    holders = rows.select(F.explode("terms").alias("terms")).groupBy("terms").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0 * n_docs) + 2) / (2.0 * F.col("df") + 1))).cast("long")
    weighted = asked_terms.join(holders, "terms").select("id", "terms", "times", weight.alias("weight")).where("weight > 0")
    # Queries are searched in parts with a bounded number of terms.
    parts = max(1, -(-asked_terms.count() // QUERY_TERMS))
    weighted = weighted.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).persist()
    results = []
    for part in range(parts):
        own = weighted.where(F.col("part") == part).orderBy("id", "terms").toPandas()
        results.append(_search_part(rows, own, k, n_docs, n_terms or 1))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _search_part(rows: DataFrame, own, k: int, n_docs: int, n_terms: int) -> DataFrame:
    spark = rows.sparkSession
    terms, place = np.unique(own["terms"].to_numpy(np.int64), return_inverse=True)
    weights = np.zeros(len(terms), dtype=np.int64)
    weights[place] = own["weight"]
    groups = own.groupby("id", dropna=False, sort=True).indices
    ids = [None if key != key else int(key) for key in groups]
    queries = Queries(ids, terms, weights, [place[at] for at in groups.values()], [own["times"].to_numpy(np.int64)[at] for at in groups.values()], np.ones(len(ids), np.int64))
    names = spark.createDataFrame(list(enumerate(ids)), "query long, item_id long")
    if not ids:
        return names.selectExpr("item_id", "int(query) rank", "query doc_id", "query score")

    hits = "query long, doc_id long, score long"
    columns = "id", "length", "terms", "times"
    sent = spark.sparkContext.broadcast(queries)
    first = _best(rows.where("first").select(*columns).mapInArrow(_search(sent, k, n_docs, n_terms), hits), k).persist()
    for row in first.where(F.col("rank") == k).collect():
        queries.needed[row["query"]] = row["score"]
    sent = spark.sparkContext.broadcast(queries)
    others = rows.where("not first").select(*columns).mapInArrow(_search(sent, k, n_docs, n_terms), hits)
    best = _best(first.drop("rank").unionByName(others), k)
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
