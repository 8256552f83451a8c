"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Vectors in a task's range of lengths, in a bucket that shares one pruning choice, and queries in a block.
RANGE_ROWS = 16_384
BUCKET_ROWS = 1_024
QUERY_ROWS = 16_384
# Longest vectors that give each query a first bound on its k-th score.
PILOT_ROWS = 1_024
# From this cosine on, a query's strongest coordinate rules out more of a bucket than lengths do.
COORDINATE_COSINE = 0.3


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_range(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, bound: float, k: int, prepared: list) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a length range for one query, among those that reach ``bound``.

    Buckets come in falling length.  The query's bound on the k-th score,
    divided by both lengths, is the cosine that a bucket's vectors need.  Above
    1 the rest of the range is out.  A high cosine confines the query's
    strongest coordinate to an interval; a low one only cuts the bucket's
    shorter vectors.  What is left is checked by inner products.
    """
    found_ids, found = np.empty(0, dtype=np.int64), np.empty(0)
    length = float(np.sqrt(query @ query))
    focus = int(np.argmax(np.abs(query)))
    share = query[focus] / length if length else 0.0
    for start, end, lengths, columns, orders in prepared:
        longest = lengths[0]
        need = bound / (length * longest) if length and longest and np.isfinite(bound) else -np.inf
        if bound > 0 and (not length or not longest or need > 1 + 1e-9):
            break
        if need >= COORDINATE_COSINE:
            need = min(need, 1.0)
            slack = np.sqrt(max(0.0, (1 - need * need) * (1 - share * share))) + 1e-6
            low = -1.0 if -share >= need else share * need - slack
            high = 1.0 if share >= need else share * need + slack
            at = np.searchsorted(columns[focus], (low - 1e-9, high + 1e-9))
            rows = orders[focus][at[0] : at[1]] + start
        else:
            reach = bound / length * (1 - 1e-9) if bound > 0 else -1.0
            rows = np.arange(start, start + np.searchsorted(-lengths, -reach, side="right"))
        scores = vectors[rows] @ query
        good = (scores >= bound) & (ids[rows] != query_id)
        found_ids, found = _best(np.concatenate((found_ids, ids[rows][good])), np.concatenate((found, scores[good])), k)
        if len(found) == k:
            bound = max(bound, found[-1])
    return found_ids, found


def prepare_buckets(vectors: np.ndarray) -> list:
    """Lengths and sorted unit coordinates of the buckets of vectors that come in falling length."""
    prepared = []
    for start in range(0, len(vectors), BUCKET_ROWS):
        part = vectors[start : start + BUCKET_ROWS]
        lengths = np.sqrt(np.einsum("ij,ij->i", part, part))
        unit = (part / np.where(lengths, lengths, 1)[:, None]).T
        orders = np.argsort(unit, axis=1)
        prepared.append((start, start + len(part), lengths, np.take_along_axis(unit, orders, axis=1), orders))
    return prepared


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query, the ``k`` other vectors with the largest inner products.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers of
    one length whose products sum to less than 2**53.  A query never finds
    rows of its own ``vec_id``.  Returns ``query_id, rank, vec_id, score``,
    ties to the smaller ``vec_id``; fewer rows if there are fewer vectors.

    Vectors are split into ranges of falling length.  Queries start with a
    bound from the longest vectors, so a range sends only what can still be in
    the result.
    """
    spark = vectors.sparkSession
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    placed = vectors.select("vec_id", "vector", norm.alias("norm"))
    ranges = max(1, -(-vectors.count() // RANGE_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    pilot = placed.orderBy(F.desc("norm"), "vec_id").limit(PILOT_ROWS).select("vec_id", "vector").toArrow()
    pilot_ids = pilot["vec_id"].to_numpy()
    pilot_vectors = spark.sparkContext.broadcast(_matrix(pilot["vector"]) if len(pilot_ids) else np.empty((0, 0)))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.full(batch.num_rows, -np.inf)
            if batch.num_rows and len(pilot_ids) > k:
                scores = _matrix(batch["vector"]) @ pilot_vectors.value.T
                scores[batch["vec_id"].to_numpy()[:, None] == pilot_ids[None, :]] = -np.inf
                bounds = np.partition(scores, len(pilot_ids) - k, axis=1)[:, len(pilot_ids) - k]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(bounds)], ["vec_id", "vector", "bound"])

    kind = queries.schema["vector"].dataType.simpleString()
    asked = queries.select("vec_id", "vector").mapInArrow(bounded, f"vec_id long, vector {kind}, bound double")
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    asked = asked.withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))
    ranged = placed.repartitionByRange(ranges, F.desc("norm"), "vec_id").withColumn("range", F.spark_partition_id())
    ranged = ranged.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if held.num_rows and wanted.num_rows:
            held = held.sort_by([("norm", "descending"), ("vec_id", "ascending")])
            ids, matrix = held["vec_id"].to_numpy(), _matrix(held["vector"])
            prepared = prepare_buckets(matrix)
            for query_id, query, bound in zip(wanted["vec_id"].to_pylist(), _matrix(wanted["vector"]), wanted["bound"].to_pylist(), strict=True):
                near, scores = search_range(ids, matrix, query_id, query, bound, k, prepared)
                out["query_id"] += [query_id] * len(near)
                out["vec_id"] += near.tolist()
                out["score"] += scores.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    pairs = ranged.groupBy("range", "group").cogroup(asked.groupBy("range", "group")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector`` with each component x as floor(scale * x); rows with NULL or non-finite components are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * float(scale)).cast("long"))
    return table.where(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
