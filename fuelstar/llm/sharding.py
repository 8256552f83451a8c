"""Shards of near-equal size from sampled splitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Key ranges between splitters, and keys drawn to place them.
RANGES = 256
SAMPLE = 20_000
# Pieces of a range that holds its share: at least so many, and more if they would be larger than that.
LEAST_PIECES, PIECE_BYTES = 8, 128 << 20


def shard_by_size(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row into one of ``shards`` shards so that the shards hold near-equal bytes.

    Rows are ordered by a hash of their text, so equal texts lie together and
    share a shard.  Keys are sampled with a chance in proportion to row size;
    their quantiles split the keys into ranges.  Ranges are cut into pieces of
    equal texts by another hash, the more the more they hold.  Only a text
    whose copies exceed a range's share is dealt by ``doc_id`` and may lie in
    several shards.  Shard borders are then placed on the exact sizes of the
    pieces.  Which rows are drawn depends on their hashes, so reruns agree.

    Adds ``size`` (UTF-8 bytes of ``text`` plus 1; a NULL text counts as
    empty), ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).
    Columns of these names in the input are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = (
        docs.withColumn("size", F.octet_length(text).cast("long") + 1)
        .withColumn("__key", F.xxhash64(text))
        .withColumn("__sub", F.xxhash64(F.col("doc_id").cast("string"), F.lit(7)))
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    draw = F.pmod(F.xxhash64("__key", "__sub"), F.lit(1 << 40)) / float(1 << 40)
    drawn = rows.where(draw < F.col("size") * (SAMPLE / max(total, 1)))
    cuts = drawn.agg(F.percentile_approx("__key", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts")).first()["cuts"]
    splitters = F.array(*map(F.lit, sorted(set(cuts or []))))
    ranged = rows.withColumn("__range", F.size(F.filter(splitters.cast("array<bigint>"), lambda cut: cut <= F.col("__key"))))

    # A range is cut into as many parts as its bytes ask for.
    pieces = max(LEAST_PIECES, total // (RANGES * PIECE_BYTES))
    parts = ranged.groupBy("__range").agg(F.ceil(F.sum("size") * RANGES * pieces / F.lit(max(total, 1))).cast("int").alias("parts")).collect()
    by_range = {r["__range"]: r["parts"] for r in parts}
    parts_of = F.array(*[F.lit(by_range.get(i, 1)) for i in range(RANGES + 1)])
    # At most as many texts as there are ranges exceed a range's share.
    heavy = [r[0] for r in rows.groupBy("__key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > total / RANGES).select("__key").collect()]
    dealt_by = F.when(F.col("__key").isin(heavy), F.col("__sub")).otherwise(F.xxhash64("__key", F.lit(5)))
    placed = ranged.withColumn("__part", F.pmod(dealt_by, F.element_at(parts_of, F.col("__range") + 1)).cast("int"))

    # The sizes of the pieces give each its shard and its first slot.
    pieces = placed.groupBy("__range", "__part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("__range", "__part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    pieces = pieces.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int"))
    within = Window.partitionBy("shard").orderBy("__range", "__part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("__range", "__part", "shard", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("__first"))

    order = Window.partitionBy("__range", "__part").orderBy("__key", "__sub")
    numbered = placed.drop("shard", "slot").withColumn("__place", F.row_number().over(order))
    located = numbered.join(pieces, ["__range", "__part"])
    return located.withColumn("slot", F.col("__first") + F.col("__place") - 1).drop(
        "__range", "__part", "__key", "__sub", "__first", "__place"
    )
