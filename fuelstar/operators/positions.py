"""Global positions in a sort order, computed without a single-partition window.

``row_number() over (order by ...)`` moves every row into one task.  Instead
the rows are stored and counted, range-partitioned on the full order (Spark
samples the key boundaries) into parts of about ``PARTITION_ROWS`` rows, however
many there are, sorted within each part and saved with a reliable checkpoint, so every later pass sees the very same partitions.  Per-partition
row counts are a table with one row per partition; its running sum gives each
partition's offset, and that table, bounded by the partition count, is
broadcast back.  A row's position is its partition's offset plus its index in
the partition.

The order should make rows unique (add tie-breaking columns when it does not),
so that no single value crowds one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.sinks import reliable_copy


# Rows of a partition on large inputs, and the fewest that are worth a task of their own.
PARTITION_ROWS = 1_000_000
LEAST_ROWS = 10_000


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def partition_count(spark: SparkSession, rows: int) -> int:
    """Partitions for a shuffle of ``rows`` rows: about ``PARTITION_ROWS`` in each, and all cores busy if there's enough to do."""
    return max(-(-rows // PARTITION_ROWS), min(-(-rows // LEAST_ROWS), spark.sparkContext.defaultParallelism), 1)


def sorted_checkpoint(df: DataFrame, order: Sequence[str | Column], stored: bool = False) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with ``_pid`` and ``_idx`` (0-based index in partition), checkpointed.

    A table that is ``stored`` already is counted as it is; any other is
    written first, so it is worked out once for the count, the sampling of the
    boundaries and the sort.
    """
    spark: SparkSession = df.sparkSession
    df = df if stored else reliable_copy(df)
    n = partition_count(spark, df.count())
    ordered = df.repartitionByRange(n, *_order(order)).sortWithinPartitions(*_order(order))
    pid = F.spark_partition_id()
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the record index within the partition in the lower 33 bits.
    idx = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    # The reliable copy fixes the partitions and their order for every later read.
    return reliable_copy(ordered.select("*", pid.alias("_pid"), idx.alias("_idx")))


def partition_offsets(sorted_df: DataFrame, weight: str | None = None) -> DataFrame:
    """``_pid, _offset``: the weight (or row count) of all earlier partitions."""
    w = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = sorted_df.groupBy("_pid").agg(w.cast("long").alias("_size"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_pid", F.coalesce(F.sum("_size").over(running), F.lit(0)).cast("long").alias("_offset"))


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``: the row's place in ``order``, counting from ``start`` with no gaps."""
    s = sorted_checkpoint(df, order)
    offsets = F.broadcast(partition_offsets(s))
    pos = (F.col("_offset") + F.col("_idx") + F.lit(start)).cast("long")
    return s.join(offsets, "_pid").select(*df.columns, pos.alias(name))


def with_weighted_ranks(df: DataFrame, order: Sequence[str | Column], weight: str) -> DataFrame:
    """Add ``rank_before``: the total ``weight`` of all rows before this one in ``order``.

    Each row then covers the 0-based ranks ``rank_before`` to
    ``rank_before + weight - 1`` of the expanded multiset.
    """
    s = sorted_checkpoint(df, order)
    offsets = F.broadcast(partition_offsets(s, weight))
    inside = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    before_in_part = F.coalesce(F.sum(weight).over(inside), F.lit(0))
    return s.join(offsets, "_pid").select(
        *df.columns, (F.col("_offset") + before_in_part).cast("long").alias("rank_before")
    )
