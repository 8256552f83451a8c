"""Turning counted rows back into repeated rows without a hot task.

A table of distinct rows with a copy count is the compact form that map-side
aggregation produces.  Emitting the copies again must not leave one task to
write a third of the data when one row was copied that often, so large counts
are cut into chunks that are spread over tasks before they are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of copies that one output row's expansion may emit in place.
DEFAULT_CHUNK_ROWS = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish).

    Each row first becomes one row per chunk of ``chunk_rows`` copies.  These
    are partitioned on their values and chunk number, so the chunks of one hot
    row land in different tasks and expand there.  The count column is dropped.
    """
    count = F.col(count_col)
    columns = [c for c in df.columns if c != count_col]
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / chunk_rows).cast("long")))
    parts = (
        df.where(count > 0)
        .select(*columns, count, chunk.alias("_chunk"))
        .select(*columns, F.least(F.lit(chunk_rows).cast("long"), count - F.col("_chunk") * chunk_rows).alias("_n"), "_chunk")
        .repartition(*columns, "_chunk")
    )
    return parts.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n").cast("long"))).alias("_copy")).drop("_copy")
