"""Intermediate tables in the shared folder of the session, so that lost executors cost no lineage."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.sinks import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name, not used before, below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back, its lineage cut."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bits of a table that tells which keys may be in a set; 16 MB whatever the size of the set.
FILTER_BITS = 1 << 27


def bit_table(keys: DataFrame, key: Column) -> np.ndarray:
    """One bit for each value of the lowest bits of ``key``, set if a row has it."""
    bit = key.bitwiseAND(F.lit(FILTER_BITS - 1))
    slices = keys.groupBy(F.shiftright(bit, 15).alias("slice")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits")).collect()
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in slices:
        table[row["slice"] * 4096 : (row["slice"] + 1) * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table


def has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set that ``table`` was made from; never false for one that is."""
    bits = keys.astype(np.int64) & (FILTER_BITS - 1)
    return ((table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).astype(bool)
