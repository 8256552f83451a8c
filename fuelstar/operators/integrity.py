"""Key checks that Parquet tables do not enforce, written as queries.

Each returns the violations (an empty result means the check passes), so a
load can run them all before its first write.  Every check is one aggregate or
one anti-join over de-duplicated keys; repeated keys are collapsed map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, and keys with a NULL part: ``keys..., n_rows``."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where((F.col("n_rows") > 1) | any_null)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged."""
    return df.where(F.col(column).isNull())


def check_foreign_key(facts: DataFrame, fact_keys: Sequence[str], dim: DataFrame, dim_keys: Sequence[str]) -> DataFrame:
    """Fact keys (with no NULL part) absent from the dimension: ``fact_keys..., n_rows``.

    Facts that were counted before carry their counts in ``n_rows``.
    """
    fact_keys, dim_keys = list(fact_keys), list(dim_keys)
    n_rows = F.sum("n_rows") if "n_rows" in facts.columns else F.count(F.lit(1))
    counted = facts.na.drop(subset=fact_keys).groupBy(*fact_keys).agg(n_rows.alias("n_rows"))
    present = dim.select(*[F.col(d).alias(f"_dim_{i}") for i, d in enumerate(dim_keys)]).distinct()
    cond = [counted[f] == present[f"_dim_{i}"] for i, f in enumerate(fact_keys)]
    return counted.join(present, cond, "left_anti")


def violation_rows(violations: DataFrame, check: str, table: str, keys: Sequence[str]) -> DataFrame:
    """Normalise a check's result to ``table_name, check, key_value, n_rows`` for one report."""
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    n = F.col("n_rows") if "n_rows" in violations.columns else F.lit(1)
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), key_text.alias("key_value"), n.cast("long").alias("n_rows")
    )
