"""Aggregations, profiles, orderings and samples.

Every aggregate is a Spark ``groupBy``/``agg`` with partial (map-side)
aggregation, so a hot key costs one partial row per map task.  Ordered outputs
of bounded size (top-k, head, sample) use ``orderBy(...).limit(k)``, which
Spark runs as a per-partition top-k merged once.  Exact quantiles never
gather a group's values into one task: values are first counted (a histogram),
then ranked with range partitioning (``operators.positions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fuelstar.functions.dates import month_start
from fuelstar.operators.positions import with_weighted_ranks


def avg_by(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Plain mean of ``value`` and row count per key (NULL keys form a group): ``keys..., avg_price, n_rows``."""
    return df.groupBy(*keys).agg(
        F.avg(F.col(value).cast("double")).alias("avg_price"), F.count(F.lit(1)).alias("n_rows")
    )


def top_k(df: DataFrame, value: str, k: int, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the highest ``value``; ties broken by ``tie_keys`` ascending."""
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_keys]
    return df.orderBy(*order).limit(k)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-NULL value, most frequent first: ``col, n_rows, rank``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.desc("n_rows"), F.asc(col)]
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(*order))).orderBy("rank")


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column, one aggregate pass: ``column_name, null_count`` in column order."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in df.columns]
    )
    return counts.select(F.inline(pairs))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: ``position, column_name, data_type, null_count, row_count`` from one aggregate pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"__n{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__n{i}").cast("long").alias("null_count"),
                F.col("__rows").cast("long").alias("row_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def head_rows(df: DataFrame, order: Sequence[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, NULL first), numbered ``row_no`` from 1."""
    sort = [F.col(c).asc_nulls_first() for c in order]
    head = df.orderBy(*sort).limit(n)
    # The window runs over at most n rows, after the distributed top-n.
    numbered = head.select(F.row_number().over(Window.orderBy(*sort)).cast("int").alias("row_no"), *df.columns)
    return numbered


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` rows without replacement, chosen by a seeded hash of each row.

    The choice depends only on the seed and the rows' values, never on
    partitioning; equal rows hash alike and may both be chosen.
    """
    score = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(score, *[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """``count, mean, std, min, p25, p50, p75, max`` of ``col`` (NULLs ignored).

    Quartiles interpolate linearly between order statistics at position
    q * (count - 1).  The values are counted into a histogram (map-side
    combined) and ranked in order without a single-partition window; every
    statistic is then read from that ranked histogram.  The standard deviation
    is the two-pass form: squared distances from the mean, weighted by counts.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    hist = values.groupBy("v").agg(F.count(F.lit(1)).alias("_w"))
    ranked = with_weighted_ranks(hist, ["v"], "_w")
    n, total = ranked.agg(F.sum("_w"), F.sum(F.col("v") * F.col("_w"))).first()
    n = int(n or 0)
    columns = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
    if n == 0:
        schema = "count bigint, " + ", ".join(f"{c} double" for c in columns[1:])
        return df.sparkSession.createDataFrame([(0, None, None, None, None, None, None, None)], schema)
    mean = total / n
    w, v = F.col("_w"), F.col("v")
    squares = F.sum(w * (v - F.lit(mean)) * (v - F.lit(mean)))
    std = F.sqrt(squares / F.lit(n - 1)) if n > 1 else F.lit(None).cast("double")
    picks, finish = _quantile_parts(ranked, "v", (0.25, 0.5, 0.75), n)
    stats = ranked.agg(
        F.lit(n).cast("long").alias("count"),
        F.lit(mean).alias("mean"),
        std.alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        *picks,
    )
    return stats.select("count", "mean", "std", "min", *finish, "max")


def _quantile_parts(ranked: DataFrame, col: str, qs: Sequence[float], n: int):
    """Aggregate expressions picking the needed order statistics, and the interpolations over them."""
    names = [f"p{int(round(q * 100))}" for q in qs]
    lo_hi = []
    for q in qs:
        pos = q * (n - 1)
        lo = int(pos // 1)
        lo_hi.append((pos, lo, min(lo + 1, n - 1)))
    ranks = sorted({r for _, lo, hi in lo_hi for r in (lo, hi)})

    def at(rank: int):
        covers = (F.col("rank_before") <= rank) & (F.lit(rank) < F.col("rank_before") + F.col("_w"))
        return F.max(F.when(covers, F.col(col))).alias(f"_r{rank}")

    finish = [
        (F.col(f"_r{lo}") + F.lit(pos - lo) * (F.col(f"_r{hi}") - F.col(f"_r{lo}"))).alias(name)
        for name, (pos, lo, hi) in zip(names, lo_hi)
    ]
    return [at(r) for r in ranks], finish


def exact_quantiles(values: DataFrame, col: str, qs: Sequence[float]) -> DataFrame:
    """One row ``p25, p50, ...`` (named ``p<100q>``): interpolated quantiles of ``col``."""
    hist = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_w"))
    ranked = with_weighted_ranks(hist, [col], "_w")
    n = int(ranked.agg(F.sum("_w")).first()[0] or 0)
    if n == 0:
        names = [f"p{int(round(q * 100))}" for q in qs]
        return values.sparkSession.createDataFrame([tuple([None] * len(qs))], ", ".join(f"{c} double" for c in names))
    picks, finish = _quantile_parts(ranked, col, qs, n)
    return ranked.agg(*picks).select(*finish)


def monthly_avg_price(clean: DataFrame) -> DataFrame:
    """Per fuel code and month: mean price, rows and distinct non-NULL addresses."""
    return clean.groupBy("fuelcode", month_start("priceupdateddate").alias("fuel_date")).agg(
        F.avg("price").alias("avg_price"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("address").alias("n_stations"),
    )


# Relative accuracy of the approximate quantile sketch (error in rank about 1/ACCURACY).
QUANTILE_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, key: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: row count and approximate p25, p50, p75 (mergeable sketches, partial aggregation)."""
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return grouped.select(
        key, "n_rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_stations_by_month(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: approximate distinct non-empty addresses (HyperLogLog++) and exact rows."""
    address = F.when(F.col("address") != "", F.col("address"))
    return clean.groupBy(month_start("priceupdateddate").alias("fuel_date")).agg(
        F.approx_count_distinct(address, rsd).alias("approx_stations"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def duplicate_rows_across_files(trimmed: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Groups of equal data columns that occur in two or more files.

    Two aggregates: per (row, file) first, which collapses copies inside a
    file map-side, then per row over its files.
    """
    data = [c for c in trimmed.columns if c != file_col]
    any_value = F.lit(False)
    for c in data:
        any_value = any_value | F.col(c).isNotNull()
    per_file = trimmed.where(any_value).groupBy(*data, file_col).agg(F.count(F.lit(1)).alias("_n"))
    per_row = per_file.groupBy(*data).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("_n").alias("n_rows"),
        F.min(file_col).alias("first_file"),
        F.max(file_col).alias("last_file"),
    )
    return per_row.where(F.col("n_files") >= 2).select(
        *data, F.col("n_files").cast("long"), F.col("n_rows").cast("long"), "first_file", "last_file"
    )
