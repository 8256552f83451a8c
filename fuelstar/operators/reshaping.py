"""Reshaping the wide monthly sales sheet into coded monthly rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelstar.functions.dates import parse_month_label
from fuelstar.functions.numbers import to_number
from fuelstar.functions.text import clean_numeric_text, null_tokens

# Fuel codes and the sheet columns (published labels in snake case) that carry
# them.  E85 and B20 are fuel codes too but the sheet has no column for them.
FUEL_CODE_COLUMNS = {
    "U91": "regular_below_95_ron_ml",
    "P95": "premium_95_97_ron_ml",
    "P98": "premium_98_plus_ron_ml",
    "PDL": "diesel_oil_premium_diesel_ml",
    "DL": "diesel_oil_total_ml",
    "E10": "ethanol_blended_fuel_ml",
    "LPG": "lpg_automotive_use_ml",
}
FUEL_CODES = ("U91", "P95", "P98", "PDL", "DL", "E10", "E85", "B20", "LPG")

# Years of sales kept for the dimension.
SALES_YEARS = (2024, 2025)


def unpivot_wide(sheet: DataFrame, id_col: str = "month") -> DataFrame:
    """One row per sheet row and product column: ``Month, Product, SalesValue`` (text, NULL kept)."""
    values = [c for c in sheet.columns if c != id_col]
    return sheet.select(
        F.col(id_col).alias("Month"), *[F.col(c).cast("string").alias(c) for c in values]
    ).unpivot(["Month"], values, "Product", "SalesValue")


def filter_years(rows: DataFrame, years: Sequence[int] = SALES_YEARS) -> DataFrame:
    """Rows whose Month label parses ('Jan 2024') into one of ``years``, with ``month_start``."""
    start = parse_month_label(F.col("Month"))
    return rows.select("*", start.alias("month_start")).where(F.year("month_start").isin(list(years)))


def filter_in_list(rows: DataFrame, col: str = "Product", values: Sequence[str] = tuple(FUEL_CODE_COLUMNS.values())) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly (a literal IN list)."""
    return rows.where(F.col(col).isin(list(values)))


def code_of_product(product: Column, codes: dict[str, str] = FUEL_CODE_COLUMNS) -> Column:
    """Fuel code of a product column name; NULL for other names."""
    mapping = F.create_map(*[F.lit(x) for code, name in codes.items() for x in (name, code)])
    return F.try_element_at(mapping, product)


def map_codes(rows: DataFrame) -> DataFrame:
    """Attach ``FuelCode`` by exact product name."""
    return rows.select("*", code_of_product(F.col("Product")).alias("FuelCode"))


def sales_number(cell: Column) -> Column:
    """A sheet cell as a number: trimmed, commas removed, not-available tokens and non-numbers NULL."""
    return to_number(null_tokens(clean_numeric_text(cell)))


def with_sales_number(rows: DataFrame, col: str = "SalesValue") -> DataFrame:
    """Replace the text cell ``col`` by its number (see ``sales_number``).

    The cleaned text is projected first and converted in a second projection,
    so the conversion reads a plain column; this keeps code generation working
    directly after an unpivot.
    """
    others = [c for c in rows.columns if c != col]
    cleaned = rows.select(*others, null_tokens(clean_numeric_text(F.col(col))).alias(col))
    return cleaned.select(*[to_number(F.col(c)).alias(c) if c == col else F.col(c) for c in rows.columns])


def impute_group_mean(rows: DataFrame, group_col: str, value_col: str, flag_col: str | None = None) -> DataFrame:
    """Fill NULL ``value_col`` with the mean of its group's non-NULL values.

    The means are aggregated per group first (partial aggregation, one small
    row per group) and joined back on the group key, so no group's rows have to
    meet in one task.  A group with no values stays NULL; present values are
    unchanged.
    """
    means = rows.groupBy(group_col).agg(F.avg(value_col).alias("_group_mean"))
    joined = rows.alias("r").join(
        means.alias("m"), F.col(f"r.{group_col}").eqNullSafe(F.col(f"m.{group_col}")), "left"
    )
    value = F.col(f"r.{value_col}")
    out = [
        F.coalesce(value, F.col("m._group_mean")).alias(c) if c == value_col else F.col(f"r.{c}").alias(c)
        for c in rows.columns
    ]
    if flag_col:
        out.append((value.isNull() & F.col("m._group_mean").isNotNull()).alias(flag_col))
    return joined.select(*out)
