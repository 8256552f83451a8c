"""Building the two dimensions: monthly sales per fuel code, and address coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.functions.dates import format_month_key, parse_month_label
from fuelstar.functions.text import strip_whitespace
from fuelstar.operators.geo import address_coordinates
from fuelstar.operators.reshaping import (
    SALES_YEARS,
    filter_in_list,
    filter_years,
    impute_group_mean,
    map_codes,
    unpivot_wide,
    with_sales_number,
)
from fuelstar.sinks import reliable_copy

SALES_DIMENSION_SCHEMA = "Month string, Product string, SalesValue double, FuelCode string"
GEO_DIMENSION_SCHEMA = "Address string, Latitude double, Longitude double"


def sales_figures(sheet: DataFrame, years=SALES_YEARS) -> DataFrame:
    """The sheet's cells of coded products and months of ``years``: ``month_start, Product, SalesValue, FuelCode``.

    Cells are trimmed and stripped of thousands separators; not-available
    tokens and non-numbers become NULL.
    """
    rows = filter_in_list(filter_years(unpivot_wide(sheet), years))
    return with_sales_number(map_codes(rows).select("month_start", "Product", "SalesValue", "FuelCode"))


def sales_dimension(figures: DataFrame) -> DataFrame:
    """``Month (MM-yyyy), Product, SalesValue, FuelCode``; a NULL figure takes the mean of its product's others, if any."""
    filled = impute_group_mean(figures, "Product", "SalesValue")
    return filled.select(format_month_key("month_start").alias("Month"), "Product", "SalesValue", "FuelCode")


def build_sales_dimension(sheet: DataFrame, years=SALES_YEARS) -> DataFrame:
    """One row per coded product and month of ``years``, gaps filled by the product's mean."""
    return sales_dimension(sales_figures(sheet, years))


def impute_sales(sheet: DataFrame) -> DataFrame:
    """Coded rows of every parsed month with NULL sales filled by the code's mean: ``Month, FuelCode, SalesValue, imputed``."""
    coded = map_codes(unpivot_wide(sheet)).where(F.col("FuelCode").isNotNull())
    parsed = with_sales_number(
        coded.where(parse_month_label(F.col("Month")).isNotNull()).select("Month", "FuelCode", "SalesValue")
    )
    return impute_group_mean(parsed, "FuelCode", "SalesValue", flag_col="imputed")


def station_addresses(clean: DataFrame) -> DataFrame:
    """Distinct trimmed (address, suburb) pairs of cleaned rows, case kept, NULL a value."""
    return clean.select(
        strip_whitespace("address").alias("address"), strip_whitespace("suburb").alias("suburb")
    ).distinct()


def build_geo_dimension(clean: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One coordinate pair per distinct trimmed station address (NULL and '' skipped).

    The distinct address and suburb pairs are saved once, so ``clean`` is read once.
    """
    pairs = station_addresses(clean).where(F.col("address").isNotNull() & (F.col("address") != ""))
    return address_coordinates(reliable_copy(pairs), gazetteer)


# Columns of a station that its price rows spell in different ways.
STATION_COLUMNS = ("address", "servicestationname", "brand", "suburb", "postcode")


def build_station_dimension(clean: DataFrame) -> DataFrame:
    """One row per station: ``station_key`` (the address in lower case), the settled columns and ``n_rows``.

    Each column takes the value of most of the station's rows, NULL and ''
    not counted; of equally frequent values the smallest.  Rows are counted
    per station, column and value, so however many rows a station has, only
    its distinct values meet.
    """
    rows = clean.where("address <> ''").withColumn("station_key", F.lower("address"))
    # A number is compared as such, a text as text.
    number = lambda c: F.col(c) if c == "postcode" else F.lit(None).cast("int")
    text = lambda c: F.lit(None).cast("string") if c == "postcode" else F.col(c)
    value = lambda c: F.struct(F.lit(c).alias("name"), number(c).alias("number"), text(c).alias("text"))
    values = rows.select("station_key", F.inline(F.array(*[value(c) for c in STATION_COLUMNS])))
    counts = values.groupBy("station_key", "name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    counted = (F.col("number").isNotNull()) | (F.col("text") != "")
    first = lambda c: F.min(F.when(counted & (F.col("name") == c), F.struct(-F.col("n"), "number", "text")))
    settled = counts.groupBy("station_key").agg(
        *[first(c)["number" if c == "postcode" else "text"].alias(c) for c in STATION_COLUMNS],
        F.sum(F.when(F.col("name") == "address", F.col("n"))).alias("n_rows"),
    )
    return settled.select("station_key", *STATION_COLUMNS, "n_rows")
