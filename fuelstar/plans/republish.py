"""Replacing one month's files in the stored star schema.

``fuel_data`` is partitioned by the month that a fact's file names, then by
its own month.  Files that are published anew therefore touch one partition,
whatever months their rows are dated in; all other facts are neither read nor
written.  The dimensions are planned from distinct fact keys, which are kept
for each file month in ``log/version=<n>`` with the largest id so far.

A version counts once its ``report`` is stored, which is written last.  A run
that stops before that is done again from the version before, with the same
ids, and overwrites what it had written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.plans import warehouse as wh
from fuelstar.plans.clean import clean_prices
from fuelstar.plans.dimensions import build_geo_dimension
from fuelstar.plans.refresh import file_month
from fuelstar.sinks import committed, reliable_copy, replace_table
from fuelstar.sources.tables import PRICE_COLUMNS

KEYS_SCHEMA = "fuelcode string, fuel_date date, address string, suburb string, file_month date, n_rows bigint"
REPORT_SCHEMA = "version int, file_month date, rows_hash string, largest_id bigint"


def _version(spark: SparkSession, location: str) -> int:
    """Number of the latest finished version; -1 before the first load."""
    n = -1
    while committed(spark, f"{location}/log/version={n + 1}/report"):
        n += 1
    return n


def _store(facts: DataFrame, kept: DataFrame | None, sales_dim: DataFrame, gazetteer: DataFrame, location: str, report: tuple, month: date | None = None) -> None:
    """Check all keys, then write both dimensions, the facts and the next version of the log."""
    spark, tables = facts.sparkSession, wh.star_tables(f"{location}/star")
    version = _version(spark, location) + 1
    log = f"{location}/log/version={version}"
    new = wh.fact_keys(facts, "file_month")
    # Written where they stay; without a report the version doesn't count.
    replace_table((kept.unionByName(new) if kept else new).select("fuelcode", "fuel_date", "address", "suburb", "file_month", "n_rows"), f"{log}/keys")
    keys = spark.read.schema(KEYS_SCHEMA).parquet(f"{log}/keys")
    sales = wh.sales_dimension_rows(sales_dim)
    details = reliable_copy(wh.add_placeholder_members(sales, wh.missing_keys(keys, sales)))
    places = reliable_copy(wh.geo_mapping_rows(build_geo_dimension(keys, gazetteer)))
    wh.raise_on_violations(wh.validate_star_schema(keys, details, places))

    replace_table(details, tables.fuel_details)
    replace_table(places, tables.geo_mapping)
    if kept is None:
        replace_table(facts.select(*wh.FACT_COLUMNS, "file_month"), tables.fuel_data, partition_by=["file_month", "fuel_date"])
    else:
        replace_table(facts.select(*wh.FACT_COLUMNS), f"{tables.fuel_data}/file_month={month}", partition_by=["fuel_date"])
    replace_table(spark.createDataFrame([(version, *report)], REPORT_SCHEMA).coalesce(1), f"{log}/report")


def load_by_file_month(raw: DataFrame, sales_dim: DataFrame, gazetteer: DataFrame, location: str) -> DataFrame:
    """Load the star schema in a form whose months of files can be replaced, unless ``location`` holds it; return the facts.

    Tables and ids are those of a plain load.
    """
    spark = raw.sparkSession
    if _version(spark, location) < 0:
        rows = wh.fact_rows(clean_prices(raw, with_row_hash=True), file_month("source_file").alias("file_month"))
        facts = wh.assign_surrogate_key(rows)
        largest = facts.agg(F.max("station_tracking_id")).first()[0] or 0
        _store(facts, None, sales_dim, gazetteer, location, (None, None, largest))
    return wh.read_facts(spark, wh.star_tables(f"{location}/star").fuel_data)


def replace_month(new: DataFrame, month: date, sales_dim: DataFrame, gazetteer: DataFrame, location: str) -> DataFrame:
    """Put the raw rows ``new`` in the place of all facts from files that name ``month``; return the facts.

    Afterwards the three tables equal a load of the other files and ``new``
    together; addresses and placeholders that only the old files needed are
    gone.  Facts of other files keep their ids, new ones are numbered on from
    the largest.  Rows of other months' files are left out.  Without new rows,
    or with those that the month holds already, nothing changes.  If a key
    check fails, ``StarSchemaError`` is raised and no table changes.
    """
    spark, facts_path = new.sparkSession, wh.star_tables(f"{location}/star").fuel_data
    version = _version(spark, location)
    if version < 0:
        raise ValueError(f"no star schema loaded by file month in {location}")
    new = reliable_copy(new.select(*PRICE_COLUMNS)).where(file_month("source_file") == F.lit(month))
    n_rows, total = new.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*PRICE_COLUMNS).cast("decimal(20,0)"))).first()
    reports = spark.read.parquet(*[f"{location}/log/version={n}/report" for n in range(version + 1)])
    rows_hash = f"{n_rows}:{total}"
    latest = reports.where(F.col("file_month") == F.lit(month)).orderBy(F.desc("version")).select("rows_hash").first()
    if n_rows and (latest is None or latest[0] != rows_hash):
        start = reports.agg(F.max("largest_id")).first()[0] + 1
        kept = spark.read.schema(KEYS_SCHEMA).parquet(f"{location}/log/version={version}/keys").where(~F.col("file_month").eqNullSafe(F.lit(month)))
        rows = wh.fact_rows(clean_prices(new, with_row_hash=True), F.lit(month).alias("file_month"))
        facts = wh.assign_surrogate_key(rows, start=start)
        largest = start + facts.count() - 1
        _store(facts, kept, sales_dim, gazetteer, location, (month, rows_hash, largest), month)
    return wh.read_facts(spark, facts_path)
