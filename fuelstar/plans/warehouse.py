"""The star schema: typed tables, placeholder members, key checks, surrogate keys and loading.

Tables (Spark types):

* ``fuel_details``  FuelCode, FuelType, Sales decimal(10,2), Date — key (FuelCode, Date)
* ``geo_mapping``   Address, Latitude decimal(9,6), Longitude decimal(9,6) — key Address
* ``fuel_data``     one row per cleaned price update, numbered by ``station_tracking_id``;
                    foreign keys (fuelcode, fuel_date) and address; stored partitioned
                    by ``fuel_date`` so month queries and monthly appends touch one folder.

Loading checks every key before the first write and writes the dimensions
before the facts; each table is replaced whole, so rerunning after a crash
gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.functions.casting import to_decimal
from fuelstar.functions.dates import month_start, parse_month_key
from fuelstar.operators.integrity import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
    violation_rows,
)
from fuelstar.operators.positions import sorted_checkpoint, partition_offsets
from fuelstar.operators.geo import address_coordinates, gazetteer_pairs
from fuelstar.plans.dimensions import build_geo_dimension, station_addresses
from fuelstar.sinks import committed, read_stored, reliable_copy, replace_table

FACT_SCHEMA = (
    "station_tracking_id bigint, servicestationname string, address string, suburb string, "
    "postcode int, brand string, fuelcode string, fuel_date date, priceupdateddate date, price float"
)
FACT_COLUMNS = (
    "station_tracking_id", "servicestationname", "address", "suburb", "postcode",
    "brand", "fuelcode", "fuel_date", "priceupdateddate", "price",
)
FUEL_DETAILS_SCHEMA = "FuelCode string, FuelType string, Sales decimal(10,2), Date date"
GEO_MAPPING_SCHEMA = "Address string, Latitude decimal(9,6), Longitude decimal(9,6)"

# Order that numbers the facts: the update date, then every other column,
# ascending with NULL first.  The tie-breaking columns (full update time and a
# hash of the raw row) make the order unique so range partitions stay even.
FACT_ORDER = (
    "priceupdateddate", "servicestationname", "address", "suburb", "postcode",
    "brand", "fuelcode", "fuel_date", "price",
)
TIE_BREAKERS = ("_update_time", "_row_hash")

PLACEHOLDER_TYPE = "UNKNOWN"


class StarSchemaError(ValueError):
    """A key check failed; nothing was written."""


def with_fuel_date(clean: DataFrame) -> DataFrame:
    """Cleaned rows with ``fuel_date``, the first day of the update's month."""
    return clean.select("*", month_start("priceupdateddate").alias("fuel_date"))


def fact_rows(clean: DataFrame, *extra: Column) -> DataFrame:
    """Cleaned rows in the fact table's types (without the surrogate key); a blank address is NULL, like a missing one.

    Keeps ``_update_time`` and, when the cleaned rows carry it, ``_row_hash``
    for tie-breaking, and adds ``extra`` columns of the cleaned rows.
    """
    row_hash = F.col("_row_hash") if "_row_hash" in clean.columns else F.xxhash64(*clean.columns)
    return clean.select(
        "servicestationname", F.nullif(F.col("address"), F.lit("")).alias("address"), "suburb", "postcode", "brand", "fuelcode",
        month_start("priceupdateddate").alias("fuel_date"),
        F.col("priceupdateddate").cast("date").alias("priceupdateddate"),
        F.col("price").cast("float").alias("price"),
        F.col("priceupdateddate").alias("_update_time"),
        row_hash.alias("_row_hash"),
        *extra,
    )


def fact_keys(facts: DataFrame, *extra: str) -> DataFrame:
    """Distinct dimension keys of facts, with the suburbs of each address, and ``n_rows``.

    Placeholders, the geo dimension and the key checks need no more than this
    small table, so the facts are read once for all of them.
    """
    return facts.groupBy("fuelcode", "fuel_date", "address", "suburb", *extra).agg(F.count(F.lit(1)).alias("n_rows"))


def sales_dimension_keys(sales_dim: DataFrame) -> DataFrame:
    """``FuelCode, Date`` of the sales dimension (Month read strictly as MM-yyyy)."""
    return sales_dim.select("FuelCode", parse_month_key("Month").alias("Date"))


def left_join_indicator(facts: DataFrame, dim_keys: DataFrame) -> DataFrame:
    """Each fact with ``merge`` 'both' when the dimension has its (fuelcode, fuel_date), else 'left_only'.

    Codes compare exactly and NULL matches only NULL.  Dimension keys are
    unique, so there is one output row per fact.
    """
    right = dim_keys.select(
        F.col("FuelCode").alias("_code"), F.col("Date").alias("_date"), F.lit("both").alias("_merge")
    )
    cond = [facts["fuelcode"].eqNullSafe(right["_code"]), facts["fuel_date"].eqNullSafe(right["_date"])]
    joined = facts.join(right, cond, "left")
    return joined.select(*facts.columns, F.coalesce("_merge", F.lit("left_only")).alias("merge"))


def missing_keys(facts: DataFrame, dim_keys: DataFrame) -> DataFrame:
    """Distinct fact (fuelcode, fuel_date) pairs the dimension lacks; NULL codes included."""
    keys = facts.select("fuelcode", "fuel_date").distinct()
    right = dim_keys.select(F.col("FuelCode").alias("_code"), F.col("Date").alias("_date")).distinct()
    cond = [keys["fuelcode"].eqNullSafe(right["_code"]), keys["fuel_date"].eqNullSafe(right["_date"])]
    return keys.join(right, cond, "left_anti")


def sales_dimension_rows(sales_dim: DataFrame) -> DataFrame:
    """The sales dimension in stored types: FuelType is the product, Sales rounded half up."""
    return sales_dim.select(
        "FuelCode",
        F.col("Product").alias("FuelType"),
        to_decimal("SalesValue", 10, 2).alias("Sales"),
        parse_month_key("Month").alias("Date"),
    )


def add_placeholder_members(dim_rows: DataFrame, missing: DataFrame) -> DataFrame:
    """Dimension rows plus an 'UNKNOWN', 0.00 row for each missing key with a code."""
    placeholders = missing.where(F.col("fuelcode").isNotNull()).select(
        F.col("fuelcode").alias("FuelCode"),
        F.lit(PLACEHOLDER_TYPE).alias("FuelType"),
        F.lit(0).cast("decimal(10,2)").alias("Sales"),
        F.col("fuel_date").alias("Date"),
    )
    return dim_rows.unionByName(placeholders)


def geo_mapping_rows(geo_dim: DataFrame) -> DataFrame:
    """The geo dimension in stored types, coordinates rounded half up to six places."""
    return geo_dim.select(
        "Address",
        to_decimal("Latitude", 9, 6).alias("Latitude"),
        to_decimal("Longitude", 9, 6).alias("Longitude"),
    )


def validate_star_schema(facts: DataFrame, fuel_details: DataFrame, geo_mapping: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """All key violations of the three tables: ``check, table, key, n_rows`` (empty when valid).

    ``facts`` may be the facts or their counted keys (``fact_keys``); give ``addresses`` if these are counted apart.
    """
    parts = [
        violation_rows(check_primary_key(fuel_details, ["FuelCode", "Date"]), "primary_key", "fuel_details", ["FuelCode", "Date"]),
        violation_rows(check_primary_key(geo_mapping, ["Address"]), "primary_key", "geo_mapping", ["Address"]),
        violation_rows(check_not_null(fuel_details, "FuelType"), "not_null", "fuel_details", ["FuelCode", "Date"]),
        violation_rows(
            check_foreign_key(facts, ["fuelcode", "fuel_date"], fuel_details, ["FuelCode", "Date"]),
            "foreign_key", "fuel_data", ["fuelcode", "fuel_date"],
        ),
        violation_rows(check_foreign_key(facts if addresses is None else addresses, ["address"], geo_mapping, ["Address"]), "foreign_key", "fuel_data", ["address"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_surrogate_key(facts: DataFrame, start: int = 1, name: str = "station_tracking_id", before: Sequence[str] = (), stored: bool = False) -> DataFrame:
    """Number facts ``start``.. in ``FACT_ORDER`` with no gaps (see ``operators.positions``).

    Columns named in ``before`` come first in the order.  Facts that are
    ``stored`` already aren't written once more before the sort.

    The sorted facts are checkpointed, so the numbers are fixed once assigned
    and later passes (checks, writes) read the checkpoint instead of
    recomputing the cleaning.
    """
    order = [*before, *(c for c in FACT_ORDER + TIE_BREAKERS if c in facts.columns)]
    s = sorted_checkpoint(facts, order, stored)
    offsets = F.broadcast(partition_offsets(s))
    key = (F.col("_offset") + F.col("_idx") + F.lit(start)).cast("long")
    return s.join(offsets, "_pid").select(key.alias(name), *[c for c in facts.columns])


@dataclass
class StarTables:
    fuel_details: str
    geo_mapping: str
    fuel_data: str


def star_tables(location: str) -> StarTables:
    base = location.rstrip("/")
    return StarTables(f"{base}/fuel_details", f"{base}/geo_mapping", f"{base}/fuel_data")


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def raise_on_violations(violations: DataFrame, what: str = "star schema") -> None:
    if not violations.isEmpty():
        totals = violations.groupBy("table_name", "check").agg(F.count(F.lit(1)).alias("keys"), F.sum("n_rows").alias("n_rows"))
        found = "; ".join(f"{r.table_name} {r.check}: {r['keys']} keys, {r.n_rows} rows" for r in totals.collect())
        raise StarSchemaError(f"{what} key check failed, nothing written: {found}")


def load_star_schema(
    clean: DataFrame,
    sales_dim: DataFrame,
    location: str,
    geo_dim: DataFrame | None = None,
    gazetteer: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Check and load the three tables into ``location``; return the stored facts.

    Steps: number the facts (one checkpointed pass over the cleaning), build
    the geo dimension from those facts and ``gazetteer`` unless ``geo_dim`` is
    given, add a placeholder member for every fact key the sales dimension
    lacks, run all key checks and stop before any write on a violation, then
    replace ``fuel_details``, ``geo_mapping`` and finally ``fuel_data``.

    Say ``stored`` if ``clean`` reads stored rows; others are stored before they are sorted.
    The facts and both dimensions are checkpointed once, so the checks and the
    writes read fixed copies instead of repeating the cleaning.
    """
    spark = clean.sparkSession
    numbered = assign_surrogate_key(fact_rows(clean), stored=stored)
    keys = reliable_copy(fact_keys(numbered))
    if geo_dim is None:
        if gazetteer is None:
            raise ValueError("give geo_dim or gazetteer")
        geo_dim = build_geo_dimension(keys, gazetteer)
    dim_rows = sales_dimension_rows(sales_dim)
    missing = missing_keys(keys, dim_rows.select("FuelCode", "Date"))
    fuel_details = reliable_copy(add_placeholder_members(dim_rows, missing))
    geo_mapping = reliable_copy(geo_mapping_rows(geo_dim))
    raise_on_violations(validate_star_schema(keys, fuel_details, geo_mapping))

    tables = star_tables(location)
    replace_table(fuel_details, tables.fuel_details)
    replace_table(geo_mapping, tables.geo_mapping)
    replace_table(numbered.select(*FACT_COLUMNS), tables.fuel_data, partition_by=["fuel_date"])
    return read_facts(spark, tables.fuel_data)


@dataclass
class PriceReport:
    top: DataFrame
    total_rows: DataFrame


def avg_price_by_fuel(rows: DataFrame, price_col: str = "price") -> DataFrame:
    """Plain mean price and row count per fuel code as it stands (NULL is a group)."""
    return rows.groupBy("fuelcode").agg(
        F.avg(F.col(price_col).cast("double")).alias("avg_price"), F.count(F.lit(1)).alias("n_rows")
    )


def top_k(df: DataFrame, value_col: str, k: int = 10, tie_cols=("fuelcode",)) -> DataFrame:
    """The ``k`` rows with the highest ``value_col`` (a distributed take-ordered)."""
    order = [F.col(value_col).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_cols]
    return df.orderBy(*order).limit(k)


def price_report(fuel_data: DataFrame, k: int = 10) -> PriceReport:
    """The ``k`` fuel codes with the highest mean stored price, and the stored fact count."""
    return PriceReport(
        top=top_k(avg_price_by_fuel(fuel_data), "avg_price", k),
        total_rows=fuel_data.agg(F.count(F.lit(1)).alias("total_rows")),
    )


def star_view(fuel_data: DataFrame, fuel_details: DataFrame, geo_mapping: DataFrame) -> DataFrame:
    """Facts with their month's FuelType and Sales and their address's coordinates (left joins)."""
    details = fuel_details.select(
        F.col("FuelCode").alias("_code"), F.col("Date").alias("_date"), "FuelType", "Sales"
    )
    geo = geo_mapping.select(F.col("Address").alias("_address"), "Latitude", "Longitude")
    joined = fuel_data.join(
        details, (fuel_data["fuelcode"] == details["_code"]) & (fuel_data["fuel_date"] == details["_date"]), "left"
    ).join(geo, F.col("address") == F.col("_address"), "left")
    return joined.select("station_tracking_id", "fuelcode", "fuel_date", "address", "price", "FuelType", "Sales", "Latitude", "Longitude")


def price_vs_sales_by_month(fuel_data: DataFrame, fuel_details: DataFrame) -> DataFrame:
    """Monthly mean stored price per code beside that month's sales.

    The facts are aggregated first, so only one row per (code, month) meets
    the sales dimension.
    """
    monthly = fuel_data.groupBy("fuelcode", "fuel_date").agg(
        F.avg(F.col("price").cast("double")).alias("avg_price"), F.count(F.lit(1)).alias("n_rows")
    )
    details = fuel_details.select(F.col("FuelCode").alias("_code"), F.col("Date").alias("_date"), "FuelType", "Sales")
    joined = monthly.join(
        details, (monthly["fuelcode"] == details["_code"]) & (monthly["fuel_date"] == details["_date"]), "left"
    )
    return joined.select("fuelcode", "fuel_date", "avg_price", "n_rows", "FuelType", "Sales")


def check_fuel_details(fuel_details: DataFrame) -> DataFrame:
    """Key and NOT NULL violations of a sales dimension table alone."""
    return violation_rows(
        check_primary_key(fuel_details, ["FuelCode", "Date"]), "primary_key", "fuel_details", ["FuelCode", "Date"]
    ).unionByName(violation_rows(check_not_null(fuel_details, "FuelType"), "not_null", "fuel_details", ["FuelCode", "Date"]))


def upsert_dimension(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` replace stored rows with the same key; other stored rows stay."""
    incoming_keys = incoming.select(*[F.col(k).alias(f"_in_{k}") for k in keys]).distinct()
    cond = [stored[k].eqNullSafe(incoming_keys[f"_in_{k}"]) for k in keys]
    return stored.join(incoming_keys, cond, "left_anti").unionByName(incoming.select(*stored.columns))


def replace_from_itself(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` although ``df`` reads from it.

    The new rows are checkpointed first, which cuts their lineage to the old
    files, so the overwrite cannot delete what it is still reading.
    """
    replace_table(reliable_copy(df), path)


def _table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return read_stored(spark, path) if committed(spark, path) else None


def load_month(
    month_facts: DataFrame,
    dim_rows: DataFrame,
    places: DataFrame,
    location: str,
    month_label: str,
    start: int,
) -> int:
    """Append one month's facts to the stored star schema (see ``load_months``).

    ``places`` is the gazetteer's lookup table (``gazetteer_pairs``); facts
    are numbered from ``start``.  Returns the month's last id, read from the
    load log when the month was loaded before.
    """
    spark = month_facts.sparkSession
    tables = star_tables(location)
    log = f"{location}/load_log/month={month_label}"
    if committed(spark, log):
        return int(spark.read.parquet(log).first()["last_id"])

    details = _table_or_none(spark, tables.fuel_details)
    known = dim_rows if details is None else details
    missing = missing_keys(month_facts, known.select("FuelCode", "Date"))
    new_details = reliable_copy(add_placeholder_members(dim_rows if details is None else details.limit(0), missing))

    geo = _table_or_none(spark, tables.geo_mapping)
    pairs = station_addresses(month_facts).where(F.col("address").isNotNull() & (F.col("address") != ""))
    if geo is not None:
        pairs = pairs.join(geo.select(F.col("Address").alias("address")), "address", "left_anti")
    new_geo = reliable_copy(geo_mapping_rows(address_coordinates(pairs, places=places)))

    # The planned tables are checked before any of them changes.
    all_details = new_details if details is None else details.unionByName(new_details)
    all_geo = new_geo if geo is None else geo.unionByName(new_geo)
    raise_on_violations(validate_star_schema(month_facts, all_details, all_geo), f"month {month_label}")
    new_details.write.mode("overwrite" if details is None else "append").parquet(tables.fuel_details)
    new_geo.write.mode("overwrite" if geo is None else "append").parquet(tables.geo_mapping)

    numbered = assign_surrogate_key(month_facts, start=start).select(*FACT_COLUMNS)
    (
        numbered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fuel_date")
        .parquet(tables.fuel_data)
    )
    # The month is recorded only after its facts are written, with its last id,
    # so a rerun skips it and the next month numbers on from there.
    last = start - 1 + numbered.count()
    spark.createDataFrame([(month_label, last)], "month string, last_id long").write.mode("overwrite").parquet(log)
    return last


def load_months(clean: DataFrame, sales_dim: DataFrame, gazetteer: DataFrame, location: str) -> DataFrame:
    """Load cleaned facts into the stored star schema one month at a time, in ascending order.

    Each month checks every key against the dimensions with its placeholder
    members and new addresses, and changes no table if one fails.  Then it
    appends these, writes its facts numbered after the largest id of the
    earlier months (into its own ``fuel_date`` partition, so a rerun replaces
    rather than duplicates it), and finally records the month in a load log.
    A month already in the log is skipped.
    """
    spark = clean.sparkSession
    staging = f"{location}/staging"
    replace_table(fact_rows(clean), f"{staging}/facts", partition_by=["fuel_date"])
    staged_facts = read_stored(spark, f"{staging}/facts")
    months = [r[0] for r in staged_facts.select("fuel_date").distinct().orderBy("fuel_date").collect()]
    dim_rows = sales_dimension_rows(sales_dim)
    # One lookup table per key for all months, saved once.
    places = reliable_copy(gazetteer_pairs(gazetteer))
    last = 0
    for month in months:
        label = month.isoformat()
        day = F.lit(label).cast("date")
        last = load_month(
            staged_facts.where(F.col("fuel_date") == day),
            dim_rows,
            places,
            location,
            label,
            start=last + 1,
        )
    return read_facts(spark, star_tables(location).fuel_data)
