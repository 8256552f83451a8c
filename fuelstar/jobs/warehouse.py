"""Jobs that build, check, load, extend and query the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.plans import clean as cleaning_plan
from fuelstar.plans import dimensions
from fuelstar.plans import warehouse as wh
from fuelstar.operators.geo import address_coordinates
from fuelstar.operators.integrity import check_foreign_key as absent_keys
from fuelstar.operators.reshaping import SALES_YEARS
from fuelstar.sinks import job_location, read_stored, reliable_copy, replace_table
from fuelstar.sources.tables import Tables, read_price_rows
from fuelstar.jobs.geo import BUILD_GEO_DIMENSION_SQL
from fuelstar.jobs.prices import CLEAN_CTE_SQL
from fuelstar.jobs.sales import BUILD_SALES_DIMENSION_SQL


# --- reference SQL (DuckDB, input tables as views) stating what the jobs return ---

_FACTS_CTE = f"facts AS (SELECT * REPLACE (nullif(address, '') AS address), CAST(date_trunc('month', priceupdateddate) AS DATE) AS fuel_date FROM clean)"
_DIM_CTE = f"dim AS ({BUILD_SALES_DIMENSION_SQL})"
_DIM_KEYS_CTE = "dim_keys AS (SELECT FuelCode, CAST(strptime(Month, '%m-%Y') AS DATE) AS Date FROM dim)"
_MISSING_CTE = """missing AS (
  SELECT DISTINCT f.fuelcode, f.fuel_date FROM facts f
  LEFT JOIN dim_keys k ON f.fuelcode IS NOT DISTINCT FROM k.FuelCode AND f.fuel_date = k.Date
  WHERE k.Date IS NULL)"""
_DETAILS_CTE = """details AS (
  SELECT FuelCode, Product AS FuelType, CAST(CAST(SalesValue AS VARCHAR) AS DECIMAL(10,2)) AS Sales,
         CAST(strptime(Month, '%m-%Y') AS DATE) AS Date FROM dim
  UNION ALL
  SELECT fuelcode, 'UNKNOWN', CAST(0 AS DECIMAL(10,2)), fuel_date FROM missing WHERE fuelcode IS NOT NULL)"""
_BASE = f"WITH {CLEAN_CTE_SQL}, {_FACTS_CTE}, {_DIM_CTE}, {_DIM_KEYS_CTE}"

LEFT_JOIN_INDICATOR_SQL = f"""{_BASE}
SELECT f.fuelcode, f.fuel_date, f.price, CASE WHEN k.Date IS NULL THEN 'left_only' ELSE 'both' END AS merge
FROM facts f LEFT JOIN dim_keys k ON f.fuelcode IS NOT DISTINCT FROM k.FuelCode AND f.fuel_date = k.Date
"""
MISSING_KEYS_SQL = f"{_BASE}, {_MISSING_CTE} SELECT * FROM missing"
CHECK_FOREIGN_KEY_SQL = f"""{_BASE}
SELECT f.fuelcode, f.fuel_date, count(*) AS n_rows FROM facts f
LEFT JOIN dim_keys k ON f.fuelcode = k.FuelCode AND f.fuel_date = k.Date
WHERE f.fuelcode IS NOT NULL AND f.fuel_date IS NOT NULL AND k.Date IS NULL GROUP BY 1, 2
"""
ADD_PLACEHOLDER_MEMBERS_SQL = f"{_BASE}, {_MISSING_CTE}, {_DETAILS_CTE} SELECT * FROM details"
_STORED_FACTS_CTE = """stored AS (
  SELECT CAST(row_number() OVER (ORDER BY CAST(priceupdateddate AS DATE) NULLS FIRST, servicestationname NULLS FIRST,
           address NULLS FIRST, suburb NULLS FIRST, postcode NULLS FIRST, brand NULLS FIRST, fuelcode NULLS FIRST,
           fuel_date NULLS FIRST, CAST(price AS FLOAT) NULLS FIRST) AS BIGINT) AS station_tracking_id,
         servicestationname, address, suburb, postcode, brand, fuelcode, fuel_date,
         CAST(priceupdateddate AS DATE) AS priceupdateddate, CAST(price AS FLOAT) AS price
  FROM facts)"""
LOAD_STAR_SCHEMA_SQL = f"{_BASE}, {_STORED_FACTS_CTE} SELECT * FROM stored"
ASSIGN_SURROGATE_KEY_SQL = LOAD_STAR_SCHEMA_SQL
APPEND_MONTH_TO_STAR_SCHEMA_SQL = LOAD_STAR_SCHEMA_SQL
PRICE_REPORT_SQL = f"""{_BASE}, {_STORED_FACTS_CTE}
SELECT fuelcode, avg(CAST(price AS DOUBLE)) AS avg_price, count(*) AS n_rows FROM stored
GROUP BY 1 ORDER BY avg_price DESC LIMIT 10
"""
PRICE_VS_SALES_BY_MONTH_SQL = f"""{_BASE}, {_MISSING_CTE}, {_DETAILS_CTE}, {_STORED_FACTS_CTE}
SELECT s.fuelcode, s.fuel_date, avg(CAST(s.price AS DOUBLE)) AS avg_price, count(*) AS n_rows,
       any_value(d.FuelType) AS FuelType, any_value(d.Sales) AS Sales
FROM stored s LEFT JOIN details d ON s.fuelcode = d.FuelCode AND s.fuel_date = d.Date
GROUP BY 1, 2
"""
_GEO_CTE = f"geo_dim AS ({BUILD_GEO_DIMENSION_SQL.replace('WITH ' + CLEAN_CTE_SQL + ', ', 'WITH ', 1)})"
REPLACE_TABLE_SQL = (
    f"WITH {CLEAN_CTE_SQL}, {_GEO_CTE} SELECT Address, CAST(CAST(Latitude AS VARCHAR) AS DECIMAL(9,6)) AS Latitude, "
    f"CAST(CAST(Longitude AS VARCHAR) AS DECIMAL(9,6)) AS Longitude FROM geo_dim"
)
STAR_VIEW_SQL = f"""{_BASE}, {_MISSING_CTE}, {_DETAILS_CTE}, {_STORED_FACTS_CTE}, {_GEO_CTE}
SELECT s.station_tracking_id, s.fuelcode, s.fuel_date, s.address, s.price, d.FuelType, d.Sales, CAST(CAST(g.Latitude AS VARCHAR) AS DECIMAL(9,6)) AS Latitude,
       CAST(CAST(g.Longitude AS VARCHAR) AS DECIMAL(9,6)) AS Longitude
FROM stored s LEFT JOIN details d ON s.fuelcode = d.FuelCode AND s.fuel_date = d.Date
LEFT JOIN geo_dim g ON s.address = g.Address
"""
STATION_PRICE_SUMMARY_SQL = f"""WITH {CLEAN_CTE_SQL}, {_GEO_CTE}
SELECT c.address, c.fuelcode, count(*) AS n_rows, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       CAST(min(priceupdateddate) AS DATE) AS first_update, CAST(max(priceupdateddate) AS DATE) AS last_update,
       any_value(g.Latitude) AS Latitude, any_value(g.Longitude) AS Longitude
FROM clean c LEFT JOIN geo_dim g ON c.address = g.Address
WHERE c.address IS NOT NULL AND c.address <> '' GROUP BY 1, 2
"""
VALIDATE_STAR_SCHEMA_SQL = f"""{_BASE}, {_MISSING_CTE}, {_DETAILS_CTE}, {_GEO_CTE},
geo AS (SELECT Address, CAST(CAST(Latitude AS VARCHAR) AS DECIMAL(9,6)) AS Latitude FROM geo_dim)
SELECT 'fuel_details' AS table_name, 'primary_key' AS "check", concat_ws('|', coalesce(FuelCode, ''), coalesce(CAST(Date AS VARCHAR), '')) AS key_value, count(*) AS n_rows
FROM details GROUP BY FuelCode, Date HAVING count(*) > 1 OR FuelCode IS NULL OR Date IS NULL
UNION ALL
SELECT 'geo_mapping', 'primary_key', coalesce(Address, ''), count(*) FROM geo GROUP BY Address HAVING count(*) > 1 OR Address IS NULL
UNION ALL
SELECT 'fuel_details', 'not_null', concat_ws('|', coalesce(FuelCode, ''), coalesce(CAST(Date AS VARCHAR), '')), 1 FROM details WHERE FuelType IS NULL
UNION ALL
SELECT 'fuel_data', 'foreign_key', concat_ws('|', f.fuelcode, CAST(f.fuel_date AS VARCHAR)), count(*) FROM facts f
LEFT JOIN details d ON f.fuelcode = d.FuelCode AND f.fuel_date = d.Date
WHERE f.fuelcode IS NOT NULL AND d.FuelCode IS NULL GROUP BY f.fuelcode, f.fuel_date
UNION ALL
SELECT 'fuel_data', 'foreign_key', f.address, count(*) FROM facts f LEFT JOIN geo g ON f.address = g.Address
WHERE f.address IS NOT NULL AND g.Address IS NULL GROUP BY f.address
"""
UPSERT_FUEL_DETAILS_SQL = f"""{_BASE},
dim_2024 AS (SELECT * FROM dim WHERE Month LIKE '%-2024'),
keys_2024 AS (SELECT FuelCode, CAST(strptime(Month, '%m-%Y') AS DATE) AS Date FROM dim_2024),
first_missing AS (
  SELECT DISTINCT f.fuelcode, f.fuel_date FROM facts f
  LEFT JOIN keys_2024 k ON f.fuelcode IS NOT DISTINCT FROM k.FuelCode AND f.fuel_date = k.Date
  WHERE k.Date IS NULL AND f.fuelcode IS NOT NULL)
SELECT FuelCode, Product AS FuelType, CAST(CAST(SalesValue AS VARCHAR) AS DECIMAL(10,2)) AS Sales,
       CAST(strptime(Month, '%m-%Y') AS DATE) AS Date FROM dim
UNION ALL
SELECT m.fuelcode, 'UNKNOWN', CAST(0 AS DECIMAL(10,2)), m.fuel_date FROM first_missing m
LEFT JOIN dim_keys k ON m.fuelcode = k.FuelCode AND m.fuel_date = k.Date WHERE k.Date IS NULL
"""


@dataclass
class StarInputs:
    clean: DataFrame
    sales_dim: DataFrame


def star_inputs(spark: SparkSession, base_dir: str, sales_years=SALES_YEARS) -> StarInputs:
    t = Tables(spark, base_dir)
    clean = cleaning_plan.clean_prices(read_price_rows(spark, base_dir), with_row_hash=True)
    return StarInputs(
        clean=clean,
        sales_dim=dimensions.build_sales_dimension(t.sales_sheet, sales_years),
    )


def _facts_with_keys(spark: SparkSession, base_dir: str):
    inputs = star_inputs(spark, base_dir)
    facts = wh.with_fuel_date(inputs.clean)
    # Stored first, so Spark knows how few keys there are and needn't shuffle the facts to join them.
    return facts, reliable_copy(wh.sales_dimension_keys(inputs.sales_dim))


def left_join_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned price row marked 'both' or 'left_only' by the sales dimension's (code, month)."""
    facts, keys = _facts_with_keys(spark, base_dir)
    return wh.left_join_indicator(facts.select("fuelcode", "fuel_date", "price"), keys)


def missing_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (fuelcode, fuel_date) pairs of the cleaned prices that the sales dimension lacks."""
    facts, keys = _facts_with_keys(spark, base_dir)
    return wh.missing_keys(facts, keys)


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys with no NULL part absent from the sales dimension, with their fact counts."""
    facts, keys = _facts_with_keys(spark, base_dir)
    return absent_keys(facts, ["fuelcode", "fuel_date"], keys, ["FuelCode", "Date"])


def add_placeholder_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored-type sales dimension plus an UNKNOWN row for each missing key with a code."""
    inputs = star_inputs(spark, base_dir)
    dim_rows = wh.sales_dimension_rows(inputs.sales_dim)
    missing = wh.missing_keys(wh.with_fuel_date(inputs.clean), dim_rows.select("FuelCode", "Date"))
    return wh.add_placeholder_members(dim_rows, missing)


def validate_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key violations of the star tables as they would be loaded (empty when the load may go ahead)."""
    inputs = star_inputs(spark, base_dir)
    keys = reliable_copy(wh.fact_keys(wh.fact_rows(inputs.clean)))
    dim_rows = wh.sales_dimension_rows(inputs.sales_dim)
    details = wh.add_placeholder_members(dim_rows, wh.missing_keys(keys, dim_rows.select("FuelCode", "Date")))
    geo_dim = dimensions.build_geo_dimension(keys, Tables(spark, base_dir).gazetteer)
    return wh.validate_star_schema(keys, details, wh.geo_mapping_rows(geo_dim))


def assign_surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts numbered 1..N by date, then the other columns."""
    inputs = star_inputs(spark, base_dir)
    return wh.assign_surrogate_key(wh.fact_rows(inputs.clean)).select(*wh.FACT_COLUMNS)


def load_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check and load fuel_details, geo_mapping and fuel_data; return the stored facts."""
    inputs = star_inputs(spark, base_dir)
    location = job_location(spark, base_dir, "load_star_schema")
    return wh.load_star_schema(inputs.clean, inputs.sales_dim, location, gazetteer=Tables(spark, base_dir).gazetteer)


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the star schema, then read the stored ``fuel_data`` table whole."""
    _, tables = _loaded(spark, base_dir, "scan_table")
    return wh.read_facts(spark, tables.fuel_data)


def replace_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored geo_mapping table with the geo dimension; return it read back."""
    clean = cleaning_plan.clean_prices(read_price_rows(spark, base_dir))
    path = wh.star_tables(job_location(spark, base_dir, "replace_table")).geo_mapping
    replace_table(wh.geo_mapping_rows(dimensions.build_geo_dimension(clean, Tables(spark, base_dir).gazetteer)), path)
    return read_stored(spark, path, wh.GEO_MAPPING_SCHEMA)


def _loaded(spark: SparkSession, base_dir: str, job: str):
    inputs = star_inputs(spark, base_dir)
    location = job_location(spark, base_dir, job)
    facts = wh.load_star_schema(inputs.clean, inputs.sales_dim, location, gazetteer=Tables(spark, base_dir).gazetteer)
    return facts, wh.star_tables(location)


def price_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the star schema, then the ten fuel codes with the highest mean stored price.

    The stored fact count is written beside the tables as ``reports/fact_count``.
    """
    facts, _ = _loaded(spark, base_dir, "price_report")
    report = wh.price_report(facts)
    location = job_location(spark, base_dir, "price_report")
    report.total_rows.write.mode("overwrite").parquet(f"{location}/reports/fact_count")
    return report.top


def star_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored facts with their month's sales and their coordinates."""
    facts, tables = _loaded(spark, base_dir, "star_view")
    return wh.star_view(facts, read_stored(spark, tables.fuel_details), read_stored(spark, tables.geo_mapping))


def price_vs_sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean stored price per fuel code beside that month's sales."""
    facts, tables = _loaded(spark, base_dir, "price_vs_sales_by_month")
    return wh.price_vs_sales_by_month(facts, read_stored(spark, tables.fuel_details))


def station_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station address and fuel code: price statistics and the station's coordinates.

    One aggregate over the cleaned rows, per address, suburb and fuel code,
    feeds both the statistics (merged per address and fuel code) and the
    address and suburb pairs that the gazetteer places, so the cleaning runs
    once and only the small aggregate meets the gazetteer.
    """
    clean = cleaning_plan.clean_prices(read_price_rows(spark, base_dir))
    # The small pre-aggregate is saved once; its three readers would otherwise
    # each repeat the cleaning (column pruning gives them different plans).
    parts = reliable_copy(
        clean.where(F.col("address").isNotNull() & (F.col("address") != ""))
        .groupBy("address", "suburb", "fuelcode")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price").alias("total"),
            F.min("price").alias("lo"),
            F.max("price").alias("hi"),
            F.min("priceupdateddate").alias("first"),
            F.max("priceupdateddate").alias("last"),
        )
    )
    stats = parts.groupBy("address", "fuelcode").agg(
        F.sum("n").alias("n_rows"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        (F.sum("total") / F.sum("n")).alias("avg_price"),
        F.min("first").cast("date").alias("first_update"),
        F.max("last").cast("date").alias("last_update"),
    )
    places = address_coordinates(parts.select("address", "suburb").distinct(), Tables(spark, base_dir).gazetteer)
    coords = places.select(F.col("Address").alias("address"), "Latitude", "Longitude")
    return stats.join(coords, "address", "left")


def upsert_fuel_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge a newer sales dimension into a stored fuel_details table.

    The stored table starts from the 2024 sheet months, so the facts of 2025
    get placeholder members; merging the 2024-2025 dimension then replaces
    each placeholder whose month now has a real figure, keeps the rest and
    adds new months.  Returns the stored table after the merge.
    """
    t = Tables(spark, base_dir)
    location = job_location(spark, base_dir, "upsert_fuel_details")
    path = wh.star_tables(location).fuel_details
    clean = cleaning_plan.clean_prices(read_price_rows(spark, base_dir))
    facts = wh.with_fuel_date(clean)
    first = wh.sales_dimension_rows(dimensions.build_sales_dimension(t.sales_sheet, (2024,)))
    replace_table(wh.add_placeholder_members(first, wh.missing_keys(facts, first)), path)

    incoming = wh.sales_dimension_rows(dimensions.build_sales_dimension(t.sales_sheet, SALES_YEARS))
    merged = wh.upsert_dimension(read_stored(spark, path), incoming, ["FuelCode", "Date"])
    wh.raise_on_violations(wh.check_fuel_details(merged), "fuel_details")
    wh.replace_from_itself(merged, path)
    return read_stored(spark, path, wh.FUEL_DETAILS_SCHEMA)


def append_month_to_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the cleaned facts one month at a time, in ascending order, into a stored star schema."""
    inputs = star_inputs(spark, base_dir)
    location = job_location(spark, base_dir, "append_month_to_star_schema")
    t = Tables(spark, base_dir)
    return wh.load_months(inputs.clean, inputs.sales_dim, t.gazetteer, location)
