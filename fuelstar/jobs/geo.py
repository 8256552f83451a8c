"""Jobs that place station addresses with the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.functions.casting import to_decimal
from fuelstar.functions.text import WHITESPACE
from fuelstar.jobs.prices import CLEAN_CTE_SQL
from fuelstar.operators import geo
from fuelstar.operators.integrity import check_primary_key as duplicate_keys
from fuelstar.plans import clean as cleaning_plan
from fuelstar.plans import dimensions
from fuelstar.sinks import CSV_OPTIONS, job_location, materialize_once, reliable_copy
from fuelstar.sources.tables import Tables, read_price_rows


# --- reference SQL (DuckDB, input tables as views) stating what the jobs return ---

_WS_SQL = WHITESPACE.replace("'", "''")


def _key_sql(c: str) -> str:
    return f"lower(trim({c}, '{_WS_SQL}'))"


# One coordinate pair per lookup key: both coordinates present, smallest latitude then longitude.
_PLACES_CTE = f"""places AS (
  SELECT key, latitude, longitude FROM (
    SELECT {_key_sql('place')} AS key, latitude, longitude,
           row_number() OVER (PARTITION BY {_key_sql('place')} ORDER BY latitude, longitude) AS rn
    FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
  WHERE rn = 1)"""
_PAIRS_CTE = f"pairs AS (SELECT DISTINCT trim(address, '{_WS_SQL}') AS address, trim(suburb, '{_WS_SQL}') AS suburb FROM clean)"

DISTINCT_ADDRESSES_SQL = f"WITH {CLEAN_CTE_SQL}, {_PAIRS_CTE} SELECT * FROM pairs"
GEOCODE_WITH_FALLBACK_SQL = f"""
WITH {CLEAN_CTE_SQL}, {_PAIRS_CTE}, {_PLACES_CTE}
SELECT p.address, p.suburb,
       CASE WHEN a.key IS NOT NULL THEN a.latitude WHEN s.key IS NOT NULL THEN s.latitude END AS latitude,
       CASE WHEN a.key IS NOT NULL THEN a.longitude WHEN s.key IS NOT NULL THEN s.longitude END AS longitude,
       CASE WHEN a.key IS NOT NULL THEN 'address' WHEN s.key IS NOT NULL THEN 'suburb' END AS matched_by
FROM pairs p
LEFT JOIN places a ON a.key = {_key_sql('p.address')}
LEFT JOIN places s ON s.key = {_key_sql('p.suburb')}
"""
_GEO_DIMENSION_CTE = f"""{_PAIRS_CTE}, {_PLACES_CTE},
addresses AS (SELECT DISTINCT address FROM pairs WHERE address IS NOT NULL AND address <> ''),
by_suburb AS (
  SELECT address, latitude, longitude FROM (
    SELECT p.address, s.latitude, s.longitude, row_number() OVER (PARTITION BY p.address ORDER BY s.key) AS rn
    FROM pairs p JOIN places s ON s.key = {_key_sql('p.suburb')}
    WHERE p.address IS NOT NULL AND p.address <> '')
  WHERE rn = 1),
geo AS (
  SELECT d.address AS Address,
         CASE WHEN a.key IS NOT NULL THEN a.latitude ELSE b.latitude END AS Latitude,
         CASE WHEN a.key IS NOT NULL THEN a.longitude ELSE b.longitude END AS Longitude
  FROM addresses d
  LEFT JOIN places a ON a.key = {_key_sql('d.address')}
  LEFT JOIN by_suburb b ON b.address = d.address)"""
BUILD_GEO_DIMENSION_SQL = f"WITH {CLEAN_CTE_SQL}, {_GEO_DIMENSION_CTE} SELECT * FROM geo"
CAST_TO_SCHEMA_SQL = (
    "SELECT place, CAST(CAST(latitude AS VARCHAR) AS DECIMAL(9,6)) AS lat6, "
    "CAST(CAST(longitude AS VARCHAR) AS DECIMAL(9,6)) AS lng6 FROM gazetteer"
)
CHECK_PRIMARY_KEY_SQL = "SELECT place, count(*) AS n_rows FROM gazetteer GROUP BY place HAVING count(*) > 1 OR place IS NULL"
UNRESOLVED_ADDRESSES_SQL = f"""
WITH {CLEAN_CTE_SQL}, {_GEO_DIMENSION_CTE}
SELECT g.Address AS address, count(*) AS n_rows, coalesce(list_sort(list(DISTINCT c.suburb) FILTER (WHERE c.suburb IS NOT NULL)), []) AS suburbs FROM geo g JOIN clean c ON c.address = g.Address
WHERE g.Latitude IS NULL GROUP BY 1
"""


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning_plan.clean_prices(read_price_rows(spark, base_dir))


def distinct_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trimmed (address, suburb) pairs of the cleaned prices, case kept."""
    return dimensions.station_addresses(_clean(spark, base_dir))


def geocode_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates per (address, suburb) pair: by address, else by suburb, else none."""
    pairs = dimensions.station_addresses(_clean(spark, base_dir))
    return geo.geocode_with_fallback(pairs, Tables(spark, base_dir).gazetteer)


def geo_dimension(spark: SparkSession, base_dir: str, job: str, clean: DataFrame | None = None) -> DataFrame:
    """The geo dimension, built once into the job's CSV folder and read back."""
    path = f"{job_location(spark, base_dir, job)}/geo_dimension_csv"
    rows = clean if clean is not None else _clean(spark, base_dir)
    return materialize_once(
        spark,
        path,
        lambda: dimensions.build_geo_dimension(rows, Tables(spark, base_dir).gazetteer),
        fmt="csv",
        schema=dimensions.GEO_DIMENSION_SCHEMA,
        options=CSV_OPTIONS,
    )


def build_geo_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One coordinate pair per distinct station address, stored once as CSV."""
    return geo_dimension(spark, base_dir, "build_geo_dimension")


def cast_to_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gazetteer coordinates as decimal(9,6), rounded half up: ``place, lat6, lng6``."""
    g = Tables(spark, base_dir).gazetteer
    return g.select("place", to_decimal("latitude", 9, 6).alias("lat6"), to_decimal("longitude", 9, 6).alias("lng6"))


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gazetteer place names held by more than one row, or NULL: ``place, n_rows``."""
    return duplicate_keys(Tables(spark, base_dir).gazetteer, ["place"])


def unresolved_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station addresses placed neither by address nor by suburb, with their cleaned row counts and suburbs.

    Cleaned rows are counted once per (address, suburb); that small table,
    saved once, gives both the pairs to place and the counts.
    """
    clean = _clean(spark, base_dir)
    pairs = reliable_copy(
        clean.where(F.col("address").isNotNull() & (F.col("address") != ""))
        .groupBy("address", "suburb")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    placed = geo.address_coordinates(pairs.select("address", "suburb"), Tables(spark, base_dir).gazetteer)
    unplaced = placed.where(F.col("Latitude").isNull()).select(F.col("Address").alias("address"))
    counts = pairs.groupBy("address").agg(F.sum("n").alias("n_rows"), F.sort_array(F.collect_set("suburb")).alias("suburbs"))
    return unplaced.join(counts, "address").select("address", "n_rows", "suburbs")
