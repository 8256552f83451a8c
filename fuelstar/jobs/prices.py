"""Jobs over the raw price rows and the cleaned prices.

Each job takes ``(spark, base_dir)``, reads the tables it needs from the folder
``base_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fuelstar.functions.dates import (
    DAY_FIRST_LAYOUT,
    ISO_LAYOUT,
    MONTH_SHORT_NAMES,
    format_iso_date,
    format_month_key,
    month_from_name,
    month_start,
    parse_timestamp,
)
from fuelstar.functions.text import WHITESPACE, strip_whitespace, url_basename
from fuelstar.operators import aggregates, cleaning
from fuelstar.operators.integrity import check_not_null as not_null_rows
from fuelstar.plans import clean as cleaning_plan
from fuelstar.sinks import job_location, read_csv, write_csv
from fuelstar.sources.tables import PRICE_COLUMNS, PRICE_DATA_COLUMNS, read_price_rows, read_table


# --- reference SQL (DuckDB, input tables as views) stating what the jobs return ---

_WS_SQL = WHITESPACE.replace("'", "''")
_COLS = list(PRICE_COLUMNS)


def _trim_sql(c: str) -> str:
    return f"trim({c}, '{_WS_SQL}')"


# A plain decimal number, for regexp_matches.
_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{_NUMBER_RE}') AND isfinite(TRY_CAST({c} AS DOUBLE)) "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


def _parse_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{ISO_LAYOUT}') THEN TRY_CAST({c} AS TIMESTAMP) "
        f"WHEN regexp_matches({c}, '{DAY_FIRST_LAYOUT}') "
        f"THEN try_strptime({c}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) END"
    )


def _token_sql(c: str) -> str:
    return f"replace(replace(lower({c}), '-', ''), '_', '')"


def _month_from_name_sql(c: str) -> str:
    t = _token_sql(c)
    months = " ".join(f"WHEN instr({t}, '{m}') > 0 THEN {i}" for i, m in enumerate(MONTH_SHORT_NAMES, start=1))
    year = f"CASE WHEN instr({t}, '2024') > 0 THEN 2024 WHEN instr({t}, '25') > 0 THEN 2025 END"
    return f"make_date({year}, CASE {months} END, 1)"


def _basename_sql(c: str) -> str:
    return f"string_split({c}, '/')[-1]"


def _jitter_sql(day: str, cols: list[str]) -> str:
    key = "concat_ws(chr(31), " + ", ".join(f"coalesce({c}, '')" for c in cols) + ")"
    secs = f"(('0x' || substr(md5({key}), 1, 8))::BIGINT % 86400)"
    return f"CAST({day} AS TIMESTAMP) + to_seconds({secs})"


_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in _COLS)

# Trimmed, typed and rule-checked distinct raw rows: the cleaning's view of each row.
_ANNOTATED_SQL = f"""
d AS (SELECT DISTINCT {", ".join(_COLS)} FROM price_updates),
t AS (SELECT {", ".join(f"{_trim_sql(c)} AS {c}" for c in _COLS)}, ({_ALL_NULL}) AS is_empty,
          {", ".join(f"{c} AS raw_{c}" for c in _COLS)} FROM d),
a AS (
  SELECT *,
    {_number_sql("price")} AS price_num,
    CASE WHEN regexp_matches(postcode, '{_NUMBER_RE}') AND TRY_CAST(postcode AS DOUBLE) = floor(TRY_CAST(postcode AS DOUBLE))
              AND abs(TRY_CAST(postcode AS DOUBLE)) <= 2147483647
         THEN CAST(TRY_CAST(postcode AS DOUBLE) AS INTEGER) END AS postcode_num,
    CASE WHEN priceupdateddate IS NULL OR priceupdateddate = ''
         THEN {_jitter_sql(_month_from_name_sql(_basename_sql("source_file")), _COLS)}
         ELSE {_parse_sql("priceupdateddate")} END AS update_time
  FROM t
)"""

CLEAN_PRICES_SQL = f"""
WITH {_ANNOTATED_SQL}
SELECT source_file, servicestationname, address, suburb, postcode_num AS postcode, brand, fuelcode,
       update_time AS priceupdateddate, price_num AS price
FROM a
WHERE NOT is_empty AND price_num BETWEEN 50 AND 300 AND servicestationname IS NOT NULL AND update_time IS NOT NULL
"""

# The cleaned rows as a CTE named clean, for queries built on them.
CLEAN_CTE_SQL = f"clean AS ({CLEAN_PRICES_SQL})"

DROP_EMPTY_ROWS_SQL = f"SELECT * FROM price_updates WHERE NOT ({_ALL_NULL})"
DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM price_updates"
TRIM_STRING_COLUMNS_SQL = "SELECT " + ", ".join(f"{_trim_sql(c)} AS {c}" for c in _COLS) + " FROM price_updates"
BAD_VALUE_ROWS_SQL = (
    f"SELECT source_file, priceupdateddate FROM price_updates WHERE priceupdateddate IS NULL "
    f"OR {_trim_sql('priceupdateddate')} IN ('', '--', '-', 'null', 'n/a', 'na', '0')"
)
FILTER_RANGE_SQL = f"SELECT * FROM price_updates WHERE {_number_sql(_trim_sql('price'))} BETWEEN 50 AND 300"
FILL_DATE_FROM_SOURCE_SQL = f"""
SELECT source_file, priceupdateddate, filled,
       CASE WHEN filled THEN {_month_from_name_sql(_basename_sql("source_file"))} END AS fill_date,
       CASE WHEN filled THEN {_jitter_sql(_month_from_name_sql(_basename_sql("source_file")), [_trim_sql(c) for c in _COLS])} END AS filled_at
FROM (SELECT *, (priceupdateddate IS NULL OR {_trim_sql('priceupdateddate')} = '') AS filled FROM price_updates)
"""
TIME_JITTER_SQL = f"""
SELECT source_file, fill_date, filled_at AS jittered
FROM ({FILL_DATE_FROM_SOURCE_SQL}) WHERE filled AND fill_date IS NOT NULL
"""
DROP_MISSING_REQUIRED_SQL = (
    "SELECT * FROM price_updates WHERE servicestationname IS NOT NULL "
    "AND priceupdateddate IS NOT NULL AND price IS NOT NULL"
)
CHECK_NOT_NULL_SQL = "SELECT * FROM price_updates WHERE servicestationname IS NULL"
STRIP_WHITESPACE_SQL = f"SELECT DISTINCT address, {_trim_sql('address')} AS stripped FROM price_updates"
TO_NUMBER_SQL = f"SELECT DISTINCT price, {_number_sql(_trim_sql('price'))} AS number FROM price_updates"
URL_BASENAME_SQL = f"SELECT DISTINCT source_file, {_basename_sql('source_file')} AS file_name FROM price_updates"
MONTH_FROM_NAME_SQL = (
    f"SELECT file_name, {_month_from_name_sql('file_name')} AS file_month "
    f"FROM (SELECT DISTINCT {_basename_sql('source_file')} AS file_name FROM price_updates)"
)
PARSE_TIMESTAMP_SQL = (
    f"SELECT priceupdateddate, {_parse_sql(_trim_sql('priceupdateddate'))} AS parsed "
    f"FROM (SELECT DISTINCT priceupdateddate FROM price_updates)"
)
MONTH_START_SQL = (
    f"WITH {CLEAN_CTE_SQL} SELECT DISTINCT priceupdateddate, CAST(date_trunc('month', priceupdateddate) AS DATE) AS fuel_date FROM clean"
)
FORMAT_DATE_SQL = (
    f"WITH {CLEAN_CTE_SQL} SELECT month_start, strftime(month_start, '%m-%Y') AS month_key, "
    f"strftime(month_start, '%Y-%m-%d') AS iso "
    f"FROM (SELECT DISTINCT CAST(date_trunc('month', priceupdateddate) AS DATE) AS month_start FROM clean)"
)
STAGE_ROW_COUNTS_SQL = f"""
WITH {_ANNOTATED_SQL},
raw AS (SELECT count(*) AS n FROM price_updates),
non_empty AS (SELECT count(*) AS n FROM price_updates WHERE NOT ({_ALL_NULL})),
dist AS (SELECT count(*) AS n FROM a WHERE NOT is_empty),
in_range AS (SELECT count(*) AS n FROM a WHERE NOT is_empty AND price_num BETWEEN 50 AND 300),
kept AS (SELECT count(*) AS n FROM a WHERE NOT is_empty AND price_num BETWEEN 50 AND 300
          AND servicestationname IS NOT NULL AND update_time IS NOT NULL)
SELECT 1 AS step_no, 'drop_empty_rows' AS stage, raw.n AS rows_before, non_empty.n AS rows_after FROM raw, non_empty
UNION ALL SELECT 2, 'drop_duplicate_rows', non_empty.n, dist.n FROM non_empty, dist
UNION ALL SELECT 3, 'filter_range', dist.n, in_range.n FROM dist, in_range
UNION ALL SELECT 4, 'drop_missing_required', in_range.n, kept.n FROM in_range, kept
"""
BAD_VALUE_COUNTS_SQL = f"""
WITH t AS (SELECT {_trim_sql('priceupdateddate')} AS d FROM (SELECT DISTINCT * FROM price_updates))
SELECT count(*) FILTER (WHERE d IS NULL) AS null_count,
       count(*) FILTER (WHERE d = '') AS blank_count,
       count(*) FILTER (WHERE lower(d) IN ('--', '-', 'null', 'n/a', 'na', '0')) AS invalid_count,
       count(*) FILTER (WHERE d IS NULL) + count(*) FILTER (WHERE d = '')
         + count(*) FILTER (WHERE lower(d) IN ('--', '-', 'null', 'n/a', 'na', '0')) AS total_bad
FROM t
"""
QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(_COLS)}) AS copy_no FROM price_updates
),
j AS (
  SELECT r.*, a.price_num, a.update_time, a.servicestationname AS t_name
  FROM r LEFT JOIN (WITH {_ANNOTATED_SQL} SELECT * FROM a) a
    ON {" AND ".join(f"a.raw_{c} IS NOT DISTINCT FROM r.{c}" for c in _COLS)}
)
SELECT {", ".join(_COLS)},
  CASE WHEN {_ALL_NULL} THEN 'empty'
       WHEN copy_no > 1 THEN 'repeat'
       WHEN NOT coalesce(price_num BETWEEN 50 AND 300, false) THEN 'price'
       ELSE 'required' END AS reason
FROM j
WHERE ({_ALL_NULL}) OR copy_no > 1 OR NOT coalesce(price_num BETWEEN 50 AND 300, false)
   OR t_name IS NULL OR update_time IS NULL
"""
DUPLICATE_ROWS_ACROSS_FILES_SQL = f"""
WITH t AS (SELECT {", ".join(f"{_trim_sql(c)} AS {c}" for c in _COLS)} FROM price_updates)
SELECT {", ".join(_COLS[1:])}, count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM t WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in _COLS[1:])})
GROUP BY ALL HAVING count(DISTINCT source_file) >= 2
"""
HEAD_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in _COLS)}) AS INTEGER) AS row_no, *
FROM (SELECT {", ".join(f"{_trim_sql(c)} AS {c}" for c in _COLS)} FROM price_updates)
ORDER BY row_no LIMIT 100
"""
PROFILE_RAW_PRICES_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count FROM price_updates"
    for i, c in enumerate(_COLS, start=1)
)
TABLE_SHAPE_SQL = f"SELECT count(*) AS n_rows, {len(PRICE_COLUMNS)} AS n_columns FROM price_updates"
NULL_COUNTS_SQL = f"WITH {CLEAN_CTE_SQL} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM clean" for c in _COLS
)
DESCRIBE_NUMERIC_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT count(price) AS count, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       max(price) AS max
FROM clean
"""
VALUE_COUNTS_SQL = f"WITH {CLEAN_CTE_SQL} SELECT fuelcode, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, fuelcode) AS rank FROM clean WHERE fuelcode IS NOT NULL GROUP BY 1"
AVG_PRICE_BY_FUEL_SQL = f"WITH {CLEAN_CTE_SQL} SELECT fuelcode, avg(price) AS avg_price, count(*) AS n_rows FROM clean GROUP BY 1"
TOP_K_SQL = f"SELECT fuelcode, avg_price, row_number() OVER (ORDER BY avg_price DESC, fuelcode NULLS FIRST) AS rank FROM ({AVG_PRICE_BY_FUEL_SQL}) ORDER BY rank LIMIT 10"
MONTHLY_AVG_PRICE_BY_FUEL_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT fuelcode, CAST(date_trunc('month', priceupdateddate) AS DATE) AS fuel_date, avg(price) AS avg_price,
       count(*) AS n_rows, count(DISTINCT address) AS n_stations
FROM clean GROUP BY 1, 2
"""
FILE_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, {_trim_sql('priceupdateddate')} AS td, {_number_sql(_trim_sql('price'))} AS pn FROM price_updates),
per_file AS (
  SELECT source_file, count(*) AS raw_rows,
    count(*) FILTER (WHERE td IS NOT NULL AND td <> '' AND ({_parse_sql('td')}) IS NULL) AS bad_date_rows,
    count(*) FILTER (WHERE td IS NULL OR td = '') AS filled_date_rows,
    count(*) FILTER (WHERE pn IS NULL OR NOT (pn BETWEEN 50 AND 300)) AS bad_price_rows
  FROM r GROUP BY 1
),
dist AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM price_updates) GROUP BY 1),
kept AS (
  WITH {_ANNOTATED_SQL}
  SELECT a.raw_source_file AS source_file, count(*) AS kept_rows,
         count(*) FILTER (WHERE {_month_from_name_sql(_basename_sql('a.source_file'))} IS NOT NULL
                           AND a.update_time < CAST({_month_from_name_sql(_basename_sql('a.source_file'))} AS TIMESTAMP)) AS late_rows
  FROM a
  WHERE NOT a.is_empty AND a.price_num BETWEEN 50 AND 300 AND a.servicestationname IS NOT NULL AND a.update_time IS NOT NULL
  GROUP BY 1
)
SELECT p.source_file, p.raw_rows, p.raw_rows - d.n AS repeat_rows, p.bad_date_rows, p.filled_date_rows,
       p.bad_price_rows, coalesce(k.kept_rows, 0) AS kept_rows, coalesce(k.late_rows, 0) AS late_rows
FROM per_file p JOIN dist d ON p.source_file IS NOT DISTINCT FROM d.source_file
LEFT JOIN kept k ON p.source_file IS NOT DISTINCT FROM k.source_file
"""


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_price_rows(spark, base_dir)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning_plan.clean_prices(_raw(spark, base_dir))


# --- single rules over the raw rows --------------------------------------------

def drop_empty_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows without the ones whose every column is NULL."""
    return cleaning.drop_empty_rows(_raw(spark, base_dir))


def drop_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw row per distinct combination of all columns (exact text)."""
    return cleaning.drop_duplicate_rows(_raw(spark, base_dir))


def trim_string_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with every text value trimmed of Unicode white space."""
    return cleaning.trim_string_columns(_raw(spark, base_dir))


def bad_value_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose update date is missing or a placeholder token."""
    return cleaning.bad_value_rows(_raw(spark, base_dir))


def filter_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose price reads as a number from 50 to 300."""
    return cleaning.filter_range(_raw(spark, base_dir))


def fill_date_from_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw row: whether its date is filled from the file name, with the month and time."""
    return cleaning.fill_date_from_source(_raw(spark, base_dir))


def drop_missing_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with a station name, an update date and a price (only NULL counts as missing)."""
    return cleaning.drop_missing_required(_raw(spark, base_dir))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows without a station name, unchanged."""
    return not_null_rows(_raw(spark, base_dir), "servicestationname")


# --- column functions shown on the data -----------------------------------------

def strip_whitespace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw addresses beside their trimmed form: ``address, stripped``."""
    raw = _raw(spark, base_dir).select("address").distinct()
    return raw.select("address", strip_whitespace("address").alias("stripped"))


def to_number_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw price texts with their value: ``price, number`` (NULL when not a finite number)."""
    raw = _raw(spark, base_dir).select("price").distinct()
    return raw.select("price", cleaning.price_value("price").alias("number"))


def url_basename_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct source URLs with their file names: ``source_file, file_name``."""
    raw = _raw(spark, base_dir).select("source_file").distinct()
    return raw.select("source_file", url_basename("source_file").alias("file_name"))


def month_from_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct file base names with the month each covers: ``file_name, file_month``."""
    names = _raw(spark, base_dir).select(url_basename("source_file").alias("file_name")).distinct()
    return names.select("file_name", month_from_name("file_name").alias("file_month"))


def parse_timestamp_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw update-date texts with their parsed time: ``priceupdateddate, parsed``."""
    values = _raw(spark, base_dir).select("priceupdateddate").distinct()
    return values.select("priceupdateddate", parse_timestamp("priceupdateddate").alias("parsed"))


def time_jitter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows dated from their file's name, with a time of day that reruns repeat: ``source_file, fill_date, jittered``."""
    filled = cleaning.fill_date_from_source(_raw(spark, base_dir)).where("filled and fill_date is not null")
    return filled.select("source_file", "fill_date", F.col("filled_at").alias("jittered"))


def month_start_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned update times with their month start: ``priceupdateddate, fuel_date``."""
    times = _clean(spark, base_dir).select("priceupdateddate").distinct()
    return times.select("priceupdateddate", month_start("priceupdateddate").alias("fuel_date"))


def format_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned month starts as 'MM-yyyy' and 'yyyy-MM-dd': ``month_start, month_key, iso``."""
    months = _clean(spark, base_dir).select(month_start("priceupdateddate").alias("month_start")).distinct()
    return months.select("month_start", format_month_key("month_start").alias("month_key"), format_iso_date("month_start").alias("iso"))


# --- the cleaning and its reports ------------------------------------------------

def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, typed price rows.

    The rules run once; stage counts, date quality, the price summary and rows
    per fuel code are stored in ``reports`` in the job's folder.
    """
    location = job_location(spark, base_dir, "clean_prices")
    counts = Observation()
    judged = cleaning_plan.store_judged_rows(_raw(spark, base_dir), location, counts)
    cleaning_plan.store_reports(judged, location, counts)
    return cleaning_plan.kept_rows(judged).drop("_row_hash")


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after each of the four row-dropping steps of the cleaning."""
    return cleaning_plan.stage_row_counts(_raw(spark, base_dir))


def bad_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, blank and placeholder update dates after de-duplication and trimming."""
    return cleaning_plan.bad_value_counts(_raw(spark, base_dir))


def quarantine_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row the cleaning removes, with the first rule it broke.

    Writes the rejected rows to the ``quarantine`` table and the cleaned rows
    to the ``clean_prices`` table of the job's folder, and returns the stored
    quarantine.
    """
    location = job_location(spark, base_dir, "quarantine_rejected_rows")
    judged = cleaning_plan.store_judged_rows(_raw(spark, base_dir), location)
    cleaning_plan.rejected_rows(judged).write.mode("overwrite").parquet(f"{location}/quarantine")
    cleaning_plan.kept_rows(judged).drop("_row_hash").write.mode("overwrite").parquet(f"{location}/clean_prices")
    return spark.read.parquet(f"{location}/quarantine")


def file_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: raw rows, repeats, bad and filled dates, bad prices, kept and late rows."""
    return cleaning_plan.file_quality_report(_raw(spark, base_dir))


def duplicate_rows_across_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed price rows that recur in more than one source file."""
    return aggregates.duplicate_rows_across_files(cleaning.trim_string_columns(_raw(spark, base_dir)))


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first hundred trimmed raw rows in column order, numbered."""
    return aggregates.head_rows(cleaning.trim_string_columns(_raw(spark, base_dir)), list(PRICE_COLUMNS), 100)


def profile_raw_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw column: position, name, type, null count and the table's row count.

    Also stores the first ten rows in stored order (``head`` in the job's
    folder), as read from the table without reordering.
    """
    location = job_location(spark, base_dir, "profile_raw_prices")
    read_table(spark, base_dir, "price_updates").limit(10).write.mode("overwrite").parquet(f"{location}/head")
    return aggregates.profile_columns(_raw(spark, base_dir))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the raw price table: ``n_rows, n_columns``."""
    raw = _raw(spark, base_dir)
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(raw.columns)).cast("int").alias("n_columns"))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column of the cleaned prices."""
    return aggregates.null_counts(_clean(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of the cleaned price."""
    return aggregates.describe_numeric(_clean(spark, base_dir), "price")


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows per fuel code, most frequent first, NULL left out."""
    return aggregates.value_counts(_clean(spark, base_dir), "fuelcode")


def avg_price_by_fuel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cleaned price and row count per fuel code (NULL code is a group)."""
    return aggregates.avg_by(_clean(spark, base_dir), ["fuelcode"], "price")


def top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten fuel codes with the highest mean cleaned price."""
    means = aggregates.avg_by(_clean(spark, base_dir), ["fuelcode"], "price")
    top = aggregates.top_k(means, "avg_price", 10, ["fuelcode"])
    order = Window.orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_first("fuelcode"))
    return top.select("fuelcode", "avg_price", F.row_number().over(order).alias("rank"))


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five cleaned rows chosen by seed 42, the same on every run and partitioning."""
    return aggregates.sample_rows(_clean(spark, base_dir), 5, 42)


def monthly_avg_price_by_fuel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cleaned price, rows and distinct stations per fuel code and month."""
    return aggregates.monthly_avg_price(_clean(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the cleaned price per fuel code (rank error within 1%)."""
    return aggregates.approx_quantiles(_clean(spark, base_dir), "fuelcode", "price")


def approx_distinct_stations_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reporting stations (addresses) and exact rows per month."""
    return aggregates.approx_stations_by_month(_clean(spark, base_dir))


def export_clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned prices without ``source_file`` as a headed CSV folder; return it read back as text."""
    location = job_location(spark, base_dir, "export_clean_prices")
    path = f"{location}/cleaned_prices_csv"
    write_csv(_clean(spark, base_dir).drop("source_file"), path)
    return read_csv(spark, path, ", ".join(f"{c} string" for c in PRICE_DATA_COLUMNS))
