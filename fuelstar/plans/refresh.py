"""Monthly refresh of the stored star schema: new files are merged in, stored facts keep their ids.

Each run loads the files of one month.  Its facts form a part of ``fuel_data``
of their own (``run=<number>``), whatever months they are dated in, so late
rows arrive without touching stored ones.  The dimensions are planned anew
from the distinct keys of all facts, which are kept per run beside the tables;
stored facts are never read.

``log`` holds what each run added: ``keys`` (distinct fact keys with counts)
and ``files``, its planned ``details`` and ``geo`` tables and, written last,
its ``report``.  Only a run with a finished report counts.  One that stopped
part way is done again under the same number and overwrites its own part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.functions.dates import month_from_name
from fuelstar.functions.text import strip_whitespace, url_basename
from fuelstar.operators.geo import address_coordinates, gazetteer_pairs
from fuelstar.plans import warehouse as wh
from fuelstar.plans.clean import clean_prices
from fuelstar.plans.dimensions import sales_dimension, sales_figures, station_addresses
from fuelstar.sinks import committed, reliable_copy, replace_table

REPORT_SCHEMA = "run_month date, new_facts bigint, new_addresses bigint, new_placeholders bigint, replaced_placeholders bigint, stored_facts bigint"
KEYS_SCHEMA = "fuelcode string, fuel_date date, address string, suburb string, n_rows bigint, run int"


def file_month(source_file: Column | str) -> Column:
    """The month that a file's name states; NULL if none."""
    return month_from_name(url_basename(strip_whitespace(source_file)))


def finished_runs(spark: SparkSession, location: str) -> int:
    n = 0
    while committed(spark, f"{location}/log/report/run={n + 1}"):
        n += 1
    return n


def run_reports(spark: SparkSession, location: str) -> DataFrame:
    """One row for each finished run."""
    paths = [f"{location}/log/report/run={n + 1}" for n in range(finished_runs(spark, location))]
    return spark.read.schema(REPORT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REPORT_SCHEMA)


def refresh_star_schema(raw: DataFrame, sheet: DataFrame, gazetteer: DataFrame, location: str) -> DataFrame:
    """Load all files of ``raw`` that no run has loaded yet, one run for each month; return all runs' reports.

    Files whose names state no month come first.  A run sees the sales months
    before its own and the whole gazetteer.  After it the tables equal a full
    load of everything so far, but for ``station_tracking_id``: facts keep the
    number they first got, new ones are numbered on.  All keys are checked
    before a run's first write; on a violation ``StarSchemaError`` is raised
    and no table changes.  Without new files nothing changes.
    """
    spark, log = raw.sparkSession, f"{location}/log"
    reports = run_reports(spark, location).collect()
    done = len(reports)
    files = raw.select("source_file").distinct()
    if done:
        loaded = spark.read.parquet(f"{log}/files").where(F.col("run") <= done).select(F.col("source_file").alias("loaded"))
        files = files.join(loaded, F.col("source_file").eqNullSafe(F.col("loaded")), "left_anti")
    files = reliable_copy(files.withColumn("file_month", file_month("source_file")))
    # As many rows as there are months.
    months = [r[0] for r in files.select("file_month").distinct().orderBy(F.asc_nulls_first("file_month")).collect()]
    if months:
        _stage(raw, files, months, done, sum(r["new_facts"] for r in reports) + 1, location)
        places, figures = reliable_copy(gazetteer_pairs(gazetteer)), reliable_copy(sales_figures(sheet))
        codes, addresses = _key_parts(spark, log, done + len(months))
    seen = [r["run_month"] for r in reports]
    for run, month in enumerate(months, done + 1):
        # A late file of an earlier month doesn't take back sales that a run has seen.
        seen.append(month)
        published = figures.where(F.col("month_start") < F.lit(max((m for m in seen if m), default=None)).cast("date"))
        _run(spark, month, published, places, codes.where(F.col("run") <= run), addresses.where(F.col("run") <= run), location, run)
    return run_reports(spark, location)


def _key_parts(spark: SparkSession, log: str, last: int) -> tuple[DataFrame, DataFrame]:
    """The counted (code, month) pairs and (address, suburb) pairs of each run up to ``last``.

    Every run reads the keys of all runs before it several times.  Apart, the
    two kinds of pairs are far fewer than their combinations.
    """
    keys = spark.read.schema(KEYS_SCHEMA).parquet(f"{log}/keys").where(F.col("run") <= last)
    codes, addresses = (keys.groupBy(*pair, "run").agg(F.sum("n_rows").alias("n_rows")) for pair in (("fuelcode", "fuel_date"), ("address", "suburb")))
    return reliable_copy(codes), reliable_copy(addresses)


def _stage(raw: DataFrame, files: DataFrame, months: list, done: int, start: int, location: str) -> None:
    """Store the new facts, numbered run by run, their distinct keys and their files, each by run.

    Copies are dropped within a file only, so all months are cleaned and
    sorted at once.
    """
    runs = files.sparkSession.createDataFrame([(month, run) for run, month in enumerate(months, done + 1)], "month date, run int")
    by_run = files.join(F.broadcast(runs), F.col("file_month").eqNullSafe(F.col("month"))).select(F.col("source_file").alias("file"), "run")
    # There are few files, and each has many rows, which would meet in one task if they were shuffled by file.
    new = raw.join(F.broadcast(by_run), F.col("source_file").eqNullSafe(F.col("file")), "left_semi")
    clean = clean_prices(new, with_row_hash=True)
    facts = wh.fact_rows(clean, file_month("source_file").alias("file_month"))
    numbered = wh.assign_surrogate_key(facts, start=start, before=["file_month"])
    numbered = numbered.join(F.broadcast(runs), F.col("file_month").eqNullSafe(F.col("month"))).select(*wh.FACT_COLUMNS, "run")
    for name, rows in (("facts", numbered), ("keys", wh.fact_keys(numbered, "run")), ("files", by_run.select(F.col("file").alias("source_file"), "run"))):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{location}/log/{name}")


def _run(spark: SparkSession, month, published: DataFrame, places: DataFrame, codes: DataFrame, addresses: DataFrame, location: str, run: int) -> None:
    log, tables = f"{location}/log", wh.star_tables(f"{location}/star")
    sales = wh.sales_dimension_rows(sales_dimension(published))
    replace_table(wh.add_placeholder_members(sales, wh.missing_keys(codes, sales)).coalesce(1), f"{log}/details/run={run}")
    replace_table(wh.geo_mapping_rows(address_coordinates(station_addresses(addresses).where("address <> ''"), places=places)), f"{log}/geo/run={run}")
    details, geo = spark.read.schema(wh.FUEL_DETAILS_SCHEMA).parquet(f"{log}/details/run={run}"), spark.read.schema(wh.GEO_MAPPING_SCHEMA).parquet(f"{log}/geo/run={run}")
    wh.raise_on_violations(wh.validate_star_schema(codes, details, geo, addresses), f"run for {month}")

    before = spark.read.parquet(f"{log}/details/run={run - 1}") if run > 1 else details.limit(0)
    report = (month, *_changes(addresses.withColumn("new", F.col("run") == run), before, details))
    replace_table(details, tables.fuel_details)
    replace_table(geo, tables.geo_mapping)
    facts = spark.read.schema(f"{wh.FACT_SCHEMA}, run int").parquet(f"{log}/facts").where(F.col("run") == run)
    replace_table(facts.select(*wh.FACT_COLUMNS), f"{tables.fuel_data}/run={run}", partition_by=["fuel_date"])
    replace_table(spark.createDataFrame([report], REPORT_SCHEMA).coalesce(1), f"{log}/report/run={run}")


def _changes(pairs: DataFrame, before: DataFrame, details: DataFrame) -> tuple:
    """What a run adds, in the order of ``REPORT_SCHEMA``; all tables are small."""
    added = F.sum(F.when(F.col("new"), F.col("n_rows")))
    addresses = pairs.groupBy("address").agg(F.min("new").alias("new"), added.alias("added"), F.sum("n_rows").alias("n_rows"))
    facts = addresses.agg(F.sum("added"), F.count_if(F.col("new") & F.col("address").isNotNull()), F.sum("n_rows")).first()
    unknown = F.col("FuelType") == wh.PLACEHOLDER_TYPE
    kinds = before.select("FuelCode", "Date", unknown.alias("was")).join(details.select("FuelCode", "Date", unknown.alias("is")), ["FuelCode", "Date"], "full")
    members = kinds.agg(F.count_if(F.col("is") & F.col("was").isNull()), F.count_if(F.col("was") & ~F.col("is"))).first()
    return facts[0] or 0, facts[1], members[0], members[1], facts[2] or 0
