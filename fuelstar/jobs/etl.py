"""The end-to-end run: ingest, clean, export, build both dimensions, load and report."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fuelstar.plans import clean as cleaning_plan
from fuelstar.plans import dimensions
from fuelstar.plans import ingest, refresh, republish
from fuelstar.plans import warehouse as wh
from fuelstar.sinks import job_location, read_csv, reliable_copy, write_csv
from fuelstar.sources.files import DECODED_SCHEMA, decode_files, decode_failures
from fuelstar.sources.tables import Tables, read_price_rows

log = logging.getLogger(__name__)

# The month whose price files were published anew.
REPUBLISHED_MONTH = date(2024, 1, 1)


def _file_rows(spark: SparkSession, base_dir: str, location: str, month: date | None = None) -> DataFrame:
    """Raw price rows of the kept linked files, or of those whose names state ``month``, each read once.

    Stores the decoded rows and the unreadable files below ``location``.
    """
    t = Tables(spark, base_dir)
    urls = ingest.kept_urls(t.portal_pages)
    if month:
        # The links are stored before they are judged once more; both rules in one expression are too long to compile.
        urls = reliable_copy(urls).where(refresh.file_month("url") == F.lit(month))
    wanted = t.price_files.join(urls, "url", "left_semi")
    decode_files(wanted).write.mode("overwrite").parquet(f"{location}/ingest/decoded")
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(f"{location}/ingest/decoded")
    failures = decode_failures(decoded)
    failures.write.mode("overwrite").parquet(f"{location}/ingest/unreadable")
    if unreadable := spark.read.parquet(f"{location}/ingest/unreadable").count():
        log.warning("%d unreadable files, listed in %s/ingest/unreadable", unreadable, location)
    return ingest.raw_rows_of(decoded)


def _all_price_rows(spark: SparkSession, base_dir: str, location: str) -> DataFrame:
    """The stored raw price rows and those of the kept linked files."""
    return read_price_rows(spark, base_dir).unionByName(_file_rows(spark, base_dir, location))


def replace_republished_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put the files of ``REPUBLISHED_MONTH`` as the portal has them now in the place of that month's stored rows.

    The star schema of the stored price rows is loaded first if the job's
    folder doesn't hold it.  Returns all facts; the month's unreadable files
    are listed in ``ingest/unreadable``.
    """
    t = Tables(spark, base_dir)
    location = job_location(spark, base_dir, "replace_republished_month")
    sales_dim = dimensions.build_sales_dimension(t.sales_sheet)
    republish.load_by_file_month(read_price_rows(spark, base_dir), sales_dim, t.gazetteer, location)
    new = _file_rows(spark, base_dir, location, REPUBLISHED_MONTH)
    return republish.replace_month(new, REPUBLISHED_MONTH, sales_dim, t.gazetteer, location)


def refresh_fuel_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all files that aren't in the star schema yet, one month after another; one row per run.

    Run it again as files arrive: stored facts keep their ids, and late rows,
    new stations and newly published sales are taken in.  Unreadable files are
    listed in ``ingest/unreadable`` of the job's folder.
    """
    t = Tables(spark, base_dir)
    location = job_location(spark, base_dir, "refresh_fuel_warehouse")
    return refresh.refresh_star_schema(_all_price_rows(spark, base_dir, location), t.sales_sheet, t.gazetteer, location)


def run_fuel_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole warehouse job over ``base_dir`` and return the price report.

    1. Ingest: read each kept linked file once; store the decoded rows and the
       unreadable files.
    2. Raw rows: the stored price rows plus the ingested rows, by column name.
    3. Clean, with stage counts, date quality, the price summary and rows
       per fuel code stored as reports.
    4. Export the cleaned rows (without ``source_file``) as CSV.
    5. Build the sales and geo dimensions from this run's inputs, as CSV.
    6. Check keys and load the star schema (nothing is written on a failure).
    7. Report the ten fuel codes with the highest mean stored price, and the
       stored fact count.
    """
    t = Tables(spark, base_dir)
    location = job_location(spark, base_dir, "run_fuel_etl")

    raw = _all_price_rows(spark, base_dir, location)
    # The rules run once; the export, the geo dimension, the load and the reports read the stored rows.
    counts = Observation()
    judged = cleaning_plan.store_judged_rows(raw, f"{location}/staging", counts)
    cleaning_plan.store_reports(judged, location, counts)
    clean = cleaning_plan.kept_rows(judged)
    write_csv(clean.drop("source_file", "_row_hash"), f"{location}/export/cleaned_prices_csv")

    # Both follow this run's inputs, so months and addresses that are new since the last run are in them.
    write_csv(dimensions.build_sales_dimension(t.sales_sheet), f"{location}/dimensions/sales_csv")
    sales_dim = read_csv(spark, f"{location}/dimensions/sales_csv", dimensions.SALES_DIMENSION_SCHEMA)
    write_csv(dimensions.build_geo_dimension(clean, t.gazetteer), f"{location}/dimensions/geo_csv")
    geo_dim = read_csv(spark, f"{location}/dimensions/geo_csv", dimensions.GEO_DIMENSION_SCHEMA)

    facts = wh.load_star_schema(clean, sales_dim, f"{location}/star", geo_dim=geo_dim, stored=True)
    report = wh.price_report(facts)
    report.total_rows.write.mode("overwrite").parquet(f"{location}/reports/fact_count")
    return report.top
