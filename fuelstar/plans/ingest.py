"""Ingest: pick the monthly price-file links of the portal pages and read those files.

``ingest_price_files`` reads every kept file once and returns the raw rows.

``ingest_pending_files`` is the incremental form.  Each run writes one folder,
``runs/run_id=<id>``, holding the decoded rows of the files it read plus one
record per file (read or failed), partitioned by record kind so the
manifest is read without the data rows.  Spark writes ``_SUCCESS`` only when the
whole folder is committed, and only committed runs count: their file records
are the job's manifest.  A run that stops part way leaves no ``_SUCCESS``, is
ignored, and its files are read again by the next run, so over all committed
runs every file's rows appear exactly once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.sinks import committed, fs_path, path_exists
from fuelstar.sources.files import (
    DECODED_SCHEMA,
    as_nullable_text,
    decode_failures,
    decode_files,
    decoded_rows,
)
from fuelstar.sources.links import (
    extract_links,
    filter_links_by_extension,
    filter_links_by_period,
    pending_files,
)
from fuelstar.sources.tables import PRICE_COLUMNS


def price_file_links(pages: DataFrame) -> DataFrame:
    """Anchor links of the pages that name a spreadsheet or CSV of the price period."""
    return filter_links_by_period(filter_links_by_extension(extract_links(pages)))


def kept_urls(pages: DataFrame) -> DataFrame:
    """Distinct kept link URLs: ``url``."""
    return price_file_links(pages).select(F.col("href").alias("url")).distinct()


@dataclass
class IngestResult:
    """Raw rows read from the files, and the files that could not be decoded."""

    rows: DataFrame
    failures: DataFrame


def raw_rows_of(decoded: DataFrame) -> DataFrame:
    """Decoded data rows as raw price rows: text as held, empty fields NULL, ``source_file`` the URL."""
    return as_nullable_text(decoded_rows(decoded)).select(*PRICE_COLUMNS)


def ingest_price_files(pages: DataFrame, files: DataFrame) -> IngestResult:
    """Read each kept URL present in ``files`` once; report files that fail to decode."""
    wanted = files.join(kept_urls(pages), "url", "left_semi")
    decoded = decode_files(wanted)
    return IngestResult(rows=raw_rows_of(decoded), failures=decode_failures(decoded))


# --- incremental ingest --------------------------------------------------------

RUN_SCHEMA = DECODED_SCHEMA


def _list_runs(spark: SparkSession, runs_dir: str) -> list[str]:
    if not path_exists(spark, runs_dir):
        return []
    fs, hpath = fs_path(spark, runs_dir)
    return sorted(
        str(st.getPath().toString())
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith("run_id=")
    )


def committed_runs(spark: SparkSession, location: str) -> DataFrame | None:
    """All records of committed runs, or None before the first committed run."""
    paths = [p for p in _list_runs(spark, f"{location}/runs") if committed(spark, p)]
    if not paths:
        return None
    return spark.read.schema(RUN_SCHEMA).option("basePath", f"{location}/runs").parquet(*paths)


def ingested_manifest(spark: SparkSession, location: str) -> DataFrame:
    """File names recorded as ingested by committed runs: ``file_name, source_file``."""
    runs = committed_runs(spark, location)
    if runs is None:
        return spark.createDataFrame([], "file_name string, source_file string")
    return runs.where(F.col("record") == "file").select("file_name", "source_file").distinct()


@dataclass
class PendingRun:
    run_id: str
    path: str
    rows: DataFrame
    failures: DataFrame


def ingest_pending_files(
    pages: DataFrame, files: DataFrame, landed: DataFrame, location: str, run_id: str | None = None
) -> PendingRun:
    """Read the kept files held neither in ``landed`` nor in this job's manifest, and commit them.

    Files that fail to decode are reported and not recorded, so a later run
    tries them again.  Returns this run's rows and failures, read back from
    the committed folder.
    """
    spark = pages.sparkSession
    run_id = run_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    held = landed.select("file_name").unionByName(ingested_manifest(spark, location).select("file_name"))
    pending = pending_files(price_file_links(pages), held)
    wanted = files.join(pending.select("url"), "url", "left_semi")
    decoded = as_nullable_text(decode_files(wanted))
    path = f"{location}/runs/run_id={run_id}"
    # One commit per run, split by record kind so the manifest (the small
    # 'file' records) is read without touching the data rows.
    decoded.write.mode("errorifexists").partitionBy("record").parquet(path)

    stored = spark.read.schema(RUN_SCHEMA).parquet(path)
    rows = stored.where(F.col("record") == "row").select(*PRICE_COLUMNS)
    failures = stored.where(F.col("record") == "error").select(
        F.col("source_file").alias("url"), "file_name", "error"
    )
    return PendingRun(run_id=run_id, path=path, rows=rows, failures=failures)
