"""Stored tables: where they live, how they are replaced, appended and exported.

Output locations come from the session, never from a machine-local default:

* ``spark.fuelstar.warehouse.dir`` if set, else ``spark.sql.warehouse.dir`` plus
  ``/fuelstar``, holds the stored tables and exports;
* ``spark.checkpoint.dir`` is where reliable checkpoints go.  When the session
  leaves it unset, a ``_checkpoints`` folder in the warehouse is used.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "spark.fuelstar.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fuelstar"
    return root.rstrip("/")


def dataset_tag(base_dir: str) -> str:
    """A folder-safe name for an input folder, with a hash of its path, so runs over different inputs keep apart."""
    name = os.path.basename(base_dir.rstrip("/")) or "input"
    path = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{re.sub(r'[^A-Za-z0-9_.-]', '_', name)}-{path}"


def job_location(spark: SparkSession, base_dir: str, job: str) -> str:
    """The folder a job writes its tables to for the input folder ``base_dir``."""
    return f"{warehouse_root(spark)}/{dataset_tag(base_dir)}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoints at the session's shared checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def reliable_copy(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, its lineage cut.

    The copy is Parquet, so later readers load only the columns they use.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/copy-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a finished write (Spark's ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh: the folder afterwards holds exactly ``df``'s rows.

    Spark's overwrite writes the new files through its commit protocol and
    removes what the folder held before, so no old row survives and a rerun
    after a crash gives the same table.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def materialize_once(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    fmt: str = "parquet",
    schema: StructType | str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Build and write a derived table only when ``path`` holds no finished write; read it back.

    There is no staleness check: once stored, the table is reused even if the
    inputs change.  An unfinished earlier write (no ``_SUCCESS``) is replaced.
    """
    options = options or {}
    write_options, read_options = options, options
    if fmt == "csv":
        write_options = {**options, "emptyValue": '""'}
        read_options = {**options, "nullValue": "\u0000", "emptyValue": ""}
    if not committed(spark, path):
        build().write.mode("overwrite").format(fmt).options(**write_options).save(path)
    reader = spark.read.format(fmt).options(**read_options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# CSV options that make a headed export read back to the same values: quotes
# doubled inside quoted fields, no trimming of padding, NULL written as an
# empty field and '' as a quoted empty field, timestamps to the second.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "multiLine": "true",
}
# Writing also marks '' as a quoted empty field.  Reading hands an unquoted
# empty field over as the NUL character, which Spark then turns into NULL,
# while a quoted empty field stays ''.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder whose read-back reproduces every value."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a folder written by ``write_csv``; without a schema every field is text."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
