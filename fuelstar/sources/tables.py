"""Reading the warehouse's input tables and shared column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw price rows: the file URL and the eight data columns, all text.
PRICE_DATA_COLUMNS = (
    "servicestationname",
    "address",
    "suburb",
    "postcode",
    "brand",
    "fuelcode",
    "priceupdateddate",
    "price",
)
PRICE_COLUMNS = ("source_file",) + PRICE_DATA_COLUMNS

# Input tables, each stored as '<name>.parquet' in one folder.
INPUT_TABLES = (
    "price_updates",
    "gazetteer",
    "sales_sheet",
    "price_files",
    "portal_pages",
    "landed_files",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_price_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw price rows (``PRICE_COLUMNS``)."""
    return read_table(spark, base_dir, "price_updates").select(*PRICE_COLUMNS)


class Tables:
    """The input tables of one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
