"""Runs over changed inputs, and the columns that jobs return."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from fuelstar.jobs import etl, warehouse as star
from fuelstar.sinks import job_location


def test_second_run_takes_new_addresses_and_months(spark, data_dir, warehouse, tmp_path):
    base = tmp_path / "input"
    shutil.copytree(f"{data_dir}/sf0.001", base, copy_function=shutil.copyfile)
    os.chmod(base, 0o755)
    etl.run_fuel_etl(spark, str(base)).collect()
    rows = spark.read.parquet(f"{base}/price_updates.parquet")
    # One price row made up for the test, at an address that the first run didn't see.
    new = rows.where("price = '184.9' or price > '150'").limit(1).withColumns({
        "address": F.lit("9 Test Lane, Newtown NSW 2042"), "servicestationname": F.lit("Test Station"),
        "price": F.lit("151.5"), "priceupdateddate": F.lit("2024-05-06 07:08:09"),
    })
    new.write.parquet(f"{tmp_path}/new")
    spark.read.parquet(f"{base}/price_updates.parquet", f"{tmp_path}/new").write.parquet(f"{tmp_path}/both")
    os.rename(base / "price_updates.parquet", tmp_path / "old.parquet")
    os.rename(tmp_path / "both", base / "price_updates.parquet")
    spark.catalog.clearCache()
    etl.run_fuel_etl(spark, str(base)).collect()
    facts = spark.read.parquet(f"{job_location(spark, str(base), 'run_fuel_etl')}/star/fuel_data")
    assert facts.where("address like '9 Test Lane%'").select("fuel_date").first()[0] == datetime.date(2024, 5, 1)


def test_folders_of_one_name_keep_apart(spark):
    assert job_location(spark, "/a/input", "job") != job_location(spark, "/b/input", "job")
