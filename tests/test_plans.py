"""Physical plans: no Python in the cleaning, pruning and pushdown on stored facts."""

import pytest
from pyspark.sql import functions as F

from fuelstar.plans import clean as cleaning
from fuelstar.plans import warehouse as wh
from fuelstar.sources.tables import read_price_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stays_in_the_jvm(spark, data_dir):
    text = plan_text(cleaning.clean_prices(read_price_rows(spark, f"{data_dir}/sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "HashAggregate" in text


@pytest.mark.parametrize("job", [cleaning.clean_prices, cleaning.count_copies, cleaning.bad_value_counts])
def test_raw_rows_are_not_gathered_before_they_are_dealt(spark, data_dir, job):
    """An aggregate between scan and shuffle would hold all rows of an input split in memory."""
    text = plan_text(job(read_price_rows(spark, f"{data_dir}/sf0.001")))
    before_shuffle = text[text.rindex("Exchange hashpartitioning") :]
    assert "Scan parquet" in before_shuffle and "Aggregate" not in before_shuffle


def test_stored_facts_prune_months_and_columns(spark, tmp_path):
    rows = [(i, "S", "A", "B", 2000, "X", "U91", f"2024-0{1 + i % 3}-01", f"2024-0{1 + i % 3}-05", 180.0 + i) for i in range(30)]
    facts = spark.createDataFrame(rows, wh.FACT_SCHEMA.replace("fuel_date date", "fuel_date string").replace("priceupdateddate date", "priceupdateddate string"))
    facts = facts.withColumn("fuel_date", F.col("fuel_date").cast("date")).withColumn("priceupdateddate", F.col("priceupdateddate").cast("date"))
    path = str(tmp_path / "fuel_data")
    wh.replace_table(facts, path, partition_by=["fuel_date"])
    stored = wh.read_facts(spark, path)
    one_month = stored.where(F.col("fuel_date") == F.lit("2024-02-01").cast("date")).where(F.col("price") > 190)
    text = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fuel_date" in text
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price" in text
    report = wh.price_report(stored).top
    scan = [line for line in plan_text(report).splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert any("ReadSchema: struct<fuelcode:string,price:float>" in line for line in scan), scan
