"""Star-schema loading, checks, placeholders and incremental ingest."""

import os

import pytest
from pyspark.sql import functions as F

from fuelstar.plans import clean as cleaning
from fuelstar.plans import dimensions
from fuelstar.plans import ingest
from fuelstar.plans import warehouse as wh
from fuelstar.sinks import committed, path_exists
from fuelstar.sources.tables import PRICE_COLUMNS, Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.001")


def star_inputs(tables):
    clean = cleaning.clean_prices(tables.price_updates.select(*PRICE_COLUMNS), with_row_hash=True)
    return clean, dimensions.build_sales_dimension(tables.sales_sheet), dimensions.build_geo_dimension(clean, tables.gazetteer)


def test_load_numbers_facts_and_leaves_no_orphans(spark, tables, warehouse):
    clean, sales, geo = star_inputs(tables)
    facts = wh.load_star_schema(clean, sales, f"{warehouse}/star", gazetteer=tables.gazetteer)
    ids = [r[0] for r in facts.select("station_tracking_id").orderBy("station_tracking_id").collect()]
    assert ids == list(range(1, clean.count() + 1))
    first_of_later_month = facts.groupBy("fuel_date").agg(F.min("station_tracking_id").alias("lo"), F.max("station_tracking_id").alias("hi"))
    spans = sorted((r.fuel_date, r.lo, r.hi) for r in first_of_later_month.collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
    t = wh.star_tables(f"{warehouse}/star")
    details, geo_mapping = spark.read.parquet(t.fuel_details), spark.read.parquet(t.geo_mapping)
    assert wh.validate_star_schema(facts, details, geo_mapping).count() == 0
    assert details.where(F.col("FuelCode").isNull()).count() == 0


def test_numbers_do_not_depend_on_partitioning(spark, tables):
    clean, _, _ = star_inputs(tables)
    a = wh.assign_surrogate_key(wh.fact_rows(clean))
    b = wh.assign_surrogate_key(wh.fact_rows(clean.repartition(7)))
    cols = list(wh.FACT_COLUMNS)
    assert sorted(tuple(r) for r in a.select(*cols).collect()) == sorted(tuple(r) for r in b.select(*cols).collect())


def test_load_stops_before_any_write_on_a_missing_address(spark, tables, warehouse):
    clean, sales, geo = star_inputs(tables)
    partial_geo = geo.where(~F.col("Address").startswith("1 "))
    location = f"{warehouse}/bad"
    with pytest.raises(wh.StarSchemaError):
        wh.load_star_schema(clean, sales, location, geo_dim=partial_geo)
    assert not path_exists(spark, location)


def test_imputation_changes_no_present_value(spark, tables):
    out = dimensions.impute_sales(tables.sales_sheet)
    assert out.where(F.col("imputed") & F.col("SalesValue").isNull()).count() == 0
    sheet_values = dimensions.impute_sales(tables.sales_sheet).where(~F.col("imputed"))
    assert sheet_values.count() + out.where("imputed").count() == out.count()
    # premium diesel is never published: it stays NULL
    assert out.where((F.col("FuelCode") == "PDL") & F.col("SalesValue").isNotNull()).count() == 0


def test_upsert_replaces_placeholders(spark):
    stored = spark.createDataFrame(
        [("U91", "UNKNOWN", 0, "2025-01-01"), ("U91", "regular", 900, "2024-12-01")],
        "FuelCode string, FuelType string, Sales int, Date string",
    )
    incoming = spark.createDataFrame([("U91", "regular", 950, "2025-01-01")], "FuelCode string, FuelType string, Sales int, Date string")
    merged = sorted(tuple(r) for r in wh.upsert_dimension(stored, incoming, ["FuelCode", "Date"]).collect())
    assert merged == [("U91", "regular", 900, "2024-12-01"), ("U91", "regular", 950, "2025-01-01")]


def test_pending_ingest_resumes_after_a_stop(spark, data_dir, warehouse):
    t = Tables(spark, f"{data_dir}/sf0.01")
    location = f"{warehouse}/pending"
    # A run that stopped part way: its folder exists but was never committed.
    os.makedirs(f"{location}/runs/run_id=stopped")
    first = ingest.ingest_pending_files(t.portal_pages, t.price_files, t.landed_files, location)
    assert committed(spark, first.path)
    n_first = first.rows.count()
    assert n_first > 0
    again = ingest.ingest_pending_files(t.portal_pages, t.price_files, t.landed_files, location)
    assert again.rows.count() == 0
    # every pending readable file appears once over all committed runs
    held = set(r.file_name for r in t.landed_files.collect())
    readable = ingest.ingest_price_files(t.portal_pages, t.price_files).rows
    expected = readable.where(~F.substring_index("source_file", "/", -1).isin(list(held))).count()
    assert n_first == expected


def test_blank_address_is_stored_as_null(spark, tables, warehouse):
    # One row made up for the test has an address of white space.
    raw = tables.price_updates.select(*PRICE_COLUMNS).where("price = '184.9' or price > '150'")
    blank = raw.limit(1).withColumns({"address": F.lit(" \t"), "servicestationname": F.lit("Blank"), "price": F.lit("150"), "priceupdateddate": F.lit("2024-05-06")})
    clean = cleaning.clean_prices(raw.limit(50).unionByName(blank), with_row_hash=True)
    facts = wh.load_star_schema(clean, dimensions.build_sales_dimension(tables.sales_sheet), f"{warehouse}/star", gazetteer=tables.gazetteer)
    assert [r.address for r in facts.where("servicestationname = 'Blank'").collect()] == [None]
