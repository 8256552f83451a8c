"""Replacing a month's files: the tables equal a full load of what is published now, and other facts keep their ids.

The price rows, sales and places are made up for the test.
"""

from datetime import date

import pytest

from fuelstar.plans import republish
from fuelstar.plans import warehouse as wh
from fuelstar.plans.clean import clean_prices
from fuelstar.plans.dimensions import build_sales_dimension
from fuelstar.sources.tables import Tables

from test_refresh import PLACES, RAW, row, rows_of

JANUARY = date(2024, 1, 1)
OTHER = [
    row("prices-feb2024.csv", "1 A St", "Old Town", "U91", "2024-02-03"), row("prices-feb2024.csv", "1 A St", "Old Town", "U91", "2024-01-30"),
    row("extra.csv", "2 B St", "Old Town", "E10", "2024-01-04"), row("prices-feb2024.csv", "", None, "U91", "2024-02-04"),
]
# The old files alone hold a station, a code without sales and a place's suburb.
OLD = [row("prices-jan2024.csv", "9 Z St", "Old Town", "XYZ", "2024-01-05"), row("prices-jan2024.csv", "2 B St", "Early Bay", "E10", "2024-01-06")]
NEW = [row("Jan_2024.csv", "3 C St", "Old Town", "U91", "2024-01-07"), row("Jan_2024.csv", "3 C St", "Old Town", "U91", "2024-02-07"), row("Jan_2024.csv", "1 A St", "Old Town", "QQQ", "2024-01-08", "9")]


def test_replaced_month_equals_a_full_load(spark, data_dir, tmp_path):
    sales = build_sales_dimension(Tables(spark, f"{data_dir}/sf0.001").sales_sheet)
    gazetteer = spark.createDataFrame(PLACES, "place string, latitude double, longitude double")
    table, location = lambda rows: spark.createDataFrame(rows, RAW), str(tmp_path / "job")
    before = {tuple(r) for r in republish.load_by_file_month(table(OTHER + OLD), sales, gazetteer, location).collect()}
    replace = lambda rows, figures=sales: {tuple(r) for r in republish.replace_month(table(rows), JANUARY, figures, gazetteer, location).collect()}

    def assert_equals_load(rows, scratch):
        full = wh.load_star_schema(clean_prices(table(rows), with_row_hash=True), sales, scratch, gazetteer=gazetteer)
        tables, expected = wh.star_tables(f"{location}/star"), wh.star_tables(scratch)
        assert rows_of(wh.read_facts(spark, tables.fuel_data), "station_tracking_id") == rows_of(full, "station_tracking_id")
        for name in ("fuel_details", "geo_mapping"):
            assert rows_of(spark.read.parquet(getattr(tables, name))) == rows_of(spark.read.parquet(getattr(expected, name)))
        return {tuple(r) for r in full.collect()}

    assert before == assert_equals_load(OTHER + OLD, str(tmp_path / "a"))
    # Nothing new, or rows of another month's files only.
    assert replace([]) == replace(OTHER) == before
    # A key that the sales hold twice stops the run before it writes.
    with pytest.raises(wh.StarSchemaError):
        replace(NEW, sales.unionByName(sales))
    assert_equals_load(OTHER + OLD, str(tmp_path / "b"))

    after = replace(NEW)
    assert_equals_load(OTHER + NEW, str(tmp_path / "c"))
    kept = {r for r in before if r[2] != "9 Z St" and str(r[8]) != "2024-01-06"}
    assert len(kept) == len(OTHER) and kept < after and sorted(r[0] for r in after - kept) == [7, 8]
    assert replace(NEW) == after
    # The old files come back under new ids; then a month without any valid row.
    assert sorted(r[0] for r in replace(OLD) - kept) == [9, 10]
    assert_equals_load(OTHER + OLD, str(tmp_path / "d"))
    assert replace(NEW[2:]) == kept
    assert replace(NEW[2:]) == kept
    assert_equals_load(OTHER, str(tmp_path / "e"))


def test_fact_keys_are_stored_once(spark, data_dir, tmp_path, monkeypatch):
    copied = []
    monkeypatch.setattr(republish, "reliable_copy", lambda df, copy=republish.reliable_copy: copied.append(df.columns) or copy(df))
    sales = build_sales_dimension(Tables(spark, f"{data_dir}/sf0.001").sales_sheet)
    gazetteer = spark.createDataFrame(PLACES, "place string, latitude double, longitude double")
    republish.load_by_file_month(spark.createDataFrame(OTHER, RAW), sales, gazetteer, str(tmp_path / "job"))
    assert copied and not any("n_rows" in columns for columns in copied)
