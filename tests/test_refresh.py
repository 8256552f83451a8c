"""Monthly refresh: after every run the tables equal a full load but for ids, which stay.

The price rows, sales and places are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from fuelstar.plans import refresh
from fuelstar.plans import warehouse as wh
from fuelstar.plans.clean import clean_prices
from fuelstar.plans.dimensions import build_sales_dimension
from fuelstar.sources.tables import PRICE_COLUMNS, Tables

RAW = ", ".join(f"{c} string" for c in PRICE_COLUMNS)
PLACES = [("1 A St", -33.0, 151.0), ("Old Town", -34.0, 150.0), ("Early Bay", -35.0, 149.0)]


def row(file, address, suburb, code, date, price="150.5"):
    return f"https://x.example/{file}", "Station", address, suburb, "2000", "Brand", code, date, price


FIRST = [
    row("prices-nov2024.csv", "1 A St", "Old Town", "U91", "2024-11-03"), row("prices-nov2024.csv", "2 B St", "Old Town", "E10", "2024-11-04"),
    row("prices-nov2024.csv", "2 B St", "Old Town", "E10", "2024-11-04"), row("extra.csv", "", "Old Town", "U91", "2024-10-04"),
]
# March: a late row of November, a new station, and a suburb that places an old address anew.
SECOND = [
    row("prices-mar2025.csv", "1 A St", "Old Town", "U91", "2024-11-30"), row("prices-mar2025.csv", "3 C St", None, "U91", "2025-03-01"),
    row("prices-mar2025.csv", "2 B St", "Early Bay", "LPG", "2025-02-28"),
]
LATE_FILE = [row("late-nov2024.csv", "4 D St", "Old Town", "E10", "2024-11-09")]


@pytest.fixture(scope="module")
def sheet(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.001").sales_sheet


def rows_of(df, *without):
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=str)


def assert_equals_full_load(spark, raw, sheet, months_before, location, scratch):
    sales = build_sales_dimension(sheet.where(F.to_date("month", "MMM yyyy") < months_before) if months_before else sheet.limit(0))
    gazetteer = spark.createDataFrame(PLACES, "place string, latitude double, longitude double")
    full = wh.load_star_schema(clean_prices(spark.createDataFrame(raw, RAW), with_row_hash=True), sales, scratch, gazetteer=gazetteer)
    tables, expected = wh.star_tables(f"{location}/star"), wh.star_tables(scratch)
    facts = wh.read_facts(spark, tables.fuel_data)
    assert rows_of(facts, "station_tracking_id") == rows_of(full, "station_tracking_id")
    assert sorted(r[0] for r in facts.select("station_tracking_id").collect()) == list(range(1, full.count() + 1))
    for name in ("fuel_details", "geo_mapping"):
        assert rows_of(spark.read.parquet(getattr(tables, name))) == rows_of(spark.read.parquet(getattr(expected, name)))
    return {tuple(r) for r in facts.collect()}


def test_runs_take_in_late_rows_stations_and_sales(spark, sheet, tmp_path):
    sheet = sheet.where("month rlike ' 20(1|2)'")
    gazetteer = spark.createDataFrame(PLACES, "place string, latitude double, longitude double")
    location = str(tmp_path / "refresh")
    load = lambda raw, sales=sheet: [tuple(r) for r in refresh.refresh_star_schema(spark.createDataFrame(raw, RAW), sales, gazetteer, location).orderBy("stored_facts").collect()]

    reports = load(FIRST)
    # The file without a month comes first, without any sales; its placeholder of October is replaced in November.
    assert [r[1:] for r in reports] == [(1, 0, 1, 0, 1), (2, 2, 2, 1, 3)]
    first = assert_equals_full_load(spark, FIRST, sheet, "2024-11-01", location, str(tmp_path / "a"))

    reports = load(FIRST + SECOND)
    # Sales of October and November are published by now; those of LPG in February too, of March not.
    assert reports[2][1:] == (3, 1, 1, 2, 6)
    second = assert_equals_full_load(spark, FIRST + SECOND, sheet, "2025-03-01", location, str(tmp_path / "b"))
    assert first <= second

    assert load(FIRST + SECOND) == reports
    assert assert_equals_full_load(spark, FIRST + SECOND, sheet, "2025-03-01", location, str(tmp_path / "c")) == second

    # A key that the sales hold twice stops the run before it writes.
    with pytest.raises(wh.StarSchemaError):
        load(FIRST + SECOND + LATE_FILE, sheet.unionByName(sheet.where("month = 'Jan 2025'")))
    assert assert_equals_full_load(spark, FIRST + SECOND, sheet, "2025-03-01", location, str(tmp_path / "d")) == second

    # A file of an earlier month that arrives afterwards is loaded by a run of its own.
    assert load(FIRST + SECOND + LATE_FILE)[3][1:] == (1, 1, 0, 0, 7)
    assert second <= assert_equals_full_load(spark, FIRST + SECOND + LATE_FILE, sheet, "2025-03-01", location, str(tmp_path / "e"))


def test_codes_and_addresses_are_counted_apart(spark, tmp_path):
    keys = [(code, f"{n} A St", "Old Town", 2, 1) for code in ("U91", "E10") for n in range(3)]
    frame = spark.createDataFrame(keys, "fuelcode string, address string, suburb string, n_rows long, run int")
    frame.withColumn("fuel_date", F.lit("2024-11-01").cast("date")).write.partitionBy("run").parquet(str(tmp_path / "keys"))
    codes, addresses = refresh._key_parts(spark, str(tmp_path), 1)
    assert sorted((r.fuelcode, r.n_rows) for r in codes.collect()) == [("E10", 6), ("U91", 6)]
    assert sorted((r.address, r.n_rows) for r in addresses.collect()) == [("0 A St", 4), ("1 A St", 4), ("2 A St", 4)]
