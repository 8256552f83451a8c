"""The price cleaning on small rows built here, odd rows included."""

from datetime import datetime

from fuelstar.plans import clean as cleaning
from fuelstar.sources.tables import PRICE_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in PRICE_COLUMNS)
F1 = "https://example.test/download/prices_jan2024.csv"
F2 = "https://example.test/download/prices_feb2024.csv"


def row(file=F1, name="Station A", address="1 Main Rd, Town NSW 2000", suburb="Town", postcode="2000",
        brand="Brand", code="U91", date="2024-01-05 10:00:00", price="184.9"):
    return (file, name, address, suburb, postcode, brand, code, date, price)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_price_range_ends_included(spark):
    prices = ["49.9", "50", "300", "300.1", None, "abc", "NaN", " 184.9\t"]
    rows = [row(price=p, name=f"S{i}") for i, p in enumerate(prices)]
    kept = {r.servicestationname: r.price for r in cleaning.clean_prices(frame(spark, rows)).collect()}
    assert kept == {"S1": 50.0, "S2": 300.0, "S7": 184.9}


def test_dates_fill_parse_and_drop(spark):
    rows = [
        row(name="blank", date="  "),
        row(name="null", date=None, file=F2),
        row(name="dash", date="--"),
        row(name="bad", date="31/02/2024 10:15"),
        row(name="dayfirst", date="05/03/2024 14:07"),
    ]
    out = {r.servicestationname: r.priceupdateddate for r in cleaning.clean_prices(frame(spark, rows)).collect()}
    assert set(out) == {"blank", "null", "dayfirst"}
    assert out["blank"].date().isoformat().startswith("2024-01-01")
    assert out["null"].date().isoformat().startswith("2024-02-01")
    assert out["dayfirst"] == datetime(2024, 3, 5, 14, 7)


def test_filled_time_is_the_same_on_every_run(spark):
    rows = [row(name="blank", date="")]
    first = cleaning.clean_prices(frame(spark, rows)).collect()[0].priceupdateddate
    second = cleaning.clean_prices(frame(spark, rows).repartition(3)).collect()[0].priceupdateddate
    assert first == second


def test_duplicates_dropped_before_trimming(spark):
    rows = [row(), row(), row(file=F2), row(name=" Station A"), tuple([None] * 9)]
    out = cleaning.clean_prices(frame(spark, rows)).collect()
    # the exact copy goes; the copy from another file and the padded copy stay
    assert len(out) == 3
    assert sorted(r.servicestationname for r in out) == ["Station A"] * 3


def test_required_columns(spark):
    rows = [row(name=None), row(name="")]
    out = cleaning.clean_prices(frame(spark, rows)).collect()
    assert [r.servicestationname for r in out] == [""]


def test_postcode_and_case_kept(spark):
    out = cleaning.clean_prices(frame(spark, [row(postcode="2216.0", suburb="KELTON", code="e10")])).collect()[0]
    assert (out.postcode, out.suburb, out.fuelcode) == (2216, "KELTON", "e10")


def test_stage_counts_and_quarantine_account_for_every_row(spark):
    rows = [row(), row(), row(price="999.9"), row(name=None), tuple([None] * 9), row(file=F2, date="--")]
    raw = frame(spark, rows)
    steps = [(r.stage, r.rows_before, r.rows_after) for r in cleaning.stage_row_counts(raw).orderBy("step_no").collect()]
    assert steps == [
        ("drop_empty_rows", 6, 5),
        ("drop_duplicate_rows", 5, 4),
        ("filter_range", 4, 3),
        ("drop_missing_required", 3, 1),
    ]
    reasons = sorted(r.reason for r in cleaning.quarantine_rejected_rows(raw).collect())
    assert reasons == ["empty", "price", "repeat", "required", "required"]
    assert cleaning.clean_prices(raw).count() + len(reasons) == len(rows)


def test_file_quality_report(spark):
    rows = [row(), row(), row(date="nope"), row(date=""), row(price="abc"), row(file=F2, date="2024-01-20 00:00:00")]
    report = {r.source_file: r for r in cleaning.file_quality_report(frame(spark, rows)).collect()}
    a, b = report[F1], report[F2]
    assert (a.raw_rows, a.repeat_rows, a.bad_date_rows, a.filled_date_rows, a.bad_price_rows, a.kept_rows) == (5, 1, 1, 1, 1, 2)
    assert (b.raw_rows, b.kept_rows, b.late_rows) == (1, 1, 1)
