"""Column functions on small rows that include odd values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fuelstar.functions import (
    clean_numeric_text,
    format_month_key,
    month_from_name,
    normalize_token,
    null_tokens,
    parse_month_key,
    parse_month_label,
    parse_timestamp,
    strip_whitespace,
    time_jitter,
    to_decimal,
    to_number,
    to_whole_number,
    url_basename,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_whitespace_removes_unicode_space(spark):
    values = [" a ", "\tb ", " c d　", "", None, "  "]
    assert one_column(spark, values, strip_whitespace) == ["a", "b", "c d", "", None, ""]


def test_to_number_accepts_only_finite_plain_numbers(spark):
    values = ["184.9", "184.90", "50", "1e2", "-1", "NaN", "inf", "1d", "abc", "", None, "1,849", " 12"]
    assert one_column(spark, values, to_number) == [
        184.9, 184.9, 50.0, 100.0, -1.0, None, None, None, None, None, None, None, None,
    ]


def test_to_whole_number(spark):
    assert one_column(spark, ["2216", "2216.0", "2216.5", "x", None], to_whole_number) == [2216, 2216, None, None, None]


def test_parse_timestamp_layouts(spark):
    values = [
        "2024-03-05 14:07:09",
        "2024-03-05T14:07:09",
        "2024-03-05",
        "05/03/2024 14:07",
        "5/3/2024 14:07",
        "5/3/2024 14:07:30",
        "5/3/2024",
        " 2024-03-05 ",
        "31/02/2024 10:15",
        "see note",
        "--",
        "2024-3-5",
        None,
    ]
    assert one_column(spark, values, parse_timestamp) == [
        datetime(2024, 3, 5, 14, 7, 9),
        datetime(2024, 3, 5, 14, 7, 9),
        datetime(2024, 3, 5),
        datetime(2024, 3, 5, 14, 7),
        datetime(2024, 3, 5, 14, 7),
        datetime(2024, 3, 5, 14, 7, 30),
        datetime(2024, 3, 5),
        datetime(2024, 3, 5),
        None,
        None,
        None,
        None,
        None,
    ]


def test_month_from_name_first_month_in_calendar_order(spark):
    values = ["dec_jan_2024.csv", "summary25.csv", "jan2023.csv", "FuelPrices_march-25_x.csv", "sept2024", None]
    assert one_column(spark, values, month_from_name) == [
        date(2024, 1, 1), date(2025, 3, 1), None, date(2025, 3, 1), date(2024, 9, 1), None,
    ]


def test_normalize_token_and_basename(spark):
    assert one_column(spark, ["A/B/Price_History-Jan-2024.CSV"], normalize_token) == ["a/b/pricehistoryjan2024.csv"]
    assert one_column(spark, ["a/b/c.csv", "plain"], url_basename) == ["c.csv", "plain"]


def test_sheet_cells(spark):
    assert one_column(spark, [" 2,345.60 ", "948", None], clean_numeric_text) == ["2345.60", "948", None]
    assert one_column(spark, ["n.a.", "n.p.", "NA", "-", "", "N.A.", "1"], null_tokens) == [
        None, "n.p.", None, None, None, "N.A.", "1",
    ]


def test_month_label_and_key(spark):
    assert one_column(spark, ["Jan 2024", "jan 2024", "Sept 2024", "", "Notes: x"], parse_month_label) == [
        date(2024, 1, 1), date(2024, 1, 1), None, None, None,
    ]
    assert one_column(spark, ["03-2024"], parse_month_key) == [date(2024, 3, 1)]
    assert one_column(spark, [date(2024, 3, 1)], format_month_key, "date") == ["03-2024"]


@pytest.mark.parametrize("bad", ["3-2024", "13-2024", None])
def test_parse_month_key_fails_on_malformed(spark, bad):
    with pytest.raises(Exception):
        one_column(spark, ["01-2024", bad], parse_month_key)


def test_to_decimal_rounds_half_up_from_the_text(spark):
    out = one_column(spark, [-33.7460755, 151.2, None, 12345.0], lambda c: to_decimal(c, 9, 6), "double")
    assert out == [Decimal("-33.746076"), Decimal("151.200000"), None, None]


def test_time_jitter_is_stable_and_within_the_day(spark):
    df = spark.createDataFrame([(date(2024, 2, 1), "k1"), (date(2024, 2, 1), "k1"), (date(2024, 2, 1), "k2")], "d date, k string")
    rows = df.select(time_jitter("d", F.col("k")).alias("t")).collect()
    assert rows[0].t == rows[1].t
    assert all(r.t.date() == date(2024, 2, 1) for r in rows)
