"""Jobs without result SQL, checked against independent Python versions on the given tables."""

import csv
import io
from html.parser import HTMLParser

import pytest

from fuelstar.jobs import prices
from fuelstar.sources.tables import PRICE_DATA_COLUMNS


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value if value is not None else "")
                    break


def python_links(html: str):
    parser = _Anchors()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def test_export_reads_back_the_cleaned_values(spark, data_dir, warehouse):
    base = f"{data_dir}/odd"
    clean = prices.clean_prices(spark, base).collect()

    def text(v):
        if v is None:
            return None
        if hasattr(v, "strftime"):
            return v.strftime("%Y-%m-%d %H:%M:%S")
        return str(v)

    def order(t):
        return tuple((x is None, x or "") for x in t)

    expected = sorted((tuple(text(getattr(r, c)) for c in PRICE_DATA_COLUMNS) for r in clean), key=order)
    got = sorted((tuple(r) for r in prices.export_clean_prices(spark, base).collect()), key=order)
    assert got == expected


def test_approximate_quantiles_within_one_percent_of_rank(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    clean = prices.clean_prices(spark, base).select("fuelcode", "price").collect()
    groups = {}
    for r in clean:
        groups.setdefault(r.fuelcode, []).append(r.price)
    for r in prices.approx_price_quantiles(spark, base).collect():
        values = sorted(groups[r.fuelcode])
        n = len(values)
        assert r.n_rows == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks, (r.fuelcode, q, v)
            best = min(abs(k - q * n) for k in range(ranks[0] - 1, ranks[-1] + 1))
            # Ranks are whole numbers, so when q * n is not, even the exact
            # quantile is half a rank away; small groups need that half rank.
            assert best <= 0.01 * n + 0.5, (r.fuelcode, q, v, best, n)


def test_approximate_distinct_stations_within_five_percent(spark, data_dir):
    from datetime import date

    base = f"{data_dir}/sf0.01"
    exact = {}
    rows = {}
    for r in prices.clean_prices(spark, base).select("address", "priceupdateddate").collect():
        month = date(r.priceupdateddate.year, r.priceupdateddate.month, 1)
        rows[month] = rows.get(month, 0) + 1
        if r.address:
            exact.setdefault(month, set()).add(r.address)
    for r in prices.approx_distinct_stations_by_month(spark, base).collect():
        assert r.n_rows == rows[r.fuel_date]
        n = len(exact.get(r.fuel_date, ()))
        assert abs(r.approx_stations - n) <= 0.05 * n


def test_cleaning_stores_its_reports(spark, data_dir, warehouse):
    from fuelstar.sinks import job_location

    base = f"{data_dir}/odd"
    clean = prices.clean_prices(spark, base)
    kept, coded = clean.count(), clean.where("fuelcode is not null").count()
    reports = f"{job_location(spark, base, 'clean_prices')}/reports"
    stages = {r.stage: r.rows_after for r in spark.read.parquet(f"{reports}/stage_row_counts").collect()}
    assert stages["drop_missing_required"] == kept
    assert spark.read.parquet(f"{reports}/fuel_code_counts").agg({"n_rows": "sum"}).first()[0] == coded
    dates = spark.read.parquet(f"{reports}/bad_value_counts").collect()
    assert dates == prices.bad_value_counts(spark, base).collect()


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december", "jan", "feb", "mar", "apr", "jun", "jul", "aug", "sep",
          "oct", "nov", "dec"]
QUARTER = ["january", "february", "march", "jan", "feb", "mar"]


def kept_by_rules(href: str) -> bool:
    lower = href.lower()
    if not lower.endswith((".xlsx", ".xls", ".csv")):
        return False
    t = lower.replace("-", "").replace("_", "")
    return any(m + "2024" in t for m in MONTHS) or any(m + y in t for m in QUARTER for y in ("2025", "25"))


TOKENS = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>"}
