"""Larger price tables are dealt to more tasks, not to larger ones.  The price rows, sales and places are made up for the test."""

import pytest

from fuelstar.jobs import prices
from fuelstar.jobs import warehouse as star
from fuelstar.operators import positions
from fuelstar.plans import clean as cleaning
from fuelstar.sources.tables import PRICE_COLUMNS, Tables

ROWS = 400
JOBS = [
    star.price_vs_sales_by_month,
    prices.stage_row_counts,
    star.assign_surrogate_key,
    star.price_report,
    prices.sample_rows,
    star.scan_table,
    star.star_view,
    star.add_placeholder_members,
    prices.clean_prices,
    star.upsert_fuel_details,
    prices.value_counts,
    prices.quarantine_rejected_rows,
    prices.export_clean_prices,
    prices.file_quality_report,
]


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("prices"))
    rows = [("https://x.example/prices-jan2024.csv", f"Station {i}", "1 A St", "Old Town", "2000", "Brand", "U91", "2024-01-05", "150.5") for i in range(ROWS)]
    tables = {
        "price_updates": (rows, ", ".join(f"{c} string" for c in PRICE_COLUMNS)),
        "gazetteer": ([("1 A St", -33.0, 151.0)], "place string, latitude double, longitude double"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    Tables(spark, f"{data_dir}/sf0.001").sales_sheet.write.parquet(f"{base}/sales_sheet.parquet")
    return base


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_partitions_grow_in_number(spark, folder, warehouse, monkeypatch, job):
    dealt = []

    def spy(rows, deal=cleaning.bring_copies_together):
        dealt.append(deal(rows))
        return dealt[-1]

    monkeypatch.setattr(positions, "PARTITION_ROWS", 20)
    monkeypatch.setattr(cleaning, "bring_copies_together", spy)
    job(spark, folder)
    assert dealt and all(rows.rdd.getNumPartitions() == ROWS // 20 for rows in dealt)
