"""Stored tables: build-once, full replacement, exact CSV round trip, rerun behaviour."""
from fuelstar.jobs import warehouse as star_jobs
from fuelstar.sinks import materialize_once, read_csv, replace_table, write_csv


def order(t):
    return tuple((x is None, str(x) if x is not None else "") for x in t)


def test_materialize_once_keeps_the_first_build(spark, tmp_path):
    path = str(tmp_path / "dim")
    first = materialize_once(spark, path, lambda: spark.createDataFrame([(1,)], "x int"))
    again = materialize_once(spark, path, lambda: spark.createDataFrame([(2,), (3,)], "x int"))
    assert [r.x for r in first.collect()] == [1]
    assert [r.x for r in again.collect()] == [1]


def test_replace_table_leaves_only_new_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    replace_table(spark.createDataFrame([(3,)], "x int"), path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [3]


def test_csv_round_trip_keeps_padding_nulls_and_empty_text(spark, tmp_path):
    rows = [(" a ", None, 'say "hi", ok'), ("", "\tb", "line\nbreak"), (None, "", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = [tuple(r) for r in read_csv(spark, path, "a string, b string, c string").collect()]
    assert sorted(back, key=order) == sorted(rows, key=order)


def test_load_rerun_gives_the_same_tables(spark, data_dir, warehouse):
    base = f"{data_dir}/sf0.001"
    cols = ["station_tracking_id", "address", "fuelcode", "price"]
    first = sorted((tuple(r) for r in star_jobs.load_star_schema(spark, base).select(*cols).collect()), key=order)
    second = sorted((tuple(r) for r in star_jobs.load_star_schema(spark, base).select(*cols).collect()), key=order)
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_monthly_append_rerun_skips_loaded_months(spark, data_dir, warehouse):
    base = f"{data_dir}/sf0.001"
    first = sorted((tuple(r) for r in star_jobs.append_month_to_star_schema(spark, base).collect()), key=order)
    ids = [r[0] for r in first]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    second = sorted((tuple(r) for r in star_jobs.append_month_to_star_schema(spark, base).collect()), key=order)
    assert second == first


def test_month_with_a_violation_changes_no_table(spark, data_dir, warehouse, tmp_path):
    from datetime import date
    from decimal import Decimal

    import pytest

    from fuelstar.plans import warehouse as wh
    from fuelstar.sinks import path_exists

    day = date(2024, 5, 1)
    # The dimension holds its row twice.
    facts = spark.createDataFrame(
        [("s", "1 Test Street", "x", 2000, "b", "E10", day, day, 180.0)],
        "servicestationname string, address string, suburb string, postcode int, brand string, fuelcode string, fuel_date date, priceupdateddate date, price float",
    )
    details = spark.createDataFrame([("E10", "ethanol", Decimal(1), day)] * 2, wh.FUEL_DETAILS_SCHEMA)
    places = wh.gazetteer_pairs(spark.createDataFrame([], "place string, latitude double, longitude double"))
    with pytest.raises(wh.StarSchemaError):
        wh.load_month(facts, details, places, str(tmp_path), "2024-05-01", 1)
    assert not any(path_exists(spark, t) for t in vars(wh.star_tables(str(tmp_path))).values())
