"""Distributed positions, quantiles and count expansion against brute force."""

import random

import numpy as np

from fuelstar.operators import positions
from fuelstar.operators.aggregates import describe_numeric
from fuelstar.operators.expand import expand_counts
from fuelstar.operators.positions import with_positions
from fuelstar.plans.warehouse import assign_surrogate_key
from fuelstar.sinks import reliable_copy


def test_positions_are_one_to_n_in_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, id int").repartition(5)
    out = with_positions(df, ["k", "s", "id"]).collect()
    assert sorted(r.position for r in out) == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))
    by_position = sorted(out, key=lambda r: r.position)
    assert [(r.k, r.s, r.id) for r in by_position] == expected


def test_describe_matches_numpy(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(50, 300), 1) for _ in range(301)] + [120.0] * 40
    df = spark.createDataFrame([(v,) for v in values], "price double").repartition(4)
    r = describe_numeric(df, "price").collect()[0]
    assert r["count"] == len(values)
    assert abs(r["mean"] - np.mean(values)) < 1e-9
    assert abs(r["std"] - np.std(values, ddof=1)) < 1e-9
    for name, q in (("p25", 25), ("p50", 50), ("p75", 75)):
        assert abs(r[name] - np.percentile(values, q)) < 1e-9
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "price double")
    s = describe_numeric(small, "price").collect()[0]
    assert (s.p25, s.p50, s.p75) == (1.75, 2.5, 4.75)


def test_expand_counts_splits_hot_rows(spark):
    df = spark.createDataFrame([("hot", 2503), ("cold", 3), ("none", 0)], "k string, n long")
    out = expand_counts(df, "n", chunk_rows=100).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in out} == {"hot": 2503, "cold": 3}


def test_sample_is_the_same_for_any_partitioning(spark):
    from fuelstar.operators.aggregates import sample_rows

    rows = [(i % 40, f"s{i % 17}") for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b string")
    first = sorted(tuple(r) for r in sample_rows(df, 5, 42).collect())
    second = sorted(tuple(r) for r in sample_rows(df.repartition(7), 5, 42).collect())
    assert first == second and len(first) == 5
    assert len(sample_rows(df.limit(3), 5, 42).collect()) == 3


def test_exact_quantiles_match_numpy(spark):
    from fuelstar.operators.aggregates import exact_quantiles

    rng = random.Random(11)
    values = [rng.randint(0, 30) * 1.5 for _ in range(257)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double").repartition(3)
    row = exact_quantiles(df, "x", (0.1, 0.9)).collect()[0]
    assert abs(row.p10 - np.percentile(values, 10)) < 1e-9
    assert abs(row.p90 - np.percentile(values, 90)) < 1e-9


def test_stored_facts_are_not_copied_before_they_are_numbered(spark, monkeypatch):
    written = []
    monkeypatch.setattr(positions, "reliable_copy", lambda df: written.append(df) or reliable_copy(df))
    facts = spark.createDataFrame([("B", 60.0), ("A", 70.0), ("A", 55.0)], "servicestationname string, price double")
    numbered = assign_surrogate_key(facts, stored=True).orderBy("station_tracking_id")
    assert [tuple(r) for r in numbered.collect()] == [(1, "A", 55.0), (2, "A", 70.0), (3, "B", 60.0)]
    assert len(written) == 1
