"""Price periods, daily means, nearby prices and station rows on updates made up for the tests."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from fuelstar.operators.geo import near_pairs
from fuelstar.plans import dimensions

UPDATES = "address string, fuelcode string, priceupdateddate timestamp_ntz, price double"


@pytest.fixture(scope="module")
def updates():
    draw = random.Random(2)
    start = datetime(2024, 1, 30, 22)
    rows = [(draw.choice("ABC"), draw.choice(["E10", "U91", "u91"]), start + timedelta(hours=draw.randint(0, 900)), draw.choice([150.1, 150.2, 199.9])) for _ in range(150)]
    return rows + rows[:40]


def test_near_pairs_at_poles_and_date_line(spark):
    draw = random.Random(8)
    around = [(89.97, 10.0), (-33.86, 151.2), (0.01, 179.98), (0.0, -179.97), (-89.99, -100.0)]
    point = lambda: (lambda p: (max(-90.0, min(90.0, p[0] + draw.uniform(-0.15, 0.15))), p[1] + draw.uniform(-0.15, 0.15)))(draw.choice(around))
    few, many = [(i, *point()) for i in range(60)], [(i, *point()) for i in range(300)]

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x[1:]) for x in (a, b))
        return 6371 * 2 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    table = lambda rows, name: spark.createDataFrame(rows, f"{name} int, latitude double, longitude double")
    pairs = near_pairs(table(few, "a"), table(many, "b"), 10.0)
    assert sorted((r.a, r.b, round(r.distance_km, 6)) for r in pairs.collect()) == sorted((a[0], b[0], round(km(a, b), 6)) for a in few for b in many if km(a, b) <= 10)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_station_takes_the_most_frequent_value(spark):
    rows = [("1 A St", "Shell", None, "X", 2000), ("1 a st", "Shell", "", "X", 900), ("1 A ST", "BP", "b", "Y", None), ("", "BP", "b", "Y", 1), (None, "BP", "b", "Y", 1), ("2 B St", None, "", None, None)]
    found = dimensions.build_station_dimension(spark.createDataFrame(rows, "address string, servicestationname string, brand string, suburb string, postcode int"))
    assert sorted(map(tuple, found.collect())) == [("1 a st", "1 A ST", "Shell", "b", "X", 900, 3), ("2 b st", "2 B St", None, None, None, None, 1)]
