"""Column functions against plain Python on generated strings."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelstar.functions import strip_whitespace, to_number

ALPHABET = "0123456789+-.eEx ,\t 　naNif"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_number(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=200))
def test_to_number_and_strip_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(to_number(strip_whitespace(F.col("v"))).alias("n"), strip_whitespace("v").alias("s")).collect()
    assert [r.n for r in got] == [python_number(v) for v in values]
    assert [r.s for r in got] == [None if v is None else v.strip() for v in values]
