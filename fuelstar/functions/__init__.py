"""Column expressions used by the operators.

Every function takes and returns a ``pyspark.sql.Column`` and is built from
Spark's built-in functions only, so it runs inside whole-stage code generation.
"""

from fuelstar.functions.text import (
    WHITESPACE,
    clean_numeric_text,
    normalize_token,
    null_tokens,
    strip_whitespace,
    url_basename,
)
from fuelstar.functions.numbers import to_number, to_whole_number
from fuelstar.functions.dates import (
    format_iso_date,
    format_month_key,
    month_from_name,
    month_start,
    parse_month_key,
    parse_month_label,
    parse_timestamp,
    time_jitter,
)
from fuelstar.functions.casting import to_decimal

__all__ = [
    "WHITESPACE",
    "strip_whitespace",
    "url_basename",
    "to_number",
    "to_whole_number",
    "format_iso_date",
    "format_month_key",
    "month_from_name",
    "month_start",
    "parse_timestamp",
    "time_jitter",
    "to_decimal",
]
