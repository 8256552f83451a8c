"""Row-level cleaning operators for raw price rows.

Each is a DataFrame-to-DataFrame function.  All but ``drop_duplicate_rows``
are narrow (no shuffle); de-duplication is a hash aggregate whose map side
already collapses repeated rows, so a row copied a billion times costs one
row of shuffle per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fuelstar.functions.dates import month_from_name, row_key, time_jitter
from fuelstar.functions.numbers import to_number
from fuelstar.functions.text import strip_whitespace, url_basename

# Values that mark a missing update date in the raw files (compared after
# trimming).  The listing compares them with case; the quality count folds case.
BAD_DATE_TOKENS = ("", "--", "-", "null", "n/a", "na", "0")
SENTINEL_DATE_TOKENS = ("--", "-", "null", "n/a", "na", "0")

# The accepted price range in cents per litre, both ends included.
PRICE_RANGE = (50.0, 300.0)

# Columns a cleaned row must have.
REQUIRED_COLUMNS = ("servicestationname", "priceupdateddate", "price")


def drop_empty_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every column (of ``subset``) is NULL; '' is not NULL."""
    return df.na.drop(how="all", subset=list(subset) if subset else None)


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Whole-row de-duplication with NULL equal to NULL; exact text comparison."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every text column."""
    return df.select(
        *[
            strip_whitespace(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def is_bad_date(c: Column, case_sensitive: bool = True, tokens=BAD_DATE_TOKENS) -> Column:
    """NULL, or after trimming one of ``tokens``."""
    trimmed = strip_whitespace(c)
    if not case_sensitive:
        trimmed = F.lower(trimmed)
    return c.isNull() | trimmed.isin(list(tokens))


def bad_value_rows(df: DataFrame, date_col: str = "priceupdateddate") -> DataFrame:
    """Raw rows whose update date is missing or a placeholder token (case-sensitive)."""
    return df.where(is_bad_date(F.col(date_col))).select("source_file", date_col)


def price_value(c: Column | str) -> Column:
    """A raw price text, trimmed, as a finite double or NULL."""
    return to_number(strip_whitespace(c))


def in_price_range(price: Column, price_range=PRICE_RANGE) -> Column:
    lo, hi = price_range
    return price.between(lo, hi)


def filter_range(df: DataFrame, col: str = "price", price_range=PRICE_RANGE) -> DataFrame:
    """Keep rows whose trimmed text reads as a number within ``price_range``; rows unchanged."""
    return df.where(in_price_range(price_value(col), price_range))


def needs_fill(date_text: Column) -> Column:
    """A date to fill from the file name: NULL or blank after trimming; sentinels are not filled."""
    trimmed = strip_whitespace(date_text)
    return date_text.isNull() | (trimmed == "")


def fill_time(source_file: Column, key: Column) -> Column:
    """A time in the month named by the file's base name, with a stable hashed time of day."""
    return time_jitter(month_from_name(url_basename(source_file)), key)


def fill_date_from_source(df: DataFrame, date_col: str = "priceupdateddate", file_col: str = "source_file") -> DataFrame:
    """Per row: whether the date is filled, the month it is filled with and the filled time."""
    filled = needs_fill(F.col(date_col))
    fill_date = month_from_name(url_basename(F.col(file_col)))
    key = row_key(*[strip_whitespace(c) for c in df.columns])
    return df.select(
        file_col,
        date_col,
        filled.alias("filled"),
        F.when(filled, fill_date).alias("fill_date"),
        F.when(filled, time_jitter(fill_date, key)).alias("filled_at"),
    )


def drop_missing_required(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with NULL in any present required column; '' and sentinels stay."""
    present = [c for c in required if c in df.columns]
    return df.na.drop(how="any", subset=present) if present else df
