"""Date and time expressions.

All parsing here is free of time zones: values are matched against explicit
layouts and assembled with ``try_make_timestamp_ntz`` / ``make_date``, so the
session time zone and daylight-saving gaps never shift a raw local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelstar.functions.text import normalize_token, strip_whitespace

# Layouts of raw update times, each read as a real calendar time; anything
# else (words, 31/02/2024) is NULL.  Australian files put the day first.
#   yyyy-MM-dd HH:mm:ss | yyyy-MM-dd'T'HH:mm:ss | yyyy-MM-dd          (ISO family)
#   d/M/yyyy H:mm | d/M/yyyy H:mm:ss | d/M/yyyy                      (day-first family)
ISO_LAYOUT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"
DAY_FIRST_LAYOUT = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?$"
DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})"

# Short English month names in calendar order (each long name starts with its short name).
MONTH_SHORT_NAMES = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, trim: bool = True) -> Column:
    """Raw update-time text to ``timestamp_ntz``; NULL when no layout fits.

    A value must match one of the layouts exactly; day-first dates are then
    rewritten year first, and Spark's zone-free cast to ``timestamp_ntz``
    checks the calendar (it rejects 31/02/2024 and 24:00).
    """
    c = strip_whitespace(c) if trim else _col(c)
    year_first = F.regexp_replace(c, DAY_FIRST_DATE, "$3-$2-$1")
    text = F.when(c.rlike(ISO_LAYOUT), c).when(c.rlike(DAY_FIRST_LAYOUT), year_first)
    return text.try_cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or ``timestamp_ntz``, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def month_number(abbreviation: Column) -> Column:
    """1 to 12 for a lower-case three-letter month abbreviation, else NULL."""
    found = F.array_position(F.array(*[F.lit(m) for m in MONTH_SHORT_NAMES]), abbreviation).cast("int")
    return F.when(found > 0, found)


def parse_month_label(c: Column | str) -> Column:
    """Sheet labels such as 'Jan 2024' (any case) to the first day of the month."""
    c = _col(c)
    pattern = r"^([A-Za-z]{3}) (\d{4})$"
    month = month_number(F.lower(F.regexp_extract(c, pattern, 1)))
    year = F.regexp_extract(c, pattern, 2).cast("int")
    return F.when(c.rlike(pattern), F.make_date(year, month, F.lit(1)))


def parse_month_key(c: Column | str) -> Column:
    """Month keys 'MM-yyyy' to dates; a malformed or NULL key fails the query."""
    c = _col(c)
    valid = c.rlike(r"^(0[1-9]|1[0-2])-\d{4}$")
    parsed = F.make_date(F.substring(c, 4, 4).cast("int"), F.substring(c, 1, 2).cast("int"), F.lit(1))
    return F.when(valid & c.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed month key: "), F.coalesce(c, F.lit("NULL"))))
    )


def format_month_key(c: Column | str) -> Column:
    """A date as 'MM-yyyy'."""
    return F.date_format(_col(c), "MM-yyyy")


def format_iso_date(c: Column | str) -> Column:
    """A date as 'yyyy-MM-dd'."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_from_name(c: Column | str) -> Column:
    """The month a price file covers, from its name.

    The name is lower-cased with '-' and '_' removed.  The month is the first in
    calendar order whose short name occurs anywhere (every long name contains its
    short name); the year is 2024 when '2024' occurs, else 2025 when '25' occurs.
    NULL when either is missing.
    """
    t = normalize_token(c)
    month = None
    for i, name in enumerate(MONTH_SHORT_NAMES, start=1):
        month = (F.when if month is None else month.when)(F.instr(t, name) > 0, i)
    year = F.when(F.instr(t, "2024") > 0, 2024).when(F.instr(t, "25") > 0, 2025)
    return F.make_date(year, month, F.lit(1))


def jitter_seconds(key: Column) -> Column:
    """A second of the day, 0 to 86399, derived from the MD5 of ``key``."""
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(SECONDS_PER_DAY))


def time_jitter(day: Column | str, key: Column) -> Column:
    """A ``timestamp_ntz`` on ``day`` whose time of day is a hash of ``key``.

    Rows with the same key always get the same time, so task retries and reruns
    agree; NULL when ``day`` is NULL.
    """
    return F.timestamp_add("SECOND", jitter_seconds(key), _col(day).cast("timestamp_ntz"))


def row_key(*cols: Column | str) -> Column:
    """One text key over several columns, NULL written as ''; input to ``time_jitter``."""
    return F.concat_ws("\u001f", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
