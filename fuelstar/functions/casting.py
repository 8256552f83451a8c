"""Casts to the stored column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Number to ``decimal(precision, scale)``, rounding halves away from zero.

    A double goes through its shortest decimal text, so -33.7460755 becomes
    -33.746076 although its binary value lies just below the half.  A value too
    large for the type becomes NULL instead of failing the job.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string").try_cast(f"decimal({precision},{scale})")
