"""Numeric parsing of text cells.

Spark's ``try_cast`` to double also accepts ``NaN``, ``Infinity`` and Java
suffixes such as ``1d``; raw price files use ``NaN`` as a missing marker, so a
value must first look like a plain decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Text to double; NULL unless the text is a finite plain decimal number.

    The caller trims first when padding should be tolerated.
    """
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)


def to_whole_number(c: Column | str) -> Column:
    """Text to int when it reads as a whole number ('2216.0' is 2216), else NULL."""
    value = to_number(c)
    return F.when(
        (value == F.floor(value)) & (F.abs(value) <= F.lit(_INT_MAX)), value.try_cast("int")
    )
