"""Text expressions: white space, link tokens, file names and sheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.isspace() defines it: ASCII tab to
# carriage return, the four information separators, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic
# space.  F.trim only removes the ASCII space, so the files' tabs and no-break
# spaces need this set.
WHITESPACE = "".join(
    chr(c)
    for c in (
        [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
        + list(range(0x2000, 0x200B))
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    )
)

# Whole-cell markers that the published sales sheet uses for "no figure".
SALES_NULL_TOKENS = ("n.a.", "n.a", "NA", "NaN", "-", "--", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def remove_chars(c: Column, chars: str) -> Column:
    """Remove every occurrence of each character of ``chars``.

    Spark's ``translate`` rebuilds its lookup for every row; one ``replace``
    per character is several times faster.
    """
    for ch in chars:
        c = F.replace(c, F.lit(ch), F.lit(""))
    return c


def normalize_token(c: Column | str) -> Column:
    """Lower-case and drop every '-' and '_', the form the month filters compare."""
    return remove_chars(F.lower(_col(c)), "-_")


def url_basename(c: Column | str) -> Column:
    """Text after the last '/', or the whole value when it has none."""
    return F.substring_index(_col(c), "/", -1)


def clean_numeric_text(c: Column | str) -> Column:
    """Trim a sheet cell and remove its thousands separators ('2,345.60' -> '2345.60')."""
    return remove_chars(strip_whitespace(c), ",")


def null_tokens(c: Column | str, tokens: tuple[str, ...] = SALES_NULL_TOKENS) -> Column:
    """NULL when the whole value is one of ``tokens`` (case-sensitive), else unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)
