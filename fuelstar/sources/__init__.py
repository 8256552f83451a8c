"""Inputs: stored tables, links of portal pages and landed CSV or workbook files."""

from fuelstar.sources.tables import PRICE_COLUMNS, PRICE_DATA_COLUMNS, Tables, read_table

__all__ = [
    "PRICE_COLUMNS",
    "PRICE_DATA_COLUMNS",
    "Tables",
    "read_table",
]
