"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ("price_updates", "gazetteer", "sales_sheet", "price_files", "portal_pages", "landed_files")


def duckdb_with_tables(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_result, sql_result, digits: int = 6, limit: int = 5) -> str:
    """'' when equal as multisets, else a short description of the difference."""
    a, b = normalized(spark_result, digits), normalized(sql_result, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
