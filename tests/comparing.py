"""Helpers for comparing results: reference tables in DuckDB, and rows as an order-free bag."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["retail_sales", "feed_files", "line_changes"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the test tables registered as views under their own names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def normalise(value):
    """A comparable form of one result value: floats to 9 places, decimals as text."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> list[str]:
    """Rows as a sorted list of their normalised text, so order does not matter but repeats do."""
    return sorted(repr(tuple(normalise(v) for v in row)) for row in rows)
