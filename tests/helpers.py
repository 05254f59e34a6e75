"""Comparison helpers: DuckDB views over a table folder and tolerant row matching."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["prices", "companies", "price_lines", "listing_lines", "price_updates"]


def duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def plain(v):
    """Rows, dicts, lists and timestamps as comparable plain Python values."""
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(actual, expected, ordered: bool = False) -> bool:
    a = [plain(tuple(r)) for r in actual]
    b = [plain(tuple(r)) for r in expected]
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def diff(actual, expected, n: int = 3) -> str:
    a = {repr(plain(tuple(r))) for r in actual}
    b = {repr(plain(tuple(r))) for r in expected}
    return f"only in spark: {sorted(a - b)[:n]}\nonly in duckdb: {sorted(b - a)[:n]}"
