"""Shared test helpers: DuckDB over the Parquet tables, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "deal_records", "deal_lines", "deal_topic", "access_log", "word_lines", "pm_hourly",
    "pm_sources", "students", "residents", "towns", "town_turnover",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(
        (x is None, str(type(x)), f"{x:.6e}" if isinstance(x, float) else str(x)) for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    numeric = (int, float)
    if isinstance(a, numeric) and isinstance(b, numeric) and not isinstance(a, bool) \
            and not isinstance(b, bool) and (isinstance(a, float) or isinstance(b, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """The DataFrame equals the SQL result: same column names, same rows (as a multiset unless
    ``ordered``), floats equal to 1e-9 relative."""
    rel = con.sql(sql)
    expected = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    actual = rows_of(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert _close(a, e), (a, e)
