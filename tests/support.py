"""Helpers shared by the tests: table folders, DuckDB runs of equivalent SQL and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

SOURCE_TABLES = ["price_quotes", "quote_archives", "watch_keywords", "commodity_searches",
                 "budget_requests"]


def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def tables(scale: str) -> str:
    return str(data_dir() / scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run equivalent SQL with each source table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.6g}"), v)
    if isinstance(v, int):
        return ("num", float(v), float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp(), 6))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def _sort_key(row):
    return tuple(x[:2] if x[0] == "num" else x for x in row)


def _same(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[2], b[2], rel_tol=1e-6, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_same(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows) -> None:
    """Multiset equality of rows, columns matched by name, floats within 1e-6 relative."""
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), f"row {g} differs from {w}"


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    cols, rows = duckdb_rows(sql, tables_dir)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows)
