"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["visitor_events", "item_properties_part1", "item_properties_part2", "category_tree",
          "event_feed"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.date()
    return value


def _rows(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records),
                  key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False,
                rel: float = 1e-9) -> int:
    """Same column names and, as multisets (or in order), the same rows."""
    got = spark_df.collect()
    cols = spark_df.columns
    want_rel = con.sql(sql)
    assert list(want_rel.columns) == cols, (want_rel.columns, cols)
    want = want_rel.fetchall()
    got_t = [tuple(r) for r in got]
    if ordered:
        got_r = [tuple(_norm(v) for v in r) for r in got_t]
        want_r = [tuple(_norm(v) for v in r) for r in want]
    else:
        got_r, want_r = _rows(got_t), _rows(want)
    assert len(got_r) == len(want_r), (len(got_r), len(want_r))
    for g, w in zip(got_r, want_r):
        assert len(g) == len(w) and all(_close(x, y, rel) for x, y in zip(g, w)), (g, w)
    return len(got_r)
