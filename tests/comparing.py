"""Compare a query's rows with those of reference SQL, run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import Row


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A comparable form of a result value from Spark or DuckDB."""
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return float(f"{float(value):.10g}")
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((norm(r) for r in df.collect()), key=sort_key)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        return sorted((norm(r) for r in con.execute(sql).fetchall()), key=sort_key)
    finally:
        con.close()


def assert_same_rows(df, folder: str, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
