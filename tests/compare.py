"""Comparing a Spark DataFrame with rows from DuckDB, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("reps", "movements", "callins", "toggles", "pool_polls", "assignment_log", "rep_versions", "version_reads")


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landed table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def canon(value):
    """A hashable, comparable form of a cell from either engine."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, canon(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, canon(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    columns = columns or names
    idx = [names.index(c) for c in columns]
    return sorted((tuple(canon(row[i]) for i in idx) for row in rel.fetchall()), key=repr)


def diff(a, b, limit=5):
    """A short description of how two sorted row lists differ, or '' if equal."""
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"
