"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("requests", "traces", "trace_index", "feedback")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A hashable, comparable form of one cell."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return "|".join("<null>" if v is None else str(norm(v)) for v in value)
    if hasattr(value, "item"):
        return norm(value.item())
    return str(value)


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(norm(r[i]) for i in idx) for r in rows]


def diff(df, sql: str, data_dir: str, limit: int = 5):
    """Return None when equal, else a short description of the differences."""
    cols, got = spark_rows(df)
    want = duck_rows(duck(data_dir), sql, cols)
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return None
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    return f"rows spark={len(got)} sql={len(want)}; cols={cols}\n only spark: {extra}\n only sql: {missing}"
