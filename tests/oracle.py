"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("service_requests", "extract_files", "extract_lines", "api_pages")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("num", f)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(repr(x) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "num":
        x, y = a[1], b[1]
        return x == y or (math.isinf(x) and math.isinf(y) and x == y) or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(df, tables_dir: str, sql: str):
    """Return a list of differences (empty when equal as multisets)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        return problems
    a, b = normalized(spark_rows(df)), normalized(expected)
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} sql={len(b)}")
    sa, sb = list(a), list(b)
    i = j = 0
    while i < len(sa) and j < len(sb) and len(problems) < 12:
        if _close(sa[i], sb[j]):
            i += 1
            j += 1
        elif _key(sa[i]) < _key(sb[j]):
            problems.append(f"only in spark: {sa[i]}")
            i += 1
        else:
            problems.append(f"only in sql: {sb[j]}")
            j += 1
    for r in sa[i:i + 5]:
        problems.append(f"only in spark: {r}")
    for r in sb[j:j + 5]:
        problems.append(f"only in sql: {r}")
    return problems
