"""Comparing a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    return ("v", v)


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(_norm(x))) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" or nb[0] == "f":
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    return na == nb


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-9):
    """Same multiset of rows; doubles within ``rel`` relative tolerance."""
    a = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            assert _close(x, y, rel), f"column {c}: {x!r} != {y!r} in {ra} vs {rb}"


def compare_with_sql(df, con, sql, rel=1e-9):
    spark_rows = df.collect()
    duck_rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(spark_rows, duck_rows, cols, rel)
