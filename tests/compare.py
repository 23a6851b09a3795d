"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_tables(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dict):  # a struct
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(a, b, tol: float = 1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, con, sql: str, tol: float = 1e-6):
    """Return (ok, message). Rows compare as multisets; numbers with relative ``tol``."""
    cols = spark_df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    want_raw = res.fetchall()
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark={cols} duckdb={dcols}"
    want = sorted((tuple(_norm(v) for v in r) for r in want_raw), key=_key)
    if len(got) != len(want):
        return False, f"row counts differ: spark={len(got)} duckdb={len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w, tol)]
    if bad:
        return False, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
    return True, f"{len(got)} rows match"
