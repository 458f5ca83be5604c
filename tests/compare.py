"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(base: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_match(spark_df, base: str, sql: str, rel: float = 1e-6):
    """Return (ok, message). Rows are compared as multisets in column order."""
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(base)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    if list(spark_df.columns) != want_cols:
        return False, f"columns differ: {spark_df.columns} vs {want_cols}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            return False, f"first difference: {g} vs {w}"
    return True, "ok"
