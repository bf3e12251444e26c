"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from tickstream.sources.tables import TABLES


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    return [{c: _norm(v) for c, v in zip(cols, row)} for row in rel.fetchall()]


def assert_same(spark_df, con, sql: str, key: list[str], columns: list[str] | None = None):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    cols = columns or list(spark_df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def k(r):
        return tuple((x is None, str(x)) for x in (r[c] for c in key))

    got.sort(key=k)
    want.sort(key=k)
    bad = []
    for g, w in zip(got, want):
        for c in cols:
            if not _close(g[c], w[c]):
                bad.append((c, g.get(c), w.get(c), {kk: g[kk] for kk in key}))
                break
        if len(bad) > 5:
            break
    assert not bad, f"mismatches: {bad}"
