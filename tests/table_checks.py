"""Test tables, and comparison of a DataFrame with SQL over the same tables."""

import math
import os

import duckdb

from demandscope.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


def duck_for(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df_rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df_rows), key=repr)


def assert_same(spark_df, duck_con, sql, cols=None, digits=6):
    """Spark result equals the SQL result as a multiset of rows (floats rounded to `digits`)."""
    cols = cols or spark_df.columns
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    cur = duck_con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, r)) for r in cur.fetchall()]
    g = sorted((tuple(_norm(r[c], 12) for c in cols) for r in got), key=lambda t: repr(_norm(t, 4)))
    w = sorted((tuple(_norm(r[c], 12) for c in cols) for r in want), key=lambda t: repr(_norm(t, 4)))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    diffs = [(a, b) for a, b in zip(g, w) if not _close(a, b, digits)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"


def _close(a, b, digits) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10 ** -digits, abs_tol=10 ** -digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b
