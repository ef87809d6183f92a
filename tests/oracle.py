"""Comparing a Spark job's result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

TABLES = ["bean_scans", "model_scores", "run_results", "training_log", "tuning_trials"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


def _cell(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return bool(np.isclose(float(a), float(b), rtol=tol, atol=tol))
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-6) -> list[str]:
    """Differences between the two results, matched on ``keys`` (empty if equal)."""
    got = spark_df.toPandas()
    problems = []
    if set(got.columns) != set(expected.columns):
        return [f"columns {sorted(got.columns)} vs {sorted(expected.columns)}"]
    expected = expected[list(got.columns)]
    g = [tuple(_cell(v) for v in row) for row in got.itertuples(index=False)]
    e = [tuple(_cell(v) for v in row) for row in expected.itertuples(index=False)]
    idx = [list(got.columns).index(k) for k in keys]

    def key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    g.sort(key=key)
    e.sort(key=key)
    if len(g) != len(e):
        return [f"{len(g)} rows vs {len(e)} expected"]
    for rg, re_ in zip(g, e):
        for c, x, y in zip(got.columns, rg, re_):
            if not _same(x, y, tol):
                problems.append(f"{c} at {[rg[i] for i in idx]}: {x!r} vs {y!r}")
                if len(problems) > 5:
                    return problems
    return problems
