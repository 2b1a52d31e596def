"""Compare a Spark result with SQL over the same tables in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["stat_lines", "box_lines", "award_rows", "hall_of_fame", "team_selections",
          "league_averages", "web_pages", "exclusions"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-6) -> list[str]:
    """Problems found comparing two frames row for row after sorting on ``key``."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns {list(actual.columns)} != {list(expected.columns)}"]
    if len(actual) != len(expected):
        return [f"rows {len(actual)} != {len(expected)}"]
    a = actual.sort_values(key).reset_index(drop=True)
    b = expected.sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            ok = np.isclose(pd.to_numeric(x).astype(float), pd.to_numeric(y).astype(float),
                            rtol=tol, atol=tol, equal_nan=True)
        else:
            xo = x.astype(object).where(x.notna(), None)
            yo = y.astype(object).where(y.notna(), None)
            ok = np.array([(p is None and q is None) or (p == q) for p, q in zip(xo, yo)])
        if not np.all(ok):
            i = int(np.where(~np.asarray(ok))[0][0])
            problems.append(f"{c}: {int((~np.asarray(ok)).sum())} differ, e.g. key {a.loc[i, key].tolist()} "
                            f"{x.iloc[i]!r} != {y.iloc[i]!r}")
    return problems


def assert_matches_sql(sdf, sql: str, root: str, key: list[str], tol: float = 1e-6):
    expected = duck(root).sql(sql).df()
    actual = sdf.toPandas()
    problems = frames_match(actual, expected, key, tol)
    assert not problems, problems
