"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if not isinstance(x, (int, float)) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df_pd: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df_pd.itertuples(index=False, name=None)]


def assert_matches_sql(sdf, sql: str, base_dir: str, rel: float = 1e-7) -> None:
    """Same columns, same row count and equal rows (floats within ``rel``) in any order."""
    spark_rows = rows_of(sdf.toPandas())
    con = duck(base_dir)
    ddf = con.execute(sql).fetchdf()
    assert list(ddf.columns) == sdf.columns, (list(ddf.columns), sdf.columns)
    duck_rows = rows_of(ddf)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for x, y in zip(a, b):
        assert _close(x, y, rel), (x, y)
