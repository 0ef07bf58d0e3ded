"""Compare a Spark job's result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("loan_applications", "score_log", "model_versions", "filter_selections")


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif out[c].map(lambda v: isinstance(v, (list, np.ndarray))).any():
            out[c] = out[c].map(tuple)
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, v)


def _same(a, b, rel: float) -> bool:
    a_null = a is None or a is pd.NaT or (isinstance(a, float) and math.isnan(a))
    b_null = b is None or b is pd.NaT or (isinstance(b, float) and math.isnan(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    df = _normalise(df).astype(object).where(pd.notna(df), None)
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def assert_matches(spark_df, folder: str, sql: str, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = run_sql(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        assert all(_same(a, b, rel) for a, b in zip(rg, rw)), f"row {i}: {rg} != {rw}"
