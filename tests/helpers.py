"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["pv_readings", "weather_obs", "pv_sites", "cloud_codes"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        r = round(v, 6) + 0.0
        if r.is_integer() and abs(r) < 2**53:
            return str(int(r))
        return repr(r)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return str(bool(v))
    if hasattr(v, "item"):
        v = v.item()
        return _cell(v)
    return str(v)


def canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_cell(v) for v in rec) for rec in df[columns].itertuples(index=False)]
    return sorted(rows)


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    cols = list(got.columns)
    assert set(cols) <= set(want.columns), (cols, list(want.columns))
    a, b = canonical(got, cols), canonical(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
