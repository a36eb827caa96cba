"""Helpers to compare result tables as unordered row sets."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("reef_messages", "reef_zones", "grid_responses", "budget_scenarios",
          "lp_problems", "lp_vars", "lp_rows", "lp_coefs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: bytes(v).hex() if isinstance(v, (bytes, bytearray, memoryview)) else v)
    return df


def _row_keys(df: pd.DataFrame) -> list[str]:
    return ["|".join(f"{v:.6f}" if isinstance(v, float) else str(v) for v in r) for r in df.itertuples(index=False)]


def mismatches(expected: pd.DataFrame, got: pd.DataFrame, rel: float = 1e-9) -> list:
    """Column-wise differences between two tables taken as unordered row sets."""
    cols = list(got.columns)
    if list(expected.columns) != cols:
        return [("columns", list(expected.columns), cols)]
    if len(expected) != len(got):
        return [("rows", len(expected), len(got))]
    e, g = _normalize(expected), _normalize(got)
    e = e.assign(_k=_row_keys(e[cols])).sort_values("_k").reset_index(drop=True)
    g = g.assign(_k=_row_keys(g[cols])).sort_values("_k").reset_index(drop=True)
    out = []
    for c in cols:
        a, b = e[c], g[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype(float)
            b = pd.to_numeric(b, errors="coerce").astype(float)
            ok = (a.isna() & b.isna()) | (np.abs(a - b) <= rel * (1 + np.abs(a)))
        else:
            ok = a.astype(str) == b.astype(str)
        if not ok.all():
            out.append((c, int((~ok).sum()), list(zip(a[~ok][:3], b[~ok][:3]))))
    return out
