"""Comparison of a Spark result with DuckDB SQL over the same folder."""

from __future__ import annotations

import decimal
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        vals = s.dropna()
        first = vals.iloc[0] if len(vals) else None
        if isinstance(first, decimal.Decimal):
            out[c] = s.map(lambda v: None if v is None else float(v)).astype("float64")
        elif type(first).__name__ == "date":
            out[c] = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        if pd.api.types.is_bool_dtype(out[c]) or str(out[c].dtype) == "boolean":
            out[c] = out[c].astype("object")
        if pd.api.types.is_numeric_dtype(out[c]) and not pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("float64")
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-7) -> None:
    want = want[list(got.columns)]
    assert len(got) == len(want), (len(got), len(want))
    a, b = _norm(got), _norm(want)
    keys = list(a.columns)

    def key(v):
        if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
            return (1, "")
        return (0, round(v, 6) if isinstance(v, float) else str(v))

    def order(df):
        k = df.copy()
        for c in keys:
            k[c] = k[c].map(key)
        return df.iloc[k.sort_values(keys).index].reset_index(drop=True)

    a, b = order(a), order(b)
    for c in keys:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            assert np.allclose(x.to_numpy(), y.to_numpy(), rtol=rtol, atol=1e-7, equal_nan=True), c
        else:
            same = [((p is None or p != p) and (q is None or q != q)) or p == q for p, q in zip(x, y)]
            assert all(same), (c, a[~np.array(same)].head(3), b[~np.array(same)].head(3))
