"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    return v


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(_plain)
            if out[c].map(lambda v: isinstance(v, pd.Timestamp)).any():
                out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
            elif out[c].map(lambda v: isinstance(v, float)).any() and out[c].map(
                    lambda v: v is None or isinstance(v, float)).all():
                out[c] = out[c].astype(float)
    return out


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9) -> list[str]:
    """Differences between two results matched on ``keys`` (empty list when equal)."""
    problems = []
    if sorted(got.columns) != sorted(want.columns):
        return [f"columns differ: {sorted(got.columns)} vs {sorted(want.columns)}"]
    g = _normal(got[want.columns])
    w = _normal(want)
    if len(g) != len(w):
        problems.append(f"row counts differ: {len(g)} vs {len(w)}")
    m = g.merge(w, on=keys, how="outer", suffixes=("_got", "_want"), indicator=True)
    missing = m[m["_merge"] != "both"]
    if len(missing):
        problems.append(f"{len(missing)} keys only on one side, e.g. {missing.head(3).to_dict('records')}")
    both = m[m["_merge"] == "both"]
    for c in want.columns:
        if c in keys:
            continue
        a, b = both[f"{c}_got"], both[f"{c}_want"]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = a.astype(float).to_numpy()
            bv = b.astype(float).to_numpy()
            same = np.isclose(av, bv, rtol=rtol, atol=atol) | (np.isnan(av) & np.isnan(bv))
        else:
            same = (a.astype(object).where(a.notna(), None) == b.astype(object).where(b.notna(), None)).to_numpy()
            same = same | (a.isna().to_numpy() & b.isna().to_numpy())
        if not same.all():
            bad = both.loc[~same, keys + [f"{c}_got", f"{c}_want"]].head(3).to_dict("records")
            problems.append(f"column {c}: {int((~same).sum())} differences, e.g. {bad}")
    return problems
