"""Compare a Spark DataFrame with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ticks", "klines", "payloads", "funding", "open_interest", "messages", "pair_chain", "bot_orders",
          "order_fills", "quotes", "fx_rates", "events")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            vals = [v for v in s if v is not None and not (isinstance(v, float) and math.isnan(v))]
            if vals and hasattr(vals[0], "isoformat") and not isinstance(vals[0], str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]") if not hasattr(vals[0], "hour") or \
                    type(vals[0]).__name__ == "datetime" else s.astype(str)
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keys[c] = s.map(lambda v: "" if pd.isna(v) else f"{v:.6g}")
        else:
            keys[c] = s.map(lambda v: "" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return keys


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rtol: float = 1e-7, atol: float = 1e-9,
            exact_cols: bool = True) -> None:
    got = _normalise(spark_df.toPandas())
    want = _normalise(con.execute(sql).df())
    assert list(want.columns) == list(got.columns) or not exact_cols, (list(got.columns), list(want.columns))
    want = want[list(got.columns)]
    assert len(got) == len(want), f"rows: spark {len(got)} duckdb {len(want)}"
    if len(got) == 0:
        return
    order = [c for c in got.columns if not pd.api.types.is_float_dtype(got[c])] or list(got.columns)
    gk, wk = _sort_key(got), _sort_key(want)
    got = got.loc[gk.sort_values(order + [c for c in got.columns if c not in order]).index].reset_index(drop=True)
    want = want.loc[wk.sort_values(order + [c for c in want.columns if c not in order]).index].reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            b = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            same = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.where(~same)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} differ, first rows {bad[:5]}: {a[bad[:5]]} vs {b[bad[:5]]}"
        else:
            sa = a.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
                       else str(v))
            sb = b.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
                       else str(v))
            diff = np.where(sa.to_numpy() != sb.to_numpy())[0]
            assert len(diff) == 0, f"column {c}: {len(diff)} differ, e.g. {list(sa.iloc[diff[:3]])} vs {list(sb.iloc[diff[:3]])}"
