"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

from datetime import date

import duckdb
import numpy as np
import pandas as pd

TABLES = ["quote_bars", "poll_lines", "vendor_responses", "watchlists", "listings"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True).dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object and s.map(lambda v: isinstance(v, date)).any():
            t = pd.to_datetime(s)
            out[c] = t.astype("datetime64[us]").astype("int64").where(t.notna(), None)
        elif s.dtype == object and s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            out[c] = s.map(lambda v: None if v is None else "|".join(map(str, list(v))))
    return out


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats equal up to ``rtol``."""
    a, b = _normalize(spark_df), _normalize(duck_df)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    floats = [c for c in a.columns if a[c].dtype.kind == "f" or b[c].dtype.kind == "f"]
    keys = [c for c in a.columns if c not in floats]
    sort_cols = keys + floats

    def ordered(d):
        d = d.copy()
        for c in keys:
            d[c] = d[c].map(lambda v: "\x00" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        for c in floats:
            d[c] = d[c].astype(float)
        return d.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)

    a, b = ordered(a), ordered(b)
    for c in keys:
        bad = a[c] != b[c]
        assert not bad.any(), f"column {c} differs: {a[bad].head(3)} vs {b[bad].head(3)}"
    for c in floats:
        ok = np.isclose(a[c], b[c], rtol=rtol, atol=1e-9, equal_nan=True)
        assert ok.all(), f"column {c} differs: {a[~ok][c].head(3).tolist()} vs {b[~ok][c].head(3).tolist()}"


RANK_METRICS = ["value", "avg_closing_price", "profit", "rsi", "total_volume"]


def split_rank(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rtol: float = 1e-9):
    """For ranked results: compares everything but the rank exactly (up to ``rtol`` for
    floats), then allows two rows of a window to swap ranks only when their ranked
    metrics are equal up to ``rtol``, where floating-point summation order decides."""
    metric = next((c for c in RANK_METRICS if c in spark_df.columns), None)
    if metric is None or "rank" not in spark_df.columns:
        return spark_df, duck_df
    assert_same(spark_df.drop(columns=["rank"]), duck_df.drop(columns=["rank"]), rtol)
    keys = [c for c in ("analysis", "window_start", "symbol") if c in spark_df.columns]
    group = [c for c in ("analysis", "window_start") if c in spark_df.columns]
    a = _normalize(spark_df).set_index(keys)
    b = _normalize(duck_df).set_index(keys)
    b = b.loc[a.index]
    differ = a["rank"].to_numpy() != b["rank"].to_numpy()
    for idx in np.flatnonzero(differ):
        row = a.iloc[idx]
        window = a.reset_index()
        for g in group:
            window = window[window[g] == a.index[idx][keys.index(g)]]
        near = np.isclose(window[metric].astype(float), float(row[metric]), rtol=rtol, atol=1e-12)
        assert near.sum() > 1, f"rank differs without a tie at {a.index[idx]}"
    return None, None
