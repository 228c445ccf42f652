"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = (
    "ticks", "bars", "vol_index_bars", "instruments", "option_specs",
    "trade_requests", "direction_scores", "signal_runs", "events",
)


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if out[c].dtype == object and len(out[c]) and any(isinstance(v, datetime.date) for v in out[c].head(50)):
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a_missing, b_missing = _missing(a), _missing(b)
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same rows by key and same values, floats within tolerance."""
    actual = _normalise(actual)
    expected = _normalise(expected)
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if key:
        assert not actual.duplicated(key).any(), "duplicate keys in result"
    order = key or list(expected.columns)
    a = actual[expected.columns].sort_values(order, kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(order, kind="mergesort").reset_index(drop=True)
    bad = []
    for c in e.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            x = None if x is pd.NaT else x
            y = None if y is pd.NaT else y
            if not _close(x, y, rel, abs_tol):
                bad.append((c, i, x, y, {k: e.loc[i, k] for k in key}))
                if len(bad) > 10:
                    break
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
