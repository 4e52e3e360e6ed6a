"""Comparison helpers: order-insensitive row equality with float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim == 1):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df_pd: pd.DataFrame, columns=None):
    columns = columns or list(df_pd.columns)
    out = []
    for rec in df_pd[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (x is pd.NA or x is pd.NaT) else x) for x in rec))
    return out


def sort_key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same_rows(spark_df, expected_pd, ordered=False):
    got_pd = spark_df.toPandas()
    cols = list(got_pd.columns)
    assert cols == list(expected_pd.columns), (cols, list(expected_pd.columns))
    got, exp = rows(got_pd, cols), rows(expected_pd, cols)
    if not ordered:
        got, exp = sorted(got, key=sort_key), sorted(exp, key=sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
