"""Comparing a Spark result with reference rows as multisets."""

import datetime as dt
import math

import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(pdf):
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm_value(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    pdf = con.sql(sql).df()
    return [tuple(_norm_value(x) for x in r) for r in pdf.astype(object).where(pdf.notna(), None)
            .itertuples(index=False, name=None)]


def assert_same_rows(actual, expected, rel=1e-9):
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)


def assert_matches_sql(df, con, sql):
    expected = duck_rows(con, sql)
    actual = spark_rows(df)
    assert_same_rows(actual, expected)
