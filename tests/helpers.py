"""Comparison helpers: order-free row comparison with float rounding."""

from __future__ import annotations

import math

import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v if math.isinf(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "year") and hasattr(v, "hour"):
        return pd.Timestamp(v)
    return v


def rows(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, duck_rel):
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_rel.columns]
    got = rows(tuple(r) for r in spark_df.collect())
    exp = rows(duck_rel.fetchall())
    assert len(got) == len(exp)
    assert got == exp
