"""Saved-model metadata: the latest save of each model and its effective parameters."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

PAIRS = ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())]))


def _json_text(value) -> str | None:
    """A decoded JSON value back as text: strings unquoted, numbers as written (kept as text by the parser)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def _object_pairs(text: str | None) -> list[dict] | None:
    if text is None:
        return []
    obj = json.loads(text, parse_float=lambda s: _Raw(s), parse_int=lambda s: _Raw(s))
    if not isinstance(obj, dict):
        return []
    return [{"key": k, "value": v.text if isinstance(v, _Raw) else _json_text(_unwrap(v))} for k, v in obj.items()]


class _Raw:
    """A JSON number kept as the exact text it was written with."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def _unwrap(v):
    if isinstance(v, _Raw):
        return float(v.text)
    if isinstance(v, list):
        return [_unwrap(x) for x in v]
    if isinstance(v, dict):
        return {k: _unwrap(x) for k, x in v.items()}
    return v


@F.pandas_udf(PAIRS)
def json_object_pairs(texts: pd.Series) -> pd.Series:
    """(key, value-as-written) pairs of a JSON object column; null counts as an empty object."""
    return texts.map(lambda t: _object_pairs(None if pd.isna(t) else t))


def latest_saves(meta: DataFrame, name: str = "model_name") -> DataFrame:
    """The save of each model with the greatest saved_at, ties to the smaller uid."""
    order = F.struct((-F.unix_micros("saved_at")).alias("t"), F.col("uid").alias("u"))
    latest = F.min_by(F.struct("saved_at", "uid", "params", "default_params"), order)
    return meta.groupBy(name).agg(latest.alias("s")).select(name, "s.*")


def effective_params(meta: DataFrame) -> DataFrame:
    """One row per latest save and parameter: the set value, else the default, with its source."""
    latest = latest_saves(meta)
    set_pairs = latest.select("model_name", "saved_at", F.explode(json_object_pairs("params")).alias("p")).select(
        "model_name", "saved_at", F.col("p.key").alias("param_name"), F.col("p.value").alias("value"),
        F.lit("set").alias("source"),
    )
    default_pairs = latest.select(
        "model_name", "saved_at", F.explode(json_object_pairs("default_params")).alias("p")
    ).select(
        "model_name", "saved_at", F.col("p.key").alias("param_name"), F.col("p.value").alias("value"),
        F.lit("default").alias("source"),
    )
    keys = ["model_name", "param_name"]
    defaults_only = default_pairs.join(set_pairs.select(*keys), keys, "left_anti")
    return set_pairs.unionByName(defaults_only)
