"""Splits, samples and cross-validation folds.

Two families: keyed (a hash of the event id, reproducible across engines,
partitionings and reruns) and seeded (Spark's random generator, reproducible
only for the same input partitioning, as ``randomSplit`` and ``sample`` are).
Keyed variants use different salts for the split, the sample and the folds so
that the three are independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colliderml.functions import keyed_uniform

SPLIT_SALT = "42"
SAMPLE_SALT = "sample42"
FOLD_SALT = "fold42"


def keyed_split_column(key: str = "event_id", train_fraction: float = 0.8, salt: str = SPLIT_SALT) -> Column:
    """'train' when u(salt, key) < train_fraction, else 'test'."""
    return F.when(keyed_uniform(salt, key) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def keyed_split(df: DataFrame, key: str = "event_id", train_fraction: float = 0.8, salt: str = SPLIT_SALT) -> DataFrame:
    """Adds ``split`` ('train' or 'test'); a pure function of the key."""
    return df.withColumn("split", keyed_split_column(key, train_fraction, salt))


def keyed_sample(df: DataFrame, fraction: float, key: str = "event_id", salt: str = SAMPLE_SALT) -> DataFrame:
    """Bernoulli sample of rows with u(salt, key) < fraction; smaller fractions nest inside larger ones."""
    return df.where(keyed_uniform(salt, key) < F.lit(fraction))


def keyed_fold_column(k: int, key: str = "event_id", salt: str = FOLD_SALT) -> Column:
    """floor(k * u(salt, key)) as an int in [0, k)."""
    return F.floor(F.lit(float(k)) * keyed_uniform(salt, key)).cast("int")


def assign_folds(df: DataFrame, k: int, key: str = "event_id", salt: str = FOLD_SALT, out: str = "fold") -> DataFrame:
    return df.withColumn(out, keyed_fold_column(k, key, salt))


def seeded_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Adds ``split`` with Spark's seeded generator, as ``randomSplit`` draws it.

    One pass: each row draws ``rand(seed)`` once and falls into the weight
    interval it lands in, so the parts are disjoint and exhaustive.
    """
    total = float(sum(weights))
    bound = weights[0] / total
    return df.withColumn("split", F.when(F.rand(seed) < F.lit(bound), F.lit("train")).otherwise(F.lit("test")))


def seeded_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement with Spark's seeded generator."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def seeded_folds(df: DataFrame, k: int, seed: int = 42, out: str = "fold") -> DataFrame:
    """Puts each row in one of k folds with Spark's seeded generator: floor(k * rand(seed))."""
    return df.withColumn(out, F.floor(F.lit(float(k)) * F.rand(seed)).cast("int"))
