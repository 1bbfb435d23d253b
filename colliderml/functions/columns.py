"""Feature names, validity rules, keyed hashing and cleaning as Spark column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and is pushed through Catalyst like any hand-written predicate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL = "label"
# The 28 feature columns, in model order: f1-f21 low-level kinematics, f22-f28 reconstructed masses.
FEATURES = [f"f{i}" for i in range(1, 29)]
NUMERIC_COLUMNS = [LABEL, *FEATURES]
# Largest finite single-precision value; features beyond it cannot be narrowed to float.
FLOAT32_MAX = 3.4028234663852886e38
TWO_POW_32 = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(salt: str | int, key: str | Column) -> Column:
    """u(salt, key): the first 8 hex digits of md5("salt:key") read as an unsigned int, over 2^32.

    A pure function of the key, so splits, samples and folds built on it do not
    depend on partitioning or row order, and other engines can reproduce them.
    """
    text = F.concat(F.lit(f"{salt}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def utc_date(time: str | Column) -> Column:
    """A timestamp's date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(time)) / 86400).cast("int"))


def in_float32_range(c: str | Column) -> Column:
    """True for non-null, non-NaN values whose magnitude fits single precision (so also finite)."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= F.lit(FLOAT32_MAX))


def valid_label(c: str | Column = LABEL) -> Column:
    """The label is one of the two classes, 0.0 or 1.0."""
    return _col(c).isin(0.0, 1.0)


def count_features(test: Callable[[Column], Column], features: list[str] = FEATURES) -> Column:
    """How many features pass ``test``.

    One short test over an array: the same test written out for every feature makes generated code too long for
    the JVM to compile, and rows are then processed many times slower.
    """
    return F.size(F.filter(F.array(*features), test))


def count_missing(features: list[str] = FEATURES) -> Column:
    """How many features are null, NaN, infinite or beyond single precision."""
    return count_features(lambda x: ~in_float32_range(x), features)


def valid_event(features: list[str] = FEATURES, label: str = LABEL) -> Column:
    """A row is usable for training: a 0/1 label and every feature finite within float range.

    Stated as "no feature out of range" over a count: one comparison for the
    optimizer instead of dozens of conjuncts, whose constraint inference grows
    quickly in plans that join or reuse the rows.
    """
    return F.coalesce(valid_label(label) & (count_missing(features) == 0), F.lit(False))


def narrow_to_float(c: str | Column) -> Column:
    """Round to single precision; values beyond its range become infinity of their sign."""
    return _col(c).cast("float")


def replace_non_finite(c: str | Column, value: float = 0.0) -> Column:
    """NaN and both infinities become ``value``; null stays null."""
    x = _col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(value)).otherwise(x)


def clip(c: str | Column, lo: float = -10.0, hi: float = 10.0) -> Column:
    """Clamp to [lo, hi]; null stays null (a bare least/greatest would turn null into a bound)."""
    x = _col(c)
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lo).cast("float")), F.lit(hi).cast("float")))


def clean_feature(c: str | Column, lo: float = -10.0, hi: float = 10.0) -> Column:
    """Narrow to float, then map NaN and infinities to 0, then clip to [lo, hi]; null stays null.

    The order matters: 1e39 overflows to infinity when narrowed and so ends as
    0, not as the clip bound.
    """
    return clip(replace_non_finite(narrow_to_float(c)), lo, hi).cast("float")


def vector_to_list(c: str | Column) -> Column:
    """A dense or sparse ML vector as array<double>; null stays null."""
    from pyspark.ml.functions import vector_to_array

    x = _col(c)
    return F.when(x.isNotNull(), vector_to_array(x))


def clean_feature_array(features: list[str] = FEATURES) -> Column:
    """The cleaned features as one array<float>, in feature order."""
    return F.array(*[clean_feature(f) for f in features])
