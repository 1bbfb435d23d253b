"""Feature moments and z-score standardisation.

Two scalers:
  * sample: divide by the n-1 standard deviation, a constant feature maps to 0
    (MLlib's StandardScaler, used for model features and saved with models);
  * population: divide by the n standard deviation, a constant feature uses a
    divisor of 1 (the single-machine baseline's convention).
Moments are one aggregation pass; only 2 numbers per feature reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colliderml.functions import FEATURES


def feature_moments(df: DataFrame, features: list[str] = FEATURES, by: list[str] | None = None) -> DataFrame:
    """Rows, mean and sample standard deviation per feature (and per ``by`` group), one row each."""
    from colliderml.operators.profile import for_each_column, long_values

    by = by or []
    long = long_values(df, features, name="feature", keep=tuple(by))
    moments = long.groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev")
    )
    return moments if by else for_each_column(moments, features, "feature", ["rows"])


def population_moments(df: DataFrame, features: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per feature, collected (two numbers per feature)."""
    from colliderml.operators.profile import long_values

    rows = (
        long_values(df, features, name="feature")
        .groupBy("feature")
        .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
        .collect()
    )
    found = {r["feature"]: (r["mean"], r["sd"]) for r in rows}
    return {f: found.get(f, (None, None)) for f in features}


def standardize_population_columns(moments: dict[str, tuple[float, float]],
                                   features: list[str] = FEATURES) -> list[Column]:
    """(x - mean) / sd per feature, with sd replaced by 1 when it is 0 (or undefined)."""
    cols = []
    for f in features:
        mean, sd = moments[f]
        mean = 0.0 if mean is None else float(mean)
        divisor = 1.0 if (sd is None or sd == 0.0) else float(sd)
        cols.append(((F.col(f) - F.lit(mean)) / F.lit(divisor)).alias(f))
    return cols


def array_to_columns(df: DataFrame, array_col: str, names: list[str] = FEATURES,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*keep, *[F.col(array_col)[i].alias(n) for i, n in enumerate(names)])


def assembler(features: list[str] = FEATURES, out: str = "raw_features") -> VectorAssembler:
    """Packs feature columns into a vector in list order; null or NaN raise, as they should."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def fit_sample_scaler(df: DataFrame, vector_col: str = "raw_features", out: str = "features") -> StandardScalerModel:
    """MLlib z-score scaler with sample deviation, fitted with a distributed summary of ``df``."""
    return StandardScaler(inputCol=vector_col, outputCol=out, withMean=True, withStd=True).fit(df)


def scaled_array(vector_col: str = "features") -> Column:
    return vector_to_array(F.col(vector_col))
