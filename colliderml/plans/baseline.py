"""The sampled L2 logistic baseline, run on Spark instead of a single machine.

On 2% keyed samples of the prepared train and test splits: clean each scaled
feature (single precision, non-finite to 0, clip to [-10, 10]), standardise
with the train sample's population moments, fit L2-regularised logistic
regression (mean log loss + alpha/2 |w|^2, intercept unpenalised) to
convergence, and report exact AUC of the margin, accuracy and positive-class
F1 (class 1 when the margin is positive) with the fit time.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from colliderml.functions import FEATURES, LABEL, clean_feature
from colliderml.operators import metrics, modeling, ranking, sampling, scaling
from colliderml.plans.features import prepared_features
from colliderml.plans.training import timed_fit


def cleaned_sample(df: DataFrame, fraction: float) -> DataFrame:
    """Keyed sample with each scaled feature cleaned, as label plus f1..f28 doubles."""
    s = sampling.keyed_sample(df.select("event_id", LABEL, "scaled_features"), fraction)
    return s.select(
        "event_id", LABEL,
        *[clean_feature(F.col("scaled_features")[i]).cast("double").alias(f) for i, f in enumerate(FEATURES)],
    )


def sampled_baseline(spark: SparkSession, data_dir: str, fraction: float = 0.02, alpha: float = 1e-4) -> DataFrame:
    """One row: train_rows, test_rows, auc, accuracy, f1_positive and fit_seconds."""
    prepared = prepared_features(spark, data_dir)
    train = cleaned_sample(prepared.split(spark, "train"), fraction).persist()
    test = cleaned_sample(prepared.split(spark, "test"), fraction).persist()
    try:
        moments = scaling.population_moments(train)
        cols = scaling.standardize_population_columns(moments)
        train_x = modeling.as_vectors(train.select(LABEL, F.array(*cols).alias("x")), "x")
        test_x = modeling.as_vectors(test.select("event_id", LABEL, F.array(*cols).alias("x")), "x")
        est = modeling.logistic(max_iter=1000, reg=alpha, tol=1e-12, standardization=False)
        model, seconds = timed_fit(est, train_x)
        margin = vector_to_array(F.col("rawPrediction"))[1]
        scored = model.transform(test_x).select(
            F.lit(0).alias("_g"), LABEL, ranking.finite_or_zero(margin).alias("score"),
            F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        )
        auc_row = ranking.exact_auc(scored, ["_g"]).first()
        metric_row = metrics.classification_metrics(scored, ["_g"]).first()
        train_rows, test_rows = train.count(), test.count()
    finally:
        train.unpersist()
        test.unpersist()
    schema = StructType([
        StructField("train_rows", LongType()), StructField("test_rows", LongType()),
        StructField("auc", DoubleType()), StructField("accuracy", DoubleType()),
        StructField("f1_positive", DoubleType()), StructField("fit_seconds", DoubleType()),
    ])
    auc = auc_row["auc"] if auc_row else None
    accuracy = metric_row["accuracy"] if metric_row else None
    f1_positive = metric_row["positive_f1"] if metric_row else None
    return spark.createDataFrame([(train_rows, test_rows, auc, accuracy, f1_positive, float(seconds))], schema)
