"""MLlib estimators with the workflow's settings, scoring, and model persistence.

Models are fitted on standardised features and saved together with the
feature assembly and scaling as one PipelineModel, so a saved model scores
raw rows directly.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from colliderml.functions import FEATURES

FEATURES_COL = "features"


def logistic(max_iter: int = 20, reg: float = 0.0, l1_ratio: float = 0.0, tol: float = 1e-6,
             standardization: bool = True) -> LogisticRegression:
    """Binomial logistic regression; unregularised with 20 iterations by default."""
    return LogisticRegression(
        featuresCol=FEATURES_COL, labelCol="label", family="binomial", maxIter=max_iter, regParam=reg,
        elasticNetParam=l1_ratio, tol=tol, fitIntercept=True, standardization=standardization, threshold=0.5,
    )


def boosted_trees(max_iter: int = 30, max_depth: int = 5, step: float = 0.1, seed: int = 42) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss, 32 bins, all features and no row subsampling."""
    return GBTClassifier(
        featuresCol=FEATURES_COL, labelCol="label", lossType="logistic", maxIter=max_iter, maxDepth=max_depth,
        stepSize=step, maxBins=32, subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed,
    )


def random_forest(num_trees: int = 20, max_depth: int = 5, seed: int = 42) -> RandomForestClassifier:
    """Random forest with Gini impurity, bootstrap, 32 bins and automatic feature subsets."""
    return RandomForestClassifier(
        featuresCol=FEATURES_COL, labelCol="label", numTrees=num_trees, maxDepth=max_depth, impurity="gini",
        bootstrap=True, maxBins=32, featureSubsetStrategy="auto", seed=seed,
    )


ESTIMATORS = {"logistic": logistic, "gbt": boosted_trees, "random_forest": random_forest}


def as_vectors(df: DataFrame, array_col: str = "scaled_features", out: str = FEATURES_COL) -> DataFrame:
    """Adds the model input vector built from an array<double> column."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def fit(estimator: Estimator, train: DataFrame, params: dict | None = None):
    """Fit on ``train``, keeping its label and features on disk until the fit is done.

    Trees read them a few times, then iterate over their own binned copy, which so has the memory to itself. Logistic
    regression caches its own blocks of rows, so its input is not cached again.
    """
    if isinstance(estimator, LogisticRegression):
        return estimator.fit(train, params) if params else estimator.fit(train)
    cached = train.select(estimator.getLabelCol(), estimator.getFeaturesCol()).persist(StorageLevel.DISK_ONLY)
    try:
        return estimator.fit(cached, params) if params else estimator.fit(cached)
    finally:
        cached.unpersist()


def scored(model: Transformer, df: DataFrame, keep: tuple[str, ...] = ("event_id", "label")) -> DataFrame:
    """``keep`` columns plus score (raw class-1 score), prob_class1 and prediction (1 when prob > 0.5)."""
    out = model.transform(df)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.select(
        *keep,
        vector_to_array(F.col("rawPrediction"))[1].alias("score"),
        p1.alias("prob_class1"),
        F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def decision_margin(raw_col: str = "rawPrediction") -> F.Column:
    """The class-1 raw score; for logistic regression the signed margin w.x + b (class 1 when positive)."""
    return vector_to_array(F.col(raw_col))[1]


def coefficient_table(spark: SparkSession, model, features: list[str] = FEATURES) -> DataFrame:
    """One row per term, 'intercept' first, with the fitted coefficient."""
    rows = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())
    ]
    schema = StructType([StructField("term", StringType(), False), StructField("coefficient", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def with_scaling(feature_model: PipelineModel, classifier: Transformer) -> PipelineModel:
    """One model that assembles and scales raw features, then classifies."""
    return PipelineModel(stages=[*feature_model.stages, classifier])


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Persist a model; with ``overwrite`` an earlier save at the same path is replaced.

    Only replace saves your own job made: by default an existing path is an error.
    """
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
