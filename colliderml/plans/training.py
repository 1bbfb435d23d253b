"""Training, scoring and model comparison on prepared features.

Models are fitted on the scaled train table and saved together with the
feature scaling, so they score raw rows. The test table is scored once per
model and the scores are written; the confusion matrix and every metric are
derived from that written table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, LABEL
from colliderml.operators import metrics, modeling, ranking, scaling
from colliderml.plans import stages
from colliderml.plans.features import PreparedFeatures, prepared_features
from colliderml.sources import work_dir

MODEL_NAMES = ("logistic", "boosted_trees")


@dataclass
class TrainedModels:
    """Outputs of a train-and-compare run."""

    root: str

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/leaderboard").orderBy(F.col("roc_auc").desc_nulls_last(), "model")

    def confusion(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/confusion")

    def test_scores(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/test_scores")


def default_estimators() -> dict:
    return {"logistic": modeling.logistic(), "boosted_trees": modeling.boosted_trees()}


def evaluate_scores(scored: DataFrame, group: str = "model") -> DataFrame:
    """roc_auc (exact, over the raw score), accuracy and weighted f1, precision and recall per model."""
    auc = ranking.exact_auc(scored, [group], score="score").select(group, F.col("auc").alias("roc_auc"))
    m = metrics.classification_metrics(scored, [group]).select(
        group, "accuracy", F.col("weighted_f1").alias("f1"),
        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
    )
    return auc.join(m, on=group, how="inner").select(group, "roc_auc", "accuracy", "f1", "precision", "recall")


def train_and_compare(spark: SparkSession, prepared: PreparedFeatures, out_dir: str,
                      estimators: dict | None = None) -> TrainedModels:
    """Fit each estimator on train, save it with its scaling, score test once, write metrics.

    The estimators are fitted at the same time: a fit is a long row of short passes, which leaves cores idle between them.
    """
    estimators = estimators or default_estimators()
    feature_model = prepared.feature_model()
    train = modeling.as_vectors(prepared.split(spark, "train").select("event_id", LABEL, "scaled_features"))
    test = modeling.as_vectors(prepared.split(spark, "test").select("event_id", LABEL, "scaled_features"))

    def fit_and_score(name: str) -> None:
        model = modeling.fit(estimators[name], train)
        modeling.save_model(modeling.with_scaling(feature_model, model), f"{out_dir}/models/{name}")
        scored = modeling.scored(model, test).withColumn("model", F.lit(name))
        scored.write.parquet(f"{out_dir}/test_scores/model={name}")

    with ThreadPool(len(estimators)) as pool:
        pool.map(inheritable_thread_target(spark)(fit_and_score), estimators)
    scores = spark.read.parquet(f"{out_dir}/test_scores")
    metrics.confusion_matrix(scores, ["model"]).write.parquet(f"{out_dir}/confusion")
    evaluate_scores(scores).write.parquet(f"{out_dir}/leaderboard")
    return TrainedModels(out_dir)


def trained_models(spark: SparkSession, data_dir: str) -> TrainedModels:
    """Train and compare as a restartable stage after feature preparation."""
    prepared = prepared_features(spark, data_dir)
    path = f"{stages.stage_root(spark, data_dir)}/training"
    return TrainedModels(stages.run_stage(spark, path, lambda folder: train_and_compare(spark, prepared, folder)))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of logistic regression and boosted trees on the held-out split."""
    return trained_models(spark, data_dir).leaderboard(spark)


def _train_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_features(spark, data_dir)
    return modeling.as_vectors(prepared.split(spark, "train").select("event_id", LABEL, "scaled_features"))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression, 20 iterations, on the scaled train split: coefficients."""
    model = modeling.fit(modeling.logistic(), _train_vectors(spark, data_dir))
    return modeling.coefficient_table(spark, model)


def converged_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression run to convergence: the maximum-likelihood coefficients."""
    est = modeling.logistic(max_iter=1000, tol=1e-12)
    model = modeling.fit(est, _train_vectors(spark, data_dir))
    return modeling.coefficient_table(spark, model)


def l2_logistic_coefficients(spark: SparkSession, data_dir: str, alpha: float = 1e-4) -> DataFrame:
    """L2 logistic regression (penalty alpha/2 |w|^2) on train features re-standardised with population moments."""
    prepared = prepared_features(spark, data_dir)
    train = scaling.array_to_columns(prepared.split(spark, "train"), "scaled_features", keep=(LABEL,))
    moments = scaling.population_moments(train)
    restd = train.select(LABEL, F.array(*scaling.standardize_population_columns(moments)).alias("x"))
    model = modeling.fit(
        modeling.logistic(max_iter=1000, reg=alpha, tol=1e-12, standardization=False),
        modeling.as_vectors(restd, "x"),
    )
    return modeling.coefficient_table(spark, model)


def boosted_tree_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (30 trees of depth 5, step 0.1, seed 42) fitted on train; test events with their scores."""
    prepared = prepared_features(spark, data_dir)
    model = modeling.fit(modeling.boosted_trees(), _train_vectors(spark, data_dir))
    test = modeling.as_vectors(prepared.split(spark, "test").select("event_id", LABEL, "scaled_features"))
    return modeling.scored(model, test, keep=("event_id",)).select(
        "event_id", F.col("score").alias("margin"), "prob_class1", "prediction"
    )


def forest_test_scores(spark: SparkSession, data_dir: str, num_trees: int = 20, max_depth: int = 5) -> DataFrame:
    """A 20-tree, depth-5 forest fitted on train; test events with summed tree votes and probability."""
    prepared = prepared_features(spark, data_dir)
    model = modeling.fit(modeling.random_forest(num_trees, max_depth), _train_vectors(spark, data_dir))
    test = modeling.as_vectors(prepared.split(spark, "test").select("event_id", LABEL, "scaled_features"))
    raw = vector_to_array(F.col("rawPrediction"))[1]
    prob = raw / F.lit(float(num_trees))
    return model.transform(test).select(
        "event_id", raw.alias("raw_class1"), prob.alias("prob_class1"),
        F.when(prob > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def saved_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid current event scored from raw features by the saved logistic model and its scaling."""
    trained = trained_models(spark, data_dir)
    model = modeling.load_model(trained.model_path("logistic"))
    prepared = prepared_features(spark, data_dir)
    raw = spark.read.parquet(prepared.scaled_path).select("event_id", *FEATURES)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return model.transform(raw).select(
        "event_id", margin.alias("margin"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("prob_class1"),
        F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def save_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling + boosted trees, save twice (the second replacing the first), reload in a new session.

    Both scorings start from raw f1..f28 of the test events. The reloaded model
    scores in a separate session and writes its scores; the comparison joins
    the two written score tables.
    """
    prepared = prepared_features(spark, data_dir)
    out = work_dir(spark, "reload")
    model = modeling.with_scaling(
        prepared.feature_model(), modeling.fit(modeling.boosted_trees(), _train_vectors(spark, data_dir))
    )
    path = f"{out}/model"
    modeling.save_model(model, path)
    modeling.save_model(model, path, overwrite=True)  # a second save into the folder this run made
    test_raw = prepared.split(spark, "test").select("event_id", *FEATURES)
    before = model.transform(test_raw).select("event_id", vector_to_array("probability")[1].alias("prob_before"))
    before.write.parquet(f"{out}/before")
    other = spark.newSession()
    reloaded = modeling.load_model(path)
    other_test = prepared.split(other, "test").select("event_id", *FEATURES)
    after = reloaded.transform(other_test).select("event_id", vector_to_array("probability")[1].alias("prob_after"))
    after.write.parquet(f"{out}/after")
    return spark.read.parquet(f"{out}/before").join(spark.read.parquet(f"{out}/after"), "event_id", "inner")


def timed_fit(estimator, train: DataFrame):
    """Fit and return (model, seconds)."""
    t0 = time.perf_counter()
    model = modeling.fit(estimator, train)
    return model, time.perf_counter() - t0
