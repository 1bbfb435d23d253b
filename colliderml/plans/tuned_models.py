"""Tuned models put to use: the winner of each parameter search, trained on all of the train split and published.

A stored table lists the published models with their parameters, their figures and the folder each lies in. Scoring
jobs choose and load a model from that table and train nothing.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, LABEL
from colliderml.operators import modeling, tuning
from colliderml.plans import stages
from colliderml.plans.features import PreparedFeatures, prepared_features
from colliderml.plans.tuning import BOOSTED_AXES, FOREST_AXES, search

# Name: estimator, its grid, the share of train and test rows and the folds of the search, the parameter that counts trees.
SEARCHES = {
    "random_forest": (modeling.random_forest, FOREST_AXES, 0.05, 3, "numTrees"),
    "boosted_trees": (modeling.boosted_trees, BOOSTED_AXES, 0.02, 2, "maxIter"),
}
PUBLISHED = "model string, trees int, max_depth int, cv_auc double, test_auc double, model_path string"


def test_auc(model, prepared: PreparedFeatures, spark: SparkSession) -> float | None:
    """Exact AUC of a model with its scaling over the raw test events; None when a class is missing."""
    scored = model.transform(prepared.split(spark, "test").select(LABEL, *FEATURES))
    auc = tuning.ExactAucEvaluator().evaluate(scored)
    return None if math.isnan(auc) else auc


def publish_tuned_models(spark: SparkSession, prepared: PreparedFeatures, out_dir: str, searches: dict = SEARCHES) -> DataFrame:
    """Run all searches at a time, train each winner on the whole train split, save it with its scaling and list it."""

    def winner_of(name: str) -> tuple[dict, float]:
        estimator, axes, fraction, k, _ = searches[name]
        results = search(spark, prepared, estimator(), axes, fraction, k, f"{out_dir}/searches/{name}")
        return next((params, mean) for params, mean, best, _ in results if best)

    with ThreadPool(len(searches)) as pool:  # samples are small: one search alone leaves cores idle
        winners = pool.map(inheritable_thread_target(spark)(winner_of), searches)
    train = modeling.as_vectors(prepared.split(spark, "train").select(LABEL, "scaled_features"))
    rows = []
    for (name, (estimator, *_, trees)), (params, cv_auc) in zip(searches.items(), winners, strict=True):
        winner = estimator()
        model = modeling.fit(winner, train, tuning.param_maps(winner, [params])[0])
        path = modeling.save_model(modeling.with_scaling(prepared.feature_model(), model), f"{out_dir}/models/{name}")
        rows.append((name, params[trees], params["maxDepth"], cv_auc, test_auc(modeling.load_model(path), prepared, spark), path))
    spark.createDataFrame(rows, PUBLISHED).write.parquet(f"{out_dir}/published")
    return spark.read.parquet(f"{out_dir}/published")


def tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published models of a data folder: trees, max_depth, cv_auc, test_auc and model_path; trained once."""
    prepared = prepared_features(spark, data_dir)
    path = f"{stages.stage_root(spark, data_dir)}/tuned"
    folder = stages.run_stage(spark, path, lambda own: publish_tuned_models(spark, prepared, own))
    return spark.read.parquet(f"{folder}/published")


def score_with_best(published: DataFrame, events: DataFrame) -> DataFrame:
    """Score raw events (event_id, f1..f28) with the published model of the highest test AUC; ties go by name."""
    best = published.orderBy(F.desc_nulls_last("test_auc"), "model").first()
    scored = modeling.scored(modeling.load_model(best["model_path"]), events, keep=("event_id",))
    return scored.select("event_id", F.lit(best["model"]).alias("model"), "prob_class1", "prediction")


def tuned_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid current event scored by the better tuned model, loaded from where it was published."""
    events = spark.read.parquet(prepared_features(spark, data_dir).scaled_path).select("event_id", *FEATURES)
    return score_with_best(tuned_models(spark, data_dir), events)
