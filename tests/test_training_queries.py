"""Results of the training, search and sampling jobs on stored tables."""

from __future__ import annotations

from itertools import product
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from colliderml.functions import FEATURES
from colliderml.operators import modeling
from colliderml.plans import baseline, metadata_reports, training, tuning
from colliderml.plans import collision_reports as cr
from colliderml.plans.features import PreparedFeatures, prepared_features
from colliderml.sources import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [cr.keyed_split_assignment, cr.split_class_counts, cr.train_folds, cr.seeded_train_sample, cr.quarantined_events, cr.quarantine_by_run])
def test_features_stay_out_of_the_shuffle(spark, sf_dir, fn):
    lines = plan_of(fn(spark, sf_dir)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(event_id" in line)
    assert "f28" not in "".join(lines[: exchange + 2])  # the partial aggregate is printed right below the exchange


def exact_l2(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Newton's method for mean log loss plus alpha / 2 times the squared weights, intercept first and free."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.full(x.shape[1], alpha)
    penalty[0] = 0
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + np.diag(penalty), x.T @ (p - y) / len(x) + penalty * w)
    return w


def test_l2_coefficients_are_the_exact_solution(spark, sf_dir):
    train = prepared_features(spark, sf_dir).split(spark, "train").select("label", "scaled_features").toPandas()
    x = np.stack(train["scaled_features"].to_numpy())
    expected = exact_l2((x - x.mean(0)) / x.std(0), train["label"].to_numpy(), 1e-4)
    found = {row.term: row.coefficient for row in training.l2_logistic_coefficients(spark, sf_dir).collect()}
    assert np.allclose([found[term] for term in ("intercept", *FEATURES)], expected, atol=1e-4)


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    higher, lower = scores[labels == 1][:, None], scores[labels == 0]
    return float(((higher > lower) + 0.5 * (higher == lower)).mean())


def test_baseline_figures_follow_from_its_samples(spark, sf_dir):
    prepared = prepared_features(spark, sf_dir)
    train, test = (baseline.cleaned_sample(prepared.split(spark, name), 0.2).toPandas() for name in ("train", "test"))
    mean, deviation = train[FEATURES].mean(), train[FEATURES].std(ddof=0)
    w = exact_l2(((train[FEATURES] - mean) / deviation).to_numpy(), train["label"].to_numpy(), 1e-4)
    margins = ((test[FEATURES] - mean) / deviation).to_numpy() @ w[1:] + w[0]
    row = baseline.sampled_baseline(spark, sf_dir, fraction=0.2).first()
    assert (row.train_rows, row.test_rows) == (len(train), len(test))
    assert row.auc == pytest.approx(auc(test["label"].to_numpy(), margins), abs=1e-3)
    assert row.accuracy == pytest.approx(((margins > 0) == test["label"]).mean(), abs=0.01)


def test_models_to_compare_are_fitted_at_the_same_time(spark, sf_dir, scratch):
    both_fitting = Barrier(2)

    class Waiting(LogisticRegression):
        def fit(self, dataset, params=None):
            both_fitting.wait(timeout=60)
            return super().fit(dataset, params)

    estimators = {name: Waiting(maxIter=n) for name, n in {"short": 1, "long": 5}.items()}
    trained = training.train_and_compare(spark, prepared_features(spark, sf_dir), scratch, estimators)
    assert {row.model for row in trained.leaderboard(spark).collect()} == {"short", "long"}
    assert modeling.load_model(trained.model_path("long")).stages[-1].getMaxIter() == 5


def test_forest_scores_are_votes_of_twenty_trees(spark, sf_dir):
    found = training.forest_test_scores(spark, sf_dir).toPandas()
    labels = prepared_features(spark, sf_dir).split(spark, "test").select("event_id", "label").toPandas()
    both = found.merge(labels, on="event_id")
    assert len(both) == len(found) == len(labels)
    assert found["raw_class1"].between(0, 20).all() and np.allclose(found["raw_class1"] / 20, found["prob_class1"])
    assert auc(both["label"].to_numpy(), both["prob_class1"].to_numpy()) > 0.5


def test_search_refits_the_best_candidate_with_its_scaling(spark, sf_dir, scratch):
    prepared = prepared_features(spark, sf_dir)
    results = tuning.search(spark, prepared, modeling.random_forest(), {"numTrees": [3, 5], "maxDepth": [2]}, 0.3, 2, f"{scratch}/search")
    assert [params for params, *_ in results] == [{"numTrees": 3, "maxDepth": 2}, {"numTrees": 5, "maxDepth": 2}]
    (best,) = [result for result in results if result[2]]
    assert best[1] == max(mean for _, mean, *_ in results)
    assert [result[3] is None for result in results] == [not result[2] for result in results]
    model = modeling.load_model(f"{scratch}/search/best_model")
    sample = tuning.tuning_sample(spark, prepared, "test", 0.3, 2).select("event_id")
    raw = prepared.split(spark, "test").join(sample, "event_id").select("event_id", "label", *FEATURES)
    scored = modeling.scored(model, raw).toPandas()
    assert auc(scored["label"].to_numpy(), scored["score"].to_numpy()) == pytest.approx(best[3], abs=1e-9)


def test_a_small_sample_is_not_spread_over_all_partitions_of_its_split(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(400).selectExpr("id AS event_id", "CAST(id % 2 AS double) AS label", "array(CAST(id AS double)) AS scaled_features", "'train' AS split")
    rows.repartition(5 * cores).write.partitionBy("split").parquet(f"{scratch}/scaled")
    prepared = PreparedFeatures(scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # one partition per file, as in a large table
    try:
        assert prepared.split(spark, "train").rdd.getNumPartitions() > cores
        sample = tuning.tuning_sample(spark, prepared, "train", 0.5, 2)
        whole = tuning.tuning_sample(spark, prepared, "train", 1.0, 2)
        assert sample.rdd.getNumPartitions() < whole.rdd.getNumPartitions()
        assert tuning.tuning_sample(spark, prepared, "train", 0.05, 2).rdd.getNumPartitions() == cores
        assert whole.count() == 400
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_seeded_split_and_sample_have_their_shares(spark, sf_dir):
    valid = {row.event_id for row in cr.keyed_split_assignment(spark, sf_dir).collect()}
    split = cr.seeded_split_assignment(spark, sf_dir).toPandas()
    assert set(split["event_id"]) == valid and len(split) == len(valid)
    assert abs((split["split"] == "train").mean() - 0.8) < 5 * np.sqrt(0.16 / len(valid))
    train = {row.event_id for row in cr.keyed_split_assignment(spark, sf_dir).where("split = 'train'").collect()}
    sample = cr.seeded_train_sample(spark, sf_dir).toPandas()
    assert set(sample["event_id"]) <= train and sample["event_id"].is_unique
    assert abs(len(sample) / len(train) - 0.05) < 5 * np.sqrt(0.0475 / len(train))


def test_candidates_of_stored_search_spaces(spark, sf_dir):
    space = read_table(spark, sf_dir, "search_space").toPandas()
    expected = set()
    for (name, estimator), rows in space.groupby(["space_name", "estimator"]):
        axes = [(param, sorted(set(values))) for param, values in rows.groupby("param_name")["param_value"]]
        for number, values in enumerate(product(*(values for _, values in axes)), 1):
            expected.add((name, estimator, number, tuple(zip((param for param, _ in axes), values, strict=True))))
    found = metadata_reports.search_space_candidates(spark, sf_dir).collect()
    assert {(r.space_name, r.estimator, r.candidate, tuple(sorted(r.params.items()))) for r in found} == expected
    assert len(found) == len(expected)
