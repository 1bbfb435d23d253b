"""Paired AUC tests, ROC curves, importance, backtests, correlations and sent-again files, against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from colliderml.functions import FEATURES
from colliderml.operators import modeling
from colliderml.operators.correlations import pair_correlations
from colliderml.operators.numbering import numbered
from colliderml.plans import csv_reports, evaluation, export, tuning
from colliderml.plans.features import prepared_features
from colliderml.plans.training import trained_models
from colliderml.sources import read_table
from tests.helpers import assert_same
from tests.conftest import duck


def placements(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each score of one class, the share of the other class below it, ties counting half."""
    return ((own[:, None] > other) + 0.5 * (own[:, None] == other)).mean(axis=1)


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(placements(scores[labels == 1], scores[labels == 0]).mean())


def stored_scores(spark, folder: str) -> dict[str, dict[int, tuple[float, float]]]:
    """Model, then event: label and score, copies and rows without a 0/1 label left out."""
    found: dict = defaultdict(dict)
    for r in read_table(spark, folder, "model_scores").collect():
        if r.label in (0.0, 1.0):
            score = r.raw_prediction[1] if r.raw_prediction and len(r.raw_prediction) > 1 else None
            found[r.model_name][r.event_id] = (r.label, score if score is not None and np.isfinite(score) else 0.0)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paired_auc_test_equals_placements_of_all_pairs(spark, data_root, folder):
    models = stored_scores(spark, f"{data_root}/{folder}")
    expected = {}
    for a, b in combinations(sorted(models), 2):
        shared = [(models[a][i], models[b][i]) for i in models[a].keys() & models[b].keys() if models[a][i][0] == models[b][i][0]]
        label, x, y = (np.array(v) for v in zip(*((one[0], one[1], other[1]) for one, other in shared), strict=True))
        n1, n0 = int((label == 1).sum()), int((label == 0).sum())
        gaps = [placements(sign * x[label == c], sign * x[label != c]) - placements(sign * y[label == c], sign * y[label != c]) for c, sign in ((1, 1), (0, -1))]
        error = np.sqrt(gaps[0].var(ddof=1) / n1 + gaps[1].var(ddof=1) / n0)
        expected[a, b] = (n1, n0, auc(label, x), auc(label, y), error, (auc(label, x) - auc(label, y)) / error)
    rows = evaluation.compared_model_aucs(spark, f"{data_root}/{folder}").collect()
    assert {(r.model_a, r.model_b): tuple(r)[2:] for r in rows} == {pair: pytest.approx(figures, abs=1e-9) for pair, figures in expected.items()}


def test_paired_auc_test_without_a_class_or_a_difference(spark):
    scores = [(i, name, label, [0.0, s], 1.0) for i, label, s in ((1, 1.0, 0.5), (2, 1.0, 0.7), (3, 0.0, -0.0), (4, 0.0, 0.0)) for name in ("m", "n")]
    scores += [(9, "m", 1.0, [0.0, 1.0], 1.0), (9, "p", 1.0, [0.0, 1.0], 1.0)]
    table = spark.createDataFrame(scores, "event_id long, model_name string, label double, raw_prediction array<double>, prediction double")
    rows = {(r.model_a, r.model_b): tuple(r)[2:] for r in evaluation.compare_aucs(table).collect()}
    assert rows == {("m", "n"): (2, 2, 1.0, 1.0, 0.0, None), ("m", "p"): (1, 0, None, None, None, None)}
    assert evaluation.compare_aucs(table.limit(0)).count() == 0


def test_roc_curve_counts_all_rows_at_or_above_each_threshold(spark, sf_dir):
    models = stored_scores(spark, sf_dir)
    rows = evaluation.stored_roc_curves(spark, sf_dir).collect()
    assert len(rows) == sum(len({score for _, score in events.values()}) for events in models.values())
    for r in rows[:: max(1, len(rows) // 200)]:
        label, score = np.array([*models[r.model_name].values()]).T
        true, false = int((label[score >= r.threshold] == 1).sum()), int((label[score >= r.threshold] == 0).sum())
        assert tuple(r)[2:] == (true, false, true / (label == 1).sum(), false / (label == 0).sum(), true / (true + false))


def test_numbers_have_no_gap_and_follow_the_order(spark, scratch):
    rows = spark.range(1000).repartitionByRange(7, F.desc("id")).sortWithinPartitions(F.desc("id"))
    found = numbered(rows, f"{scratch}/rows").collect()
    assert {r.number: r.id for r in found} == {i: 999 - i for i in range(1000)}
    assert numbered(rows.limit(0), f"{scratch}/none").count() == 0


class FirstFeature(modeling.Transformer):
    """Scores a row by f1 alone."""

    def _transform(self, df):
        from pyspark.ml.functions import array_to_vector

        return df.withColumn("rawPrediction", array_to_vector(F.array(-F.col("f1"), F.col("f1"))))


def test_importance_shuffles_one_feature_at_a_time(spark, scratch):
    rows = spark.range(400).select(F.col("id").alias("event_id"), (F.col("id") % 2).cast("double").alias("label"), (F.col("id") % 2 + F.col("id") / 1000).alias("f1"), F.col("id").cast("double").alias("f2"))
    found = {r.feature: r for r in evaluation.importance_by_permutation(FirstFeature(), rows, scratch, ["f1", "f2"]).collect()}
    assert found["f1"].baseline_auc == found["f2"].baseline_auc == 1.0
    assert found["f2"].auc_drop == 0 and 0.4 < found["f1"].shuffled_auc < 0.6
    mixed = spark.read.parquet(f"{scratch}/shuffled").select("other.f2").collect()
    assert sorted(r.f2 for r in mixed) == [*map(float, range(400))] != [r.f2 for r in mixed]
    assert [tuple(r) for r in evaluation.importance_by_permutation(FirstFeature(), rows.limit(0), f"{scratch}/none", ["f1"]).collect()] == [("f1", None, None, None)]


def test_importance_starts_from_the_saved_models_auc(spark, sf_dir):
    board = {r.model: r.roc_auc for r in trained_models(spark, sf_dir).leaderboard(spark).collect()}
    found = evaluation.boosted_tree_importance(spark, sf_dir).collect()
    assert [r.feature for r in found] == FEATURES
    assert [r.baseline_auc for r in found] == [pytest.approx(board["boosted_trees"], abs=1e-12)] * 28


def test_correlations_equal_numpy_with_a_large_mean(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4)) @ rng.normal(size=(4, 4)) + [0, 1e6, -5, 0]
    x[:, 3] = 0.1
    rows = spark.createDataFrame(x.tolist(), "a double, b double, c double, d double").repartition(5)
    found = {(r.feature_a, r.feature_b): r.correlation for r in pair_correlations(rows, [*"abcd"]).collect()}
    expected = np.corrcoef(x[:, :3] - x[:, :3].mean(axis=0), rowvar=False)
    assert [*found] == [*combinations("abcd", 2)]
    assert [found[p] for p in combinations("abc", 2)] == pytest.approx([expected[0, 1], expected[0, 2], expected[1, 2]], abs=1e-9)
    assert found["a", "d"] is found["b", "d"] is found["c", "d"] is None
    assert {r.correlation for r in pair_correlations(rows.limit(0), [*"abcd"]).collect()} == {None}
    assert {r.correlation for r in pair_correlations(rows.limit(1), [*"abcd"]).collect()} == {None}


def test_months_are_tested_by_a_model_of_the_months_before(spark, scratch):
    from tests.test_training_queries import exact_l2

    rng = np.random.default_rng(8)
    x, month = rng.normal(size=(900, 28)), rng.integers(1, 4, 900)
    y = (x[:, 0] + rng.normal(size=900) > 0).astype(float)
    day = dt.datetime(2026, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    times = {1: day, 2: dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), 3: dt.datetime(2026, 3, 31, 23, 59, tzinfo=dt.timezone.utc)}
    rows = [(i, times[int(m)], times[int(m)], label, *values) for i, (m, label, values) in enumerate(zip(month, y.tolist(), x.tolist(), strict=True))]
    table = spark.createDataFrame(rows, f"event_id long, recorded_at timestamp, ingested_at timestamp, label double, {', '.join(f'{f} double' for f in FEATURES)}")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = evaluation.backtest(table, scratch).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    expected = []
    for m in (2, 3):
        train, test = month < m, month == m
        mean, deviation = x[train].mean(axis=0), x[train].std(axis=0)
        w = exact_l2((x[train] - mean) / deviation, y[train], 1e-4)
        expected.append((dt.date(2026, m, 1), int(train.sum()), int(test.sum()), pytest.approx(auc(y[test], (x[test] - mean) / deviation @ w[1:] + w[0]), rel=1e-3)))
    assert [tuple(r) for r in found] == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_files_sent_again(spark, data_root, folder):
    assert_same(csv_reports.resent_csv_files(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}").sql(csv_reports.RESENT_CSV_FILES_SQL))


def test_lines_in_another_order_are_not_copies(spark):
    # Made-up files.
    files = {"b": ["1", "2"], "a": ["1", "2"], "c": ["2", "1"], "d": ["1", "2", ""], "e": ["1", "2\r"], "f": ["12", ""]}
    lines = spark.createDataFrame([(name, i, line) for name, own in files.items() for i, line in enumerate(own, 1)], "file_name string, line_no long, line string")
    assert sorted(map(tuple, csv_reports.resent_files(lines).collect())) == [("a", "a", 2), ("b", "a", 2)]


def test_random_folds_cover_the_train_split(spark, sf_dir):
    folds = tuning.random_train_folds(spark, sf_dir).collect()
    assert folds == tuning.random_train_folds(spark, sf_dir).collect()
    train = {r.event_id for r in prepared_features(spark, sf_dir).split(spark, "train").select("event_id").collect()}
    assert len(folds) == len(train) and {r.event_id for r in folds} == train
    sizes = np.bincount([r.fold for r in folds])
    assert len(sizes) == 3 and abs(sizes - len(train) / 3).max() < 5 * (2 * len(train)) ** 0.5 / 3


def test_export_keeps_features_exactly(spark, sf_dir):
    rows = export.exported_features_and_scores(spark, sf_dir)
    stored = prepared_features(spark, sf_dir).split(spark, "test").select("label", *FEATURES)
    assert sorted(map(tuple, rows.select(*stored.columns).collect())) == sorted(map(tuple, stored.collect()))
    assert sorted(map(tuple, rows.drop(*FEATURES).collect())) == sorted(map(tuple, export.exported_test_scores(spark, sf_dir).collect()))
