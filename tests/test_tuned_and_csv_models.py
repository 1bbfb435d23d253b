"""Published tuned models and models trained from CSV files."""

from __future__ import annotations

import numpy as np
import pytest

from colliderml.functions import FEATURES, NUMERIC_COLUMNS
from colliderml.operators import modeling
from colliderml.plans import csv_training, tuned_models
from colliderml.plans.features import prepared_features
from colliderml.sources import read_table
from colliderml.sources.csv_files import parse_lines
from tests.test_evaluation import auc

SEARCHES = {
    "random_forest": (modeling.random_forest, {"numTrees": [2, 3], "maxDepth": [2]}, 0.4, 2, "numTrees"),
    "boosted_trees": (modeling.boosted_trees, {"maxDepth": [1, 2], "maxIter": [2]}, 0.4, 2, "maxIter"),
}


def test_published_models_score_as_recorded_in_another_session(spark, sf_dir, scratch):
    prepared = prepared_features(spark, sf_dir)
    published = tuned_models.publish_tuned_models(spark, prepared, scratch, SEARCHES)
    rows = {r.model: r for r in published.collect()}
    assert rows.keys() == SEARCHES.keys()
    assert rows["random_forest"].trees in (2, 3) and rows["boosted_trees"].trees == 2 and rows["boosted_trees"].max_depth in (1, 2)
    other = spark.newSession()
    test = prepared.split(other, "test").select("event_id", "label", *FEATURES)
    for row in rows.values():
        found = modeling.scored(modeling.load_model(row.model_path), test).toPandas()
        assert auc(found["label"].to_numpy(), found["score"].to_numpy()) == pytest.approx(row.test_auc, abs=1e-9)
    best = max(rows.values(), key=lambda row: (row.test_auc, row.model == "boosted_trees"))
    scores = tuned_models.score_with_best(published, test).toPandas()
    assert set(scores["model"]) == {best.model} and len(scores) == test.count()
    assert ((scores["prob_class1"] > 0.5) == (scores["prediction"] == 1)).all()


def test_events_of_csv_files_count_once(spark, sf_dir, scratch):
    lines = read_table(spark, sf_dir, "csv_lines")
    parsed = parse_lines(lines).toPandas()
    values = parsed[NUMERIC_COLUMNS].to_numpy(dtype=float, na_value=np.nan)
    with np.errstate(invalid="ignore"):
        valid = np.isin(values[:, 0], (0, 1)) & (np.abs(values) <= np.finfo(np.float32).max).all(axis=1)
    expected = {tuple(v) for v in values[valid] + 0.0}
    again = lines.selectExpr("concat('again/', file_name) file_name", "line_no", "line")  # every file is sent twice
    prepared = csv_training.prepare_csv_events(lines.unionByName(again), scratch)
    splits = {name: [tuple(r) for r in prepared.split(spark, name).select(*NUMERIC_COLUMNS).collect()] for name in ("train", "test")}
    assert len(splits["train"]) + len(splits["test"]) == len(expected) and {*splits["train"], *splits["test"]} == expected
    assert prepared.split_counts(spark) == {name: len(rows) for name, rows in splits.items()}
    assert abs(len(splits["train"]) - 0.8 * len(expected)) < 5 * (0.16 * len(expected)) ** 0.5
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.count() == 2 * (~valid).sum() and quarantine.where("size(failed_checks) = 0").count() == 0


def test_models_from_csv_files_are_compared(spark, sf_dir):
    rows = csv_training.csv_model_comparison(spark, sf_dir).collect()
    assert {r.model for r in rows} == {"logistic", "boosted_trees"}
    assert all(r.accuracy == pytest.approx(r.recall) and 0 <= r.roc_auc <= 1 for r in rows)
