"""Calibration curves, event versions, scored CSV files and training experiments, against plain versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, FLOAT32_MAX
from colliderml.operators import modeling
from colliderml.plans import calibration, csv_scoring, history
from colliderml.plans.features import current_collisions
from colliderml.plans.training import trained_models
from colliderml.sources import read_table
from colliderml.sources.csv_files import parse_lines
from tests.conftest import duck
from tests.helpers import assert_same
from tests.test_evaluation import auc


def closest_rising_curve(counts: dict[float, list[int]]) -> dict[float, float]:
    """At each score, the highest of all lowest means of the runs around it."""
    scores = sorted(counts)
    sums = np.concatenate([[[0, 0]], np.cumsum([counts[s] for s in scores], axis=0)])
    n = len(scores)
    means = np.full((n, n), np.nan)
    for a in range(n):
        rows = sums[a + 1 :] - sums[a]
        means[a, a:] = rows[:, 1] / rows[:, 0]
    return {s: max(means[a, i:].min() for a in range(i + 1)) for i, s in enumerate(scores)}


def test_calibration_curve_is_the_closest_rising_one(spark, scratch):
    rng = np.random.default_rng(5)
    rows = [(i, model, float(rng.random() < s / 30), [0.0, float(s)]) for model in ("m", "n") for i, s in enumerate(rng.integers(0, 30, 300))]
    rows += rows[:20]  # scored again
    rows += [(900, "m", 1.0, [0.0, -0.0]), (901, "m", None, [0.0, 1.0]), (902, "m", 2.0, [0.0, 1.0]), (903, "m", 1.0, None), (904, "m", 1.0, [1.0])]
    rows += [(905, "m", 1.0, [0.0, float("nan")]), (906, "m", 0.0, [0.0, float("inf")]), (907, "k", 1.0, [0.0, 3.0])]
    scores = spark.createDataFrame(rows, "event_id bigint, model_name string, label double, raw_prediction array<double>").repartition(5)
    used = {(i, m): (label, raw[1] + 0.0) for i, m, label, raw in rows if label in (0.0, 1.0) and raw and len(raw) > 1 and np.isfinite(raw[1])}
    counts: dict = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for (_, model), (label, score) in used.items():
        counts[model][score][0] += 1
        counts[model][score][1] += int(label)
    curves = {model: closest_rising_curve(found) for model, found in counts.items()}
    steps = calibration.calibrate(scores, scratch + "/out").collect()
    expected = []
    for model, curve in curves.items():
        for value in sorted(set(np.round(list(curve.values()), 12))):
            inside = [s for s, v in curve.items() if abs(v - value) < 1e-9]
            expected.append((model, min(inside), max(inside), *np.sum([counts[model][s] for s in inside], axis=0)))
    assert sorted(tuple(r)[:5] for r in steps) == sorted(expected)
    assert all(r.probability == r.positives / r.events for r in steps)
    written = {(r.event_id, r.model_name): r.probability for r in spark.read.parquet(f"{scratch}/out/probabilities").collect()}
    assert written == {key: pytest.approx(curves[key[1]][score]) for key, (_, score) in used.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_scores_are_calibrated(spark, data_root, folder):
    rows = calibration.calibrated_models(spark, f"{data_root}/{folder}").orderBy("model_name", "min_score").collect()
    assert rows
    for one, other in zip(rows, rows[1:], strict=False):
        assert one.model_name != other.model_name or (one.max_score < other.min_score and one.probability < other.probability)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_history_matches_sql_and_earlier_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = history.event_history(spark, path)
    assert_same(found, duck(path).sql(history.EVENT_HISTORY_SQL))
    collisions = read_table(spark, path, "collisions")
    time = F.lit(collisions.agg(F.percentile_approx("ingested_at", 0.5)).first()[0])
    then = history.event_versions(collisions.where(F.col("ingested_at") <= time)).where("valid_to IS NULL").select("event_id", "valid_from")
    assert sorted(map(tuple, history.versions_at(found, time).select("event_id", "valid_from").collect()), key=repr) == sorted(map(tuple, then.collect()), key=repr)


def test_each_landed_file_gets_its_scores(spark, sf_dir, scratch):
    lines = read_table(spark, sf_dir, "csv_lines")
    model = trained_models(spark, sf_dir).model_path("boosted_trees")
    found = csv_scoring.score_files(lines, model, f"{scratch}/out").toPandas().set_index(["file_name", "line_no"]).sort_index()
    parsed = parse_lines(lines).toPandas().set_index(["file_name", "line_no"]).sort_index()
    with np.errstate(invalid="ignore"):
        usable = (parsed[FEATURES].astype(float).abs() <= FLOAT32_MAX).all(axis=1)
    assert list(found.index) == list(parsed.index[usable])
    quarantine = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert quarantine == set(parsed.index[~usable])
    assert found["prob_class1"].between(0, 1).all() and ((found["prob_class1"] > 0.5) == (found["prediction"] == 1)).all()
    files = spark.read.text(f"{scratch}/out/scores").select(F.input_file_name().alias("path"), "file_name").distinct()
    assert files.count() == found.index.get_level_values(0).nunique()
    unlabelled = lines.where("file_name LIKE '%0003%'").withColumn("line", F.regexp_replace("line", "^[^,]*,", ","))
    again = csv_scoring.score_files(unlabelled, model, f"{scratch}/unlabelled").collect()
    assert all(r.prob_class1 == found.loc[(r.file_name, r.line_no), "prob_class1"] for r in again)


def small_trees():
    return modeling.boosted_trees(max_iter=3, max_depth=3)
