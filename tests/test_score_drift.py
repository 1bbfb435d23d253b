"""The drift report against pair counts made in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from colliderml.plans.score_reports import score_drift_by_day


def test_drift_by_day_equals_pair_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    current = {}
    for r in spark.read.parquet(f"{folder}/collisions.parquet").selectExpr("event_id", "ingested_at", "to_date(recorded_at) day").collect():
        current[r.event_id] = max(current.get(r.event_id, (r.ingested_at, r.day)), (r.ingested_at, r.day))
    rows = {}
    for r in spark.read.parquet(f"{folder}/model_scores.parquet").collect():
        if r.label in (0.0, 1.0) and r.event_id in current:
            score = r.raw_prediction[1]
            rows[r.event_id, r.model_name] = (r.label, score if math.isfinite(score) else 0.0, r.probability[1])
    groups = defaultdict(list)
    for (event, model), row in rows.items():
        groups[model, current[event][1]].append(row)
    expected = {}
    for key, found in groups.items():
        up, down = ([s for label, s, _ in found if label == kind] for kind in (1.0, 0.0))
        auc = sum((a > b) + (a == b) / 2 for a in up for b in down) / (len(up) * len(down)) if up and down else None
        chances = [p for *_, p in found if math.isfinite(p)]
        expected[key] = (len(up), len(down), auc, sum(chances) / len(chances) if chances else None)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # days are UTC days in any session
    try:
        found = score_drift_by_day(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    result = {(r.model_name, r.day): (r.positives, r.negatives, r.auc, r.mean_prob_class1) for r in found}
    assert result.keys() == expected.keys()
    for key, values in expected.items():
        assert result[key] == pytest.approx(values)
