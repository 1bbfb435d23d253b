"""Golden cases and properties for ranks, AUC and prediction metrics on small built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from colliderml.operators import metrics, ranking

GOLDEN = [  # score, label, prediction
    (0.1, 0.0, 0.0), (0.2, 1.0, 0.0), (0.4, 0.0, 0.0), (0.4, 1.0, 0.0),
    (0.6, 0.0, 1.0), (0.6, 1.0, 1.0), (0.8, 1.0, 1.0), (0.9, 1.0, 1.0),
]


def frame(spark, rows, groups=("m",)):
    data = [(g, i, s, lab, p) for g in groups for i, (s, lab, p) in enumerate(rows)]
    return spark.createDataFrame(data, "g string, id long, score double, label double, prediction double")


def brute_auc(scores, labels):
    pos = [s for s, lab in zip(scores, labels) if lab == 1]
    neg = [s for s, lab in zip(scores, labels) if lab == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_golden_ranks_and_auc(spark):
    df = frame(spark, GOLDEN)
    ranks = ranking.average_ranks(df, ["g"]).orderBy("id").select("avg_rank").collect()
    assert [r[0] for r in ranks] == [1, 2, 3.5, 3.5, 5.5, 5.5, 7, 8]
    auc = ranking.exact_auc(df, ["g"]).first()
    assert (auc["positives"], auc["negatives"]) == (5, 3)
    assert auc["auc"] == pytest.approx(11 / 15)
    assert ranking.binned_auc(df, ["g"]).first()["auc"] == pytest.approx(11 / 15)


def test_golden_metrics(spark):
    m = metrics.classification_metrics(frame(spark, GOLDEN), ["g"]).first()
    assert m["accuracy"] == pytest.approx(5 / 8)
    assert m["weighted_precision"] == pytest.approx(21 / 32)
    assert m["weighted_recall"] == pytest.approx(5 / 8)
    assert m["weighted_f1"] == pytest.approx(53 / 84)
    assert m["positive_f1"] == pytest.approx(2 / 3)


def test_edge_cases(spark):
    equal = frame(spark, [(0.5, 0.0, 0.0), (0.5, 1.0, 0.0), (0.5, 1.0, 0.0)])
    assert ranking.exact_auc(equal, ["g"]).first()["auc"] == pytest.approx(0.5)
    one_class = frame(spark, [(0.1, 1.0, 1.0), (0.7, 1.0, 1.0)])
    assert ranking.exact_auc(one_class, ["g"]).first()["auc"] is None
    assert ranking.binned_auc(one_class, ["g"]).first()["auc"] is None
    never_pred = metrics.classification_metrics(equal, ["g"]).first()
    # class 1 is never predicted: its precision is 0, so weighted precision is (1/3) * (1/3)
    assert never_pred["weighted_precision"] == pytest.approx(1 / 9)
    assert never_pred["positive_f1"] == 0.0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_matches_pair_count_across_buckets(spark, seed):
    rng = np.random.default_rng(seed)
    n = 400
    labels = rng.integers(0, 2, n).astype(float)
    scores = np.round(rng.normal(labels * 0.7, 1.0), 1)  # heavy ties on purpose
    rows = [(float(s), float(lab), 0.0) for s, lab in zip(scores, labels)]
    df = frame(spark, rows, groups=("a", "b"))
    expected = brute_auc(scores.tolist(), labels.tolist())
    for buckets in (1, 3, 16):
        got = {r["g"]: r["auc"] for r in ranking.exact_auc(df, ["g"], num_buckets=buckets).collect()}
        assert got["a"] == pytest.approx(expected, abs=1e-12)
        assert got["b"] == pytest.approx(expected, abs=1e-12)
    ranks = ranking.average_ranks(df.where("g = 'a'"), ["g"], num_buckets=7)
    assert ranks.agg(F.sum("avg_rank")).first()[0] == pytest.approx(n * (n + 1) / 2)
    negated = df.withColumn("score", -F.col("score"))
    assert ranking.exact_auc(negated, ["g"]).first()["auc"] == pytest.approx(1 - expected, abs=1e-12)
    binned = ranking.binned_auc(df, ["g"], num_bins=1000).first()["auc"]
    assert binned == pytest.approx(expected, abs=1e-12)  # fewer distinct scores than bins: exact
    coarse = ranking.binned_auc(df, ["g"], num_bins=5).first()["auc"]
    assert abs(coarse - expected) < 0.05


def test_ranking_plan_has_no_python_and_no_global_sort(spark):
    df = frame(spark, GOLDEN)
    plan = ranking.exact_auc(df, ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "SinglePartition" not in plan


def test_score_problems(spark):
    # made-up score rows, each broken in one way
    rows = [
        (1, [0.0, 1.0], [0.3, 0.7], 1.0),
        (2, [0.0], [0.3, 0.7], 1.0),
        (3, [0.0, 1.0], [0.3, float("nan")], 0.0),
        (4, [0.0, 1.0], [0.6, 0.6], 0.0),
        (5, [0.0, 1.0], [0.3, 0.7], 0.0),
    ]
    df = spark.createDataFrame(
        rows, "event_id long, raw_prediction array<double>, probability array<double>, prediction double"
    )
    got = {(r[0], r[1]) for r in df.select("event_id", F.explode(metrics.score_problems())).collect()}
    assert got == {(2, "bad_length"), (3, "bad_probability"), (4, "bad_probability"), (4, "prediction_mismatch"),
                   (5, "prediction_mismatch")}


def test_binned_auc_without_bins_is_exact(spark):
    df = frame(spark, GOLDEN)
    assert ranking.binned_auc(df, ["g"], num_bins=0).first()["auc"] == pytest.approx(11 / 15)


def test_metrics_equal_mllib_evaluators(spark, sf_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    from colliderml.operators import scores
    from colliderml.sources import read_table

    rows = scores.evaluation_rows(read_table(spark, sf_dir, "model_scores"), "raw_prediction")
    for name in ("gbt_depth5", "lr_baseline", "rf_depth6"):
        one = rows.where(F.col("model_name") == name).withColumn(
            "raw", array_to_vector(F.array(-F.col("score"), F.col("score")))
        )
        mine = metrics.classification_metrics(one, ["model_name"]).first()
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
        assert mine["accuracy"] == pytest.approx(ev.setMetricName("accuracy").evaluate(one))
        assert mine["weighted_precision"] == pytest.approx(ev.setMetricName("weightedPrecision").evaluate(one))
        assert mine["weighted_recall"] == pytest.approx(ev.setMetricName("weightedRecall").evaluate(one))
        assert mine["weighted_f1"] == pytest.approx(ev.setMetricName("f1").evaluate(one))
        positive = ev.setMetricName("fMeasureByLabel").setMetricLabel(1.0).evaluate(one)
        assert mine["positive_f1"] == pytest.approx(positive)
        exact = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw", numBins=0).evaluate(one)
        assert ranking.exact_auc(one, ["model_name"]).first()["auc"] == pytest.approx(exact, abs=1e-12)


def test_binned_auc_stays_close_to_exact_when_coarsened(spark, data_root):
    from colliderml.plans import score_reports

    path = f"{data_root}/sf0.1"
    exact = {r["model_name"]: r["auc"] for r in score_reports.score_exact_auc(spark, path).collect()}
    binned = {r["model_name"]: r["auc"] for r in score_reports.score_binned_auc(spark, path).collect()}
    assert exact.keys() == binned.keys()
    for name, auc in exact.items():
        assert abs(binned[name] - auc) < 0.005
