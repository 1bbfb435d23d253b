"""Model fits against exact solutions, saved-model round trips, search grids and model metadata."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from colliderml.functions import FEATURES
from colliderml.operators import metadata, modeling, ranking, scaling


def newton(X, y, alpha=0.0):
    Xb = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(Xb.shape[1])
    R = np.eye(Xb.shape[1]) * alpha
    R[0, 0] = 0.0
    for _ in range(60):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (p - y) / len(y) + R @ w
        H = (Xb * (p * (1 - p))[:, None]).T @ Xb / len(y) + R
        w -= np.linalg.solve(H, g)
    return w


@pytest.fixture(scope="module")
def synthetic(spark):
    # made-up events: a linear signal in f1..f3 plus an interaction only trees can use
    rng = np.random.default_rng(5)
    n = 1500
    X = rng.normal(size=(n, 28))
    logit = 1.2 * X[:, 0] - 0.8 * X[:, 1] + 0.5 * X[:, 2] + 2.5 * np.sign(X[:, 3] * X[:, 4])
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [(i, float(y[i]), [float(v) for v in X[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "event_id long, label double, scaled_features array<double>")
    return X, y, df


def test_converged_logistic_matches_newton(spark, synthetic):
    X, y, df = synthetic
    model = modeling.fit(modeling.logistic(max_iter=1000, tol=1e-12), modeling.as_vectors(df))
    got = modeling.coefficient_table(spark, model).toPandas().coefficient.to_numpy()
    want = newton(X, y)
    assert np.allclose(got, want, rtol=1e-3, atol=1e-4)


def test_l2_logistic_matches_penalised_newton(spark, synthetic):
    X, y, df = synthetic
    est = modeling.logistic(max_iter=1000, reg=1e-2, tol=1e-12, standardization=False)
    model = modeling.fit(est, modeling.as_vectors(df))
    got = np.array([model.intercept, *model.coefficients.toArray()])
    assert np.allclose(got, newton(X, y, alpha=1e-2), rtol=1e-3, atol=1e-4)


def test_trees_beat_linear_and_reload_scores_identically(spark, synthetic, scratch):
    _, _, df = synthetic
    raw = df.select("event_id", "label", *[F.col("scaled_features")[i].alias(f) for i, f in enumerate(FEATURES)])
    train, test = raw.where("event_id % 5 != 0"), raw.where("event_id % 5 = 0")
    assembled = scaling.assembler().transform(train)
    scaler = scaling.fit_sample_scaler(assembled)
    from pyspark.ml import PipelineModel

    feature_model = PipelineModel(stages=[scaling.assembler(), scaler])
    vec = feature_model.transform(train)
    aucs = {}
    for name, est in {"lr": modeling.logistic(), "gbt": modeling.boosted_trees(max_iter=20)}.items():
        full = modeling.with_scaling(feature_model, modeling.fit(est, vec))
        probs = full.transform(test).select(vector_to_array("probability").alias("p")).collect()
        assert all(abs(sum(r["p"]) - 1.0) < 1e-12 and min(r["p"]) >= 0.0 for r in probs)
        s = modeling.scored(full, test).withColumn("g", F.lit(name))
        aucs[name] = ranking.exact_auc(s, ["g"]).first()["auc"]
        if name == "gbt":
            path = f"{scratch}/gbt"
            modeling.save_model(full, path)
            modeling.save_model(full, path, overwrite=True)
            again = modeling.load_model(path)
            a = full.transform(test).select("event_id", vector_to_array("probability")[1].alias("p"))
            b = again.transform(test).select("event_id", vector_to_array("probability")[1].alias("q"))
            assert a.join(b, "event_id").where("p <> q").count() == 0
    assert aucs["gbt"] > aucs["lr"] > 0.5


def test_effective_params_keep_numbers_as_written(spark):
    import datetime as dt

    rows = [
        ("m", "C", "u2", dt.datetime(2026, 7, 3), "4.0.1", '{"maxIter":20,"tol":1e-06,"note":"x"}',
         '{"maxIter":100,"tol":1.0E-6,"fitIntercept":true}'),
        ("m", "C", "u1", dt.datetime(2026, 7, 3), "4.0.1", '{"maxIter":5}', None),
        ("m", "C", "u0", dt.datetime(2026, 7, 1), "4.0.0", '{"maxIter":1}', None),
    ]
    meta = spark.createDataFrame(rows, "model_name string, class_name string, uid string, saved_at timestamp, "
                                       "engine_version string, params string, default_params string")
    got = {(r["param_name"], r["value"], r["source"]) for r in metadata.effective_params(meta).collect()}
    assert got == {("maxIter", "5", "set")}
    newer = meta.where("uid = 'u2'")
    got = {(r["param_name"], r["value"], r["source"]) for r in metadata.effective_params(newer).collect()}
    assert got == {("maxIter", "20", "set"), ("tol", "1e-06", "set"), ("note", "x", "set"),
                   ("fitIntercept", "true", "default")}
