"""Laws that tie the jobs together, checked on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, valid_event
from colliderml.operators import events, modeling
from colliderml.plans import collision_reports, export, stages, training, workflow
from colliderml.plans.features import prepared_features
from colliderml.sources import read_table
from colliderml.streaming.scoring import streamed_scores


def test_quarantine_and_valid_events_partition_current_events(spark, sf_dir):
    valid = collision_reports.keyed_split_assignment(spark, sf_dir).select("event_id")
    bad = collision_reports.quarantined_events(spark, sf_dir).select("event_id").distinct()
    total = read_table(spark, sf_dir, "collisions").select("event_id").distinct().count()
    assert valid.join(bad, "event_id").count() == 0
    assert valid.count() + bad.count() == total


def test_converged_logistic_is_the_maximum_likelihood_solution(spark, sf_dir):
    prepared = prepared_features(spark, sf_dir)
    pdf = prepared.split(spark, "train").select("label", "scaled_features").toPandas()
    X = np.array(pdf.scaled_features.tolist())
    y = pdf.label.to_numpy()
    Xb = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(Xb.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-Xb @ w))
        w -= np.linalg.solve((Xb * (p * (1 - p))[:, None]).T @ Xb / len(y), Xb.T @ (p - y) / len(y))
    got = training.converged_logistic_coefficients(spark, sf_dir).toPandas().set_index("term").coefficient
    got = got[["intercept", *FEATURES]].to_numpy()
    assert np.all(np.abs(got - w) <= np.maximum(1e-3 * np.abs(w), 1e-4))


def test_exported_scores_cover_the_test_split(spark, sf_dir):
    out = export.exported_test_scores(spark, sf_dir)
    test = prepared_features(spark, sf_dir).split(spark, "test")
    assert out.count() == test.count()
    assert sorted(r[0] for r in out.select("label").collect()) == sorted(r[0] for r in test.select("label").collect())
    assert out.where("(prob_class1 > 0.5) != (prediction = 1.0) OR prob_class1 < 0 OR prob_class1 > 1").count() == 0


def test_stream_scores_equal_batch_scores_of_latest_valid_delivery(spark, sf_dir):
    streamed = streamed_scores(spark, sf_dir)
    coll = read_table(spark, sf_dir, "collisions")
    latest_valid = events.current_rows(coll.where(valid_event()).select("event_id", "ingested_at", *FEATURES))
    model = modeling.load_model(training.trained_models(spark, sf_dir).model_path("boosted_trees"))
    batch = model.transform(latest_valid).select(
        "event_id", "ingested_at", vector_to_array("probability")[1].alias("p")
    )
    joined = streamed.join(batch, "event_id", "full_outer")
    assert joined.where(F.col("p").isNull() | F.col("prob_class1").isNull()).count() == 0
    assert joined.where(F.abs(F.col("p") - F.col("prob_class1")) > 1e-12).count() == 0
    assert streamed.count() == batch.count()


def test_workflow_resumes_after_a_stop(spark, sf_dir, scratch):
    root = f"{scratch}/wf"
    workflow.stage_merge(spark, sf_dir, root)
    workflow.stage_features(spark, root)  # the run "stops" here
    assert workflow.finished_stages(spark, root) == ["merged", "features"]
    board = workflow.run_workflow(spark, sf_dir, root).collect()
    assert workflow.finished_stages(spark, root) == list(workflow.STAGES)
    again = workflow.run_workflow(spark, sf_dir, root).collect()
    assert board == again
    assert [r["model"] for r in board] == ["boosted_trees", "logistic"]
    assert all(0.0 <= v <= 1.0 for r in board for v in list(r)[1:])
    assert all(abs(r["recall"] - r["accuracy"]) < 1e-12 for r in board)
    assert stages.is_done(spark, f"{root}/export")


def test_quantiles_are_within_the_rank_error(spark, sf_dir):
    from colliderml.operators.events import valid_current_events

    valid = valid_current_events(read_table(spark, sf_dir, "collisions")).toPandas()
    n = len(valid)
    got = collision_reports.valid_feature_quantiles(spark, sf_dir).collect()
    assert len(got) == 28 * 5
    for r in got:
        x = valid[r["feature"]].to_numpy()
        below, at_or_below = (x < r["value"]).sum(), (x <= r["value"]).sum()
        assert below <= (r["probability"] + 0.001) * n
        assert at_or_below >= (r["probability"] - 0.001) * n


def test_clean_feature_arrays_match_numpy(spark, data_root):
    import warnings

    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        cols = ["event_id", "ingested_at", "label", *FEATURES]
        cur = events.current_rows(read_table(spark, path, "collisions").select(*cols))
        flags = F.array(*[F.col(f).isNull() for f in FEATURES]).alias("null_flags")
        raw = cur.select("*", flags).toPandas().set_index("event_id").sort_index()
        got = collision_reports.cleaned_feature_arrays(spark, path).toPandas().set_index("event_id").sort_index()
        assert list(got.index) == list(raw.index)
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            x = raw[FEATURES].to_numpy(dtype=np.float64)
            nulls = np.array(raw["null_flags"].tolist(), dtype=bool)
            narrowed = x.astype(np.float32)
        want = np.clip(np.nan_to_num(narrowed, nan=0.0, posinf=0.0, neginf=0.0), -10, 10)
        for i, arr in enumerate(got["x"]):
            for j, v in enumerate(arr):
                if nulls[i, j]:
                    assert v is None
                else:
                    assert v == pytest.approx(float(want[i, j]), abs=0.0)
        labels = raw["label"].to_numpy()
        for lab, li in zip(labels, got["label_int"]):
            if np.isnan(lab):
                assert li is None or np.isnan(li)
            else:
                assert int(li) == int(np.trunc(lab))


def test_stream_scoring_survives_restarts(spark, sf_dir, scratch):
    from colliderml.operators.merge import KeyedTable
    from colliderml.streaming.scoring import score_stream

    coll = read_table(spark, sf_dir, "collisions")
    ordered = coll.withColumn("_t", F.col("ingested_at").cast("long"))
    cuts = ordered.approxQuantile("_t", [1 / 3, 2 / 3], 0.0)
    parts = [
        ordered.where(F.col("_t") <= cuts[0]),
        ordered.where((F.col("_t") > cuts[0]) & (F.col("_t") <= cuts[1])),
        ordered.where(F.col("_t") > cuts[1]),
    ]
    model_path = training.trained_models(spark, sf_dir).model_path("boosted_trees")
    src, table, ckpt = f"{scratch}/landing", f"{scratch}/scores", f"{scratch}/ckpt"
    for i, part in enumerate(parts):  # deliveries land in three files; the stream stops after each
        part.drop("_t").coalesce(1).write.parquet(f"{src}/part={i}")
        score_stream(spark, f"{src}/part=*", model_path, table, ckpt, num_buckets=8)
    score_stream(spark, f"{src}/part=*", model_path, table, ckpt, num_buckets=8)
    streamed = KeyedTable(spark, table).read()
    latest_valid = events.current_rows(coll.where(valid_event()).select("event_id", "ingested_at", *FEATURES))
    model = modeling.load_model(model_path)
    p1 = vector_to_array("probability")[1].alias("p")
    batch = model.transform(latest_valid).select("event_id", "ingested_at", p1)
    joined = streamed.join(batch, ["event_id", "ingested_at"], "full_outer")
    assert joined.where(F.col("p").isNull() | F.col("prob_class1").isNull()).count() == 0
    assert joined.where(F.abs(F.col("p") - F.col("prob_class1")) > 1e-12).count() == 0


def test_prepared_split_counts_are_recorded(spark, sf_dir):
    prepared = prepared_features(spark, sf_dir)
    counts = prepared.split_counts(spark)
    scaled = prepared.scaled(spark)
    assert counts == {r["split"]: r["count"] for r in scaled.groupBy("split").count().collect()}


def test_saved_model_scores_equal_training_scores(spark, sf_dir):
    trained = training.trained_models(spark, sf_dir)
    during = trained.test_scores(spark).where("model = 'logistic'").select("event_id", F.col("score").alias("m0"))
    later = training.saved_logistic_scores(spark, sf_dir)
    joined = during.join(later, "event_id")
    assert joined.count() == during.count()
    assert joined.where(F.abs(F.col("m0") - F.col("margin")) > 1e-12).count() == 0
    assert later.where("(margin > 0) != (prediction = 1.0)").count() == 0


def test_exporting_twice_writes_the_same_file(spark, sf_dir, scratch):
    prepared = prepared_features(spark, sf_dir)
    model_path = training.trained_models(spark, sf_dir).model_path("boosted_trees")
    a = export.export_test_scores(spark, prepared, model_path, f"{scratch}/a")
    b = export.export_test_scores(spark, prepared, model_path, f"{scratch}/b")
    with open(a.replace("file:", "")) as fa, open(b.replace("file:", "")) as fb:
        first, second = fa.read(), fb.read()
    assert first == second
    assert first.splitlines()[0] == "label,prediction,prob_class1"


def test_preparation_of_already_clean_events(spark, sf_dir):
    from colliderml.plans.features import build_features, current_collisions
    from colliderml.sources import work_dir

    clean = current_collisions(spark, sf_dir).where(valid_event())
    prepared = build_features(clean, work_dir(spark, "clean_only"))
    assert spark.read.parquet(prepared.quarantine_path).count() == 0
    assert sum(prepared.split_counts(spark).values()) == clean.count()
