"""Property tests against brute force, partition pruning, and empty inputs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from colliderml.operators import metrics, profile, ranking
from colliderml.sources.tables import read_partitioned, write_partitioned

ROWS = st.lists(
    st.tuples(st.sampled_from([-1.0, 0.0, 0.25, 0.5, 0.5, 1.0, 3.0]), st.sampled_from([0.0, 1.0])),
    min_size=2, max_size=40,
)


def brute(rows):
    pos = [s for s, lab in rows if lab == 1.0]
    neg = [s for s, lab in rows if lab == 0.0]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, buckets=st.sampled_from([1, 2, 5]))
def test_exact_auc_and_ranks_equal_brute_force(spark, rows, buckets):
    df = spark.createDataFrame([("g", i, s, lab) for i, (s, lab) in enumerate(rows)],
                               "g string, id long, score double, label double")
    got = ranking.exact_auc(df, ["g"], num_buckets=buckets).first()
    want = brute(rows)
    assert (got["auc"] is None) == (want is None)
    if want is not None:
        assert got["auc"] == pytest.approx(want, abs=1e-12)
    ranks = {r["id"]: r["avg_rank"] for r in ranking.average_ranks(df, ["g"], num_buckets=buckets).collect()}
    for i, (s, _) in enumerate(rows):
        below = sum(1 for t, _ in rows if t < s)
        ties = sum(1 for t, _ in rows if t == s)
        assert ranks[i] == pytest.approx(below + (ties + 1) / 2)


def test_reading_one_label_touches_only_its_directory(spark, scratch):
    # made-up rows with two labels and a null label
    df = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, None), (4, 1.0)], "event_id long, label double")
    path = write_partitioned(df, f"{scratch}/by_label")
    back = read_partitioned(spark, path, StructType([StructField("event_id", df.schema["event_id"].dataType)]))
    assert back.schema["label"].dataType == DoubleType()
    ones = back.where(F.col("label") == 1.0)
    files = {r[0] for r in ones.select(F.input_file_name()).collect()}
    assert files and all("label=1.0" in f for f in files)
    plan = ones._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(label" in plan
    assert sorted(r[0] for r in ones.collect()) == [1, 4]
    assert back.where(F.col("label").isNull()).count() == 1
    import os

    assert sorted(d for d in os.listdir(path) if d.startswith("label=")) == [
        "label=0.0", "label=1.0", "label=__HIVE_DEFAULT_PARTITION__"
    ]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "g string, score double, label double, prediction double")
    assert ranking.exact_auc(empty, ["g"]).count() == 0
    assert metrics.classification_metrics(empty, ["g"]).count() == 0
    nulls = profile.null_counts(empty.select("score", "label")).first()
    assert (nulls["score"], nulls["label"]) == (0, 0)
    quality = {r["column_name"]: r for r in profile.data_quality_report(empty, ["score"]).collect()}
    assert quality["score"]["finite_count"] == 0
    assert profile.row_counts({"t": empty}).first()["rows"] == 0
