"""The keyed upsert table, streaming restarts and restartable stages, on small built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from colliderml.operators.merge import KeyedTable
from colliderml.plans import stages
from colliderml.sources.csv_files import land_lines
from colliderml.streaming.ingest import ingest_stream
from colliderml.streaming.profile import latest_profile, profile_stream

T0 = dt.datetime(2026, 4, 1, 0, 0, 0)


def deliveries(spark):
    # made-up deliveries: repeats, corrections and an event re-sent many times
    rows = []
    for i in range(40):
        rows.append((i, T0 + dt.timedelta(minutes=i), float(i % 2), float(i)))
        if i % 5 == 0:
            rows.append((i, T0 + dt.timedelta(minutes=i), float(i % 2), float(i)))
        if i % 7 == 0:
            rows.append((i, T0 + dt.timedelta(days=3, minutes=i), None, float("nan")))
    rows += [(99, T0, 1.0, 1.0)] * 50
    return spark.createDataFrame(rows, "event_id long, ingested_at timestamp, label double, f1 double")


def expected(df):
    from colliderml.operators.events import current_rows

    return sorted(map(repr, current_rows(df).collect()))


def test_upsert_is_independent_of_batching_order_and_replays(spark, scratch):
    df = deliveries(spark)
    want = expected(df)
    one = KeyedTable(spark, f"{scratch}/one", num_buckets=4)
    one.upsert(df, "all")
    assert sorted(map(repr, one.read().select(*df.columns).collect())) == want
    parts = df.randomSplit([0.3, 0.3, 0.4], seed=7)
    many = KeyedTable(spark, f"{scratch}/many", num_buckets=4)
    for i in (2, 0, 1):
        many.upsert(parts[i], f"b{i}")
    version = many.latest_version()
    many.upsert(parts[0], "b0")  # a replayed batch changes nothing
    assert many.latest_version() == version
    assert sorted(map(repr, many.read().select(*df.columns).collect())) == want
    assert many.read().count() == df.select("event_id").distinct().count()


def test_stream_ingest_resumes_without_loss_or_repeats(spark, scratch):
    # made-up landed files
    lines = [(f"landing/d/file-{f}.csv", n, f"{f}.0,{n}.5") for f in range(4) for n in range(1, 6)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ckpt"
    land_lines(df.where("file_name < 'landing/d/file-2.csv'"), f"{scratch}/wave1")
    land_lines(df.where("file_name >= 'landing/d/file-2.csv'"), f"{scratch}/wave2")
    os.makedirs(inbox)
    for d in os.listdir(f"{scratch}/wave1"):
        if d.startswith("file_name="):
            os.rename(f"{scratch}/wave1/{d}", f"{inbox}/{d}")
    ingest_stream(spark, inbox, table, ckpt)
    assert spark.read.parquet(table).count() == 10
    for d in os.listdir(f"{scratch}/wave2"):
        if d.startswith("file_name="):
            os.rename(f"{scratch}/wave2/{d}", f"{inbox}/{d}")
    ingest_stream(spark, inbox, table, ckpt)
    ingest_stream(spark, inbox, table, ckpt)
    out = spark.read.parquet(table)
    assert out.count() == 20
    assert out.groupBy("file_name").count().where("count != 5").count() == 0


def test_stream_profile_restart_counts_once(spark, scratch):
    src = f"{scratch}/src"
    feats = ", ".join(f"f{i} double" for i in range(1, 29))
    rows = [(1, 1.0, *[0.5] * 28), (2, 0.0, None, *[1.0] * 27), (3, None, *[1.0] * 27, float("nan"))]
    base = spark.createDataFrame(rows, f"event_id long, label double, {feats}")
    base.write.parquet(f"{src}/p1")
    profile_stream(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/ckpt")
    base.write.parquet(f"{src}/p2")
    profile_stream(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/ckpt")
    profile_stream(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/ckpt")
    final = latest_profile(spark, f"{scratch}/out").collect()
    got = {r["label"]: (r["rows"], r["rows_with_null_feature"]) for r in final}
    assert got == {1.0: (2, 0), 0.0: (2, 2), None: (2, 0)}


def test_stage_runs_once_and_publishes_whole(spark, scratch):
    calls = []

    def build(tmp):
        calls.append(tmp)
        spark.range(5).write.parquet(f"{tmp}/t")

    path = f"{scratch}/stage"
    assert stages.published(spark, path) is None
    found = stages.run_stage(spark, path, build)
    assert stages.run_stage(spark, path, build) == found == stages.published(spark, path)
    assert len(calls) == 1
    assert spark.read.parquet(f"{found}/t").agg(F.sum("id")).first()[0] == 10


def test_a_failed_stage_is_not_published_and_runs_again(spark, scratch):
    def fail(folder):
        spark.range(5).write.parquet(f"{folder}/t")
        raise RuntimeError("stopped")

    path = f"{scratch}/stage"
    with pytest.raises(RuntimeError):
        stages.run_stage(spark, path, fail)
    assert not stages.is_done(spark, path)
    found = stages.run_stage(spark, path, lambda folder: spark.range(3).write.parquet(f"{folder}/t"))
    assert spark.read.parquet(f"{found}/t").count() == 3
