"""Plan shape checks: pruned scans, filters below shuffles, no Python or single-partition windows in reports."""

from __future__ import annotations

import re

import pytest

from colliderml.functions import valid_event
from colliderml.operators.events import failed_checks
from colliderml.plans import collision_reports as cr
from colliderml.plans import csv_reports
from colliderml.plans import score_reports as sr
from colliderml.sources import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_needed_columns(spark, sf_dir):
    plan = plan_of(cr.run_balance(spark, sf_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == [
        "event_id", "ingested_at", "label", "recorded_at", "run_id"
    ]
    plan = plan_of(sr.score_confusion_matrix(spark, sf_dir))
    assert "probability" not in re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)


def test_key_filters_run_before_the_dedup_shuffle(spark, sf_dir):
    lines = plan_of(cr.keyed_tuning_sample(spark, sf_dir)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(event_id" in line)
    sample_filter = next(i for i, line in enumerate(lines) if "Filter" in line and "sample42" in line)
    assert sample_filter > exchange  # printed below the exchange, so applied before it


REPORTS = [
    cr.quarantined_events, cr.run_balance, cr.collision_quality_report, cr.collision_duplicates,
    cr.valid_feature_moments, cr.valid_feature_quantiles, cr.keyed_split_assignment, cr.cleaned_feature_arrays,
    sr.score_exact_auc, sr.score_average_rank, sr.score_binned_auc, sr.score_auc_by_run, sr.score_top_events,
    sr.score_classification_metrics, sr.score_consistency_problems, csv_reports.parsed_csv_lines,
    csv_reports.csv_file_problems,
]


@pytest.mark.parametrize("fn", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_reports_stay_in_the_jvm_and_partitioned(spark, sf_dir, fn):
    plan = plan_of(fn(spark, sf_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith(("specifiedwindowframe", "_", "score")), line


@pytest.mark.parametrize("check", [valid_event, failed_checks])
def test_checks_of_all_features_can_be_compiled(spark, sf_dir, check):
    checked = read_table(spark, sf_dir, "collisions").select("event_id", check().alias("found"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:\s*(\d+)", checked._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) < 8000  # the JVM interprets longer methods and never compiles them
