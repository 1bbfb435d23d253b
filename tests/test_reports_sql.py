"""Every report that SQL can state is compared with DuckDB over the same tables, clean and odd."""

from __future__ import annotations

import pytest

from colliderml.plans import collision_reports as cr
from colliderml.plans import csv_reports, export, features, ingest, score_reports as sr, workflow
from colliderml.streaming import ingest as stream_ingest
from colliderml.streaming import profile as stream_profile
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    (cr.quarantined_events, cr.QUARANTINED_EVENTS_SQL),
    (cr.input_row_counts, cr.INPUT_ROW_COUNTS_SQL),
    (cr.describe_collisions, cr.DESCRIBE_COLLISIONS_SQL),
    (cr.collision_label_distribution, cr.COLLISION_LABEL_DISTRIBUTION_SQL),
    (cr.collision_null_counts, cr.COLLISION_NULL_COUNTS_SQL),
    (cr.collision_non_finite_counts, cr.COLLISION_NON_FINITE_COUNTS_SQL),
    (cr.collision_quality_report, cr.COLLISION_QUALITY_REPORT_SQL),
    (cr.collision_duplicates, cr.COLLISION_DUPLICATES_SQL),
    (cr.run_balance, cr.RUN_BALANCE_SQL),
    (cr.valid_feature_moments, cr.VALID_FEATURE_MOMENTS_SQL),
    (cr.valid_feature_moments_by_label, cr.VALID_FEATURE_MOMENTS_BY_LABEL_SQL),
    (cr.keyed_split_assignment, cr.KEYED_SPLIT_ASSIGNMENT_SQL),
    (cr.split_class_counts, cr.SPLIT_CLASS_COUNTS_SQL),
    (cr.keyed_tuning_sample, cr.KEYED_TUNING_SAMPLE_SQL),
    (cr.train_folds, cr.TRAIN_FOLDS_SQL),
    (cr.tuning_fold_class_counts, cr.TUNING_FOLD_CLASS_COUNTS_SQL),
    (cr.population_standardized, cr.POPULATION_STANDARDIZED_SQL),
    (cr.quarantine_by_run, cr.QUARANTINE_BY_RUN_SQL),
    (cr.feature_drift_by_run, cr.FEATURE_DRIFT_BY_RUN_SQL),
    (sr.score_calibration, sr.SCORE_CALIBRATION_SQL),
    (sr.score_consistency_problems, sr.SCORE_CONSISTENCY_PROBLEMS_SQL),
    (csv_reports.parsed_csv_lines, csv_reports.PARSED_CSV_LINES_SQL),
    (csv_reports.csv_file_problems, csv_reports.CSV_FILE_PROBLEMS_SQL),
    (sr.score_confusion_matrix, sr.SCORE_CONFUSION_MATRIX_SQL),
    (sr.score_exact_auc, sr.SCORE_EXACT_AUC_SQL),
    (sr.score_average_rank, sr.SCORE_AVERAGE_RANK_SQL),
    (sr.score_classification_metrics, sr.SCORE_CLASSIFICATION_METRICS_SQL),
    (sr.score_leaderboard, sr.SCORE_LEADERBOARD_SQL),
    (sr.score_top_events, sr.SCORE_TOP_EVENTS_SQL),
    (sr.score_auc_by_run, sr.SCORE_AUC_BY_RUN_SQL),
    (sr.score_probability_histogram, sr.SCORE_PROBABILITY_HISTOGRAM_SQL),
    (features.scaled_fit_on_train, features.SCALED_FIT_ON_TRAIN_SQL),
    (features.scaled_fit_on_all, features.SCALED_FIT_ON_ALL_SQL),
    (export.exported_stored_scores, export.EXPORTED_STORED_SCORES_SQL),
    (ingest.ingest_landed_lines, ingest.INGESTED_LINES_SQL),
    (ingest.partitioned_collisions, ingest.PARTITIONED_COLLISIONS_SQL),
    (workflow.curated_collisions, workflow.CURATED_COLLISIONS_SQL),
    (stream_ingest.streamed_csv_table, stream_ingest.STREAMED_CSV_TABLE_SQL),
    (stream_profile.streamed_collision_profile, stream_profile.STREAMED_COLLISION_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, fn, sql):
    path = f"{data_root}/{folder}"
    assert_same(fn(spark, path), duck(path).sql(sql))
