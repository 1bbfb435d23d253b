"""Exports of scores as one flat CSV file with a header, the file BI tools read."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, LABEL
from colliderml.operators import modeling, scores
from colliderml.plans.features import PreparedFeatures
from colliderml.sources import read_table, work_dir
from colliderml.sources.tables import read_csv_with_header, write_single_csv

EXPORT_COLUMNS = [LABEL, "prediction", "prob_class1"]


def export_model_scores(spark: SparkSession, model_path: str, rows: DataFrame, out_dir: str,
                        keep: tuple[str, ...] = ()) -> str:
    """Score raw rows with a saved model and write label, ``keep``, prediction, prob_class1 as one CSV.

    Scoring runs in parallel; only the final write is gathered into one task.
    Returns the path of the written part file.
    """
    model = modeling.load_model(model_path)
    p1 = vector_to_array(F.col("probability"))[1]
    out = model.transform(rows).select(
        LABEL, *keep, F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        p1.alias("prob_class1"),
    )
    return write_single_csv(out, out_dir, order_by=out.columns)


def export_test_scores(spark: SparkSession, prepared: PreparedFeatures, model_path: str, out_dir: str) -> str:
    """Export the boosted-tree scores of the prepared test split."""
    test = prepared.split(spark, "test").select(LABEL, *FEATURES)
    return export_model_scores(spark, model_path, test, out_dir)


def exported_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with the saved boosted-tree model, write one CSV, return the file read back."""
    from colliderml.plans.features import prepared_features
    from colliderml.plans.training import trained_models

    trained = trained_models(spark, data_dir)
    path = export_test_scores(
        spark, prepared_features(spark, data_dir), trained.model_path("boosted_trees"), work_dir(spark, "export")
    )
    return read_csv_with_header(spark, path, EXPORT_COLUMNS)


def exported_features_and_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test split with its raw features and boosted-tree scores as one CSV file, read back."""
    from colliderml.plans.features import prepared_features
    from colliderml.plans.training import trained_models

    model_path = trained_models(spark, data_dir).model_path("boosted_trees")
    test = prepared_features(spark, data_dir).split(spark, "test").select(LABEL, *FEATURES)
    path = export_model_scores(spark, model_path, test, work_dir(spark, "export_features"), keep=tuple(FEATURES))
    return read_csv_with_header(spark, path, [LABEL, *FEATURES, *EXPORT_COLUMNS[1:]])


def export_stored_scores(spark: SparkSession, scores_df: DataFrame, model_name: str, out_dir: str) -> str:
    """Write one model's stored scores (label, prediction, class-1 probability) as one CSV file."""
    rows = scores.distinct_scores(
        scores_df.where(F.col("model_name") == model_name), LABEL, "prediction",
        scores.class1_probability().alias("prob_class1"),
    ).select(*EXPORT_COLUMNS)
    return write_single_csv(rows, out_dir, order_by=EXPORT_COLUMNS)


def exported_stored_scores(spark: SparkSession, data_dir: str, model_name: str = "gbt_depth5") -> DataFrame:
    """Export one model's stored scores as a single CSV file and return the file read back."""
    path = export_stored_scores(spark, read_table(spark, data_dir, "model_scores"), model_name,
                                work_dir(spark, "export_scores"))
    return read_csv_with_header(spark, path, EXPORT_COLUMNS)


EXPORTED_STORED_SCORES_SQL = """
SELECT label, prediction, probability[2] AS prob_class1
FROM (SELECT * FROM model_scores WHERE model_name = 'gbt_depth5'
      QUALIFY row_number() OVER (PARTITION BY event_id, model_name) = 1)
"""
