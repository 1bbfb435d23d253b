"""Calibrated probabilities: stored raw scores turned into observed signal rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import LABEL, valid_label
from colliderml.operators.calibration import calibrated_scores, calibration_curve
from colliderml.operators.ranking import score_counts
from colliderml.operators.scores import distinct_scores
from colliderml.sources import read_table, work_dir


def calibrate(scores: DataFrame, out_dir: str) -> DataFrame:
    """Fit each model's calibration curve and return its steps.

    Rows without a 0/1 label or a finite raw score are left out. Written under ``out_dir``: counts per distinct
    score, the curve, and ``probabilities`` with event_id, model_name and probability of every row used.
    """
    spark = scores.sparkSession
    score = (F.get("raw_prediction", F.lit(1)) + F.lit(0.0)).alias("score")  # -0 becomes 0
    finite = F.abs("score") < float("inf")  # false for NaN, which Spark orders last
    rows = distinct_scores(scores.where(valid_label()), LABEL, score).where(finite)
    score_counts(rows, ["model_name"]).write.parquet(f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    calibration_curve(counts).write.parquet(f"{out_dir}/curve")
    curve = spark.read.parquet(f"{out_dir}/curve")
    known = rows.join(calibrated_scores(counts, curve), ["model_name", "score"])
    known.select("event_id", "model_name", "probability").write.parquet(f"{out_dir}/probabilities")
    return curve


def calibrated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibration curve of every stored model, one row per step."""
    return calibrate(read_table(spark, data_dir, "model_scores"), work_dir(spark, "calibration"))
