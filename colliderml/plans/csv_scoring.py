"""Scoring landed CSV files with a saved model: one file of scores for each landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, count_missing
from colliderml.operators import modeling
from colliderml.plans.training import trained_models
from colliderml.sources import read_table, work_dir
from colliderml.sources.csv_files import parse_lines

KEYS = ["file_name", "line_no"]


def score_files(lines: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score every line with 28 usable features, whatever its label, and return the written files read back.

    Written under ``out_dir``: ``scores``, with one CSV file (line_no, prob_class1, prediction, in line order) in a
    folder for each landed file, and ``quarantine``, the non-blank lines that cannot be scored. Scoring is spread
    over all tasks; only the three columns of a file's scores are gathered for its single output file.
    """
    spark = lines.sparkSession
    parse_lines(lines).select(*KEYS, *FEATURES, (count_missing() == 0).alias("usable")).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    parsed.where("NOT usable").select(*KEYS).write.parquet(f"{out_dir}/quarantine")
    scored = modeling.scored(modeling.load_model(model_path), parsed.where("usable"), keep=tuple(KEYS)).drop("score")
    scored.repartition("file_name").sortWithinPartitions(*KEYS).write.partitionBy("file_name").option("header", True).csv(f"{out_dir}/scores")
    schema = "line_no bigint, prob_class1 double, prediction double, file_name string"
    return spark.read.schema(schema).option("header", True).csv(f"{out_dir}/scores").select(*KEYS, "prob_class1", "prediction")


def scored_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed lines scored with the saved boosted-tree model."""
    model_path = trained_models(spark, data_dir).model_path("boosted_trees")
    return score_files(read_table(spark, data_dir, "csv_lines"), model_path, work_dir(spark, "csv_scores"))
