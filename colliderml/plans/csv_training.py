"""From landed CSV files to compared models in one run.

CSV events have no key, so an event is known by its 29 values alone: files sent again and repeated lines count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import NUMERIC_COLUMNS, valid_event
from colliderml.operators import events, sampling
from colliderml.plans.features import PreparedFeatures, scale_splits
from colliderml.plans.training import train_and_compare
from colliderml.sources import read_table, work_dir
from colliderml.sources.csv_files import parse_lines


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that hold no usable event: file_name, line_no and the failed checks."""
    return parsed.where(~valid_event()).select("file_name", "line_no", events.failed_checks().alias("failed_checks"))


def prepare_csv_events(lines: DataFrame, out_dir: str) -> PreparedFeatures:
    """Parse lines, keep unusable ones apart, split the distinct events 80/20 at random and scale them.

    Written under ``out_dir``: the parsed lines, quarantine, events by split, and what feature preparation writes. The random split is
    drawn while the events are written and only ever read after that, so no later failure can draw it anew.
    """
    spark = lines.sparkSession
    parse_lines(lines).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    quarantined_lines(parsed).write.parquet(f"{out_dir}/quarantine")
    distinct = parsed.where(valid_event()).select(*NUMERIC_COLUMNS).distinct()
    drawn = sampling.seeded_split(distinct, (0.8, 0.2), seed=42).withColumn("event_id", F.monotonically_increasing_id())
    drawn.write.partitionBy("split").parquet(f"{out_dir}/events")
    written = spark.read.schema(drawn.schema).parquet(f"{out_dir}/events")
    return scale_splits(written.select("event_id", *NUMERIC_COLUMNS, "split"), out_dir)


def csv_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression and boosted trees trained on the landed lines, with their held-out metrics."""
    out = work_dir(spark, "csv_training")
    prepared = prepare_csv_events(read_table(spark, data_dir, "csv_lines"), f"{out}/features")
    board = train_and_compare(spark, prepared, f"{out}/training").leaderboard(spark)
    rows = prepared.split_counts(spark)
    counts = [F.lit(rows.get(split, 0)).cast("bigint").alias(f"{split}_rows") for split in ("train", "test")]
    return board.select("model", *counts, "roc_auc", "accuracy", "f1", "precision", "recall")
