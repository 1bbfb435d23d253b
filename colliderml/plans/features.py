"""Feature preparation: current valid events, keyed 80/20 split, standardisation, written tables.

Outputs, all under one folder:
  current/status=.../ the current row of every event, written once and split into valid and
                     quarantined rows; every later pass reads this table, not the raw deliveries
  quarantine/        invalid current events with their reasons
  scaled/split=.../  valid events: event_id, label, raw f1..f28 and scaled_features;
                     the split=train and split=test partitions are the train and test tables
  feature_model/     the fitted assembly + scaling (means and deviations) for later scoring
  split_rows/        train and test row counts
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, LABEL, valid_event
from colliderml.operators import events, sampling, scaling
from colliderml.plans import stages
from colliderml.sources import read_table, work_dir


# Nearly every measured value is distinct, so collecting them in dictionaries only costs time when a table is written.
PLAIN_VALUES = {"parquet.enable.dictionary": "false"}


@dataclass
class PreparedFeatures:
    """Paths of a finished feature preparation."""

    root: str

    @property
    def scaled_path(self) -> str:
        return f"{self.root}/scaled"

    @property
    def train_path(self) -> str:
        return f"{self.root}/scaled/split=train"

    @property
    def test_path(self) -> str:
        return f"{self.root}/scaled/split=test"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def feature_model_path(self) -> str:
        return f"{self.root}/feature_model"

    def scaled(self, spark: SparkSession) -> DataFrame:
        """event_id, split, label, scaled_features for every valid event."""
        return spark.read.parquet(self.scaled_path).select("event_id", "split", LABEL, "scaled_features")

    def split(self, spark: SparkSession, name: str) -> DataFrame:
        """The train or test table: event_id, label, raw f1..f28 and scaled_features.

        Read through the partitioned table with a filter on ``split``, so only
        that partition is scanned and an empty split reads as no rows.
        """
        return spark.read.parquet(self.scaled_path).where(F.col("split") == name).drop("split")

    def feature_model(self) -> PipelineModel:
        return PipelineModel.load(self.feature_model_path)

    def split_counts(self, spark: SparkSession) -> dict[str, int]:
        """Rows per split, as recorded when the tables were written."""
        rows = spark.read.parquet(f"{self.root}/split_rows").collect()
        return {r["split"]: int(r["rows"]) for r in rows}


def build_features(current: DataFrame, out_dir: str, fit_on: str = "train",
                   features: list[str] = FEATURES) -> PreparedFeatures:
    """Quarantine invalid current rows, split valid ones, fit scaling on ``fit_on``, write the tables.

    ``current`` holds one row per event (event_id, run_id, ingested_at, label
    and the ``features`` columns). ``fit_on`` is 'train' (no test rows leak
    into the statistics) or 'all' (train and test together).
    """
    spark = current.sparkSession
    status = F.when(valid_event(features), F.lit("valid")).otherwise(F.lit("quarantined"))
    current.withColumn("status", status).write.options(**PLAIN_VALUES).partitionBy("status").parquet(f"{out_dir}/current")
    written = spark.read.parquet(f"{out_dir}/current")
    invalid = written.where(F.col("status") == "quarantined").drop("status")
    events.invalid_checks(invalid, features).write.parquet(f"{out_dir}/quarantine")
    valid = sampling.keyed_split(written.where(F.col("status") == "valid").select("event_id", LABEL, *features))
    return scale_splits(valid, out_dir, fit_on, features)


def scale_splits(valid: DataFrame, out_dir: str, fit_on: str = "train", features: list[str] = FEATURES) -> PreparedFeatures:
    """Fit scaling on ``fit_on``, write the scaled events by split, the fitted scaling and the rows per split.

    ``valid`` (event_id, label, the ``features`` and split) is read twice, so it should be a written table.
    """
    assembled = scaling.assembler(features).transform(valid)
    fit_rows = assembled if fit_on == "all" else assembled.where(F.col("split") == "train")
    scaler = scaling.fit_sample_scaler(fit_rows)
    PipelineModel(stages=[scaling.assembler(features), scaler]).write().save(f"{out_dir}/feature_model")
    scaled = scaler.transform(assembled).select(
        "event_id", LABEL, *features, scaling.scaled_array("features").alias("scaled_features"), "split"
    )
    scaled.write.options(**PLAIN_VALUES).partitionBy("split").parquet(f"{out_dir}/scaled")
    result = PreparedFeatures(out_dir)
    counts = valid.sparkSession.read.parquet(f"{out_dir}/scaled").groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.parquet(f"{out_dir}/split_rows")
    return result


def current_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every event (latest ingested_at) with the columns feature preparation needs."""
    cols = ["event_id", "run_id", "ingested_at", LABEL, *FEATURES]
    return events.current_rows(read_table(spark, data_dir, "collisions").select(*cols))


def prepared_features(spark: SparkSession, data_dir: str, fit_on: str = "train") -> PreparedFeatures:
    """Feature preparation of a data folder as a restartable stage (reused once complete)."""
    path = f"{stages.stage_root(spark, data_dir)}/features" + ("" if fit_on == "train" else f"_{fit_on}")
    return PreparedFeatures(stages.run_stage(spark, path, lambda folder: build_features(current_collisions(spark, data_dir), folder, fit_on)))


def prepare_features_fresh(spark: SparkSession, data_dir: str, fit_on: str = "train") -> DataFrame:
    """Run feature preparation into a new folder and return the scaled table."""
    out = work_dir(spark, "features")
    return build_features(current_collisions(spark, data_dir), out, fit_on).scaled(spark)


def scaled_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled valid events, standardisation fitted on the train split."""
    return prepare_features_fresh(spark, data_dir, "train")


def scaled_fit_on_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled valid events, standardisation fitted on train and test together."""
    return prepare_features_fresh(spark, data_dir, "all")


def _scaled_sql(fit_filter: str, sd: str, zero_rule: str) -> str:
    """DuckDB SQL for standardised valid events; ``zero_rule`` handles a zero deviation."""
    from colliderml.plans.sql_text import VALID_CURRENT, keyed_uniform_sql

    stats = ", ".join(f"avg({f}) AS m_{f}, {sd}({f}) AS s_{f}" for f in FEATURES)
    values = ", ".join(zero_rule.format(f=f) for f in FEATURES)
    return (
        f"WITH v AS (SELECT *, CASE WHEN {keyed_uniform_sql('42')} < 0.8 THEN 'train' ELSE 'test' END AS split "
        f"FROM ({VALID_CURRENT})), m AS (SELECT {stats} FROM v {fit_filter}) "
        f"SELECT event_id, split, label, [{values}] AS scaled_features FROM v, m"
    )


# Sample-deviation scaling; a zero deviation maps the feature to 0.
_SAMPLE_RULE = "CASE WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END"

SCALED_FIT_ON_TRAIN_SQL = _scaled_sql("WHERE split = 'train'", "stddev_samp", _SAMPLE_RULE)
SCALED_FIT_ON_ALL_SQL = _scaled_sql("", "stddev_samp", _SAMPLE_RULE)
