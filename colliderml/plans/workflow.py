"""The whole workflow as one restartable job.

Stages, in order: merge deliveries into the curated table, prepare features,
train and compare, export scores. Each stage has its own entry point, runs
only after the previous one finished, publishes its outputs atomically and
leaves a completion marker; a rerun after a stop resumes at the first
unfinished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colliderml.operators.merge import KeyedTable
from colliderml.plans import stages
from colliderml.plans.export import export_test_scores
from colliderml.plans.features import PreparedFeatures, build_features
from colliderml.plans.training import TrainedModels, train_and_compare
from colliderml.sources import read_table, work_dir

STAGES = ("merged", "features", "training", "export")


def merge_deliveries(spark: SparkSession, collisions: DataFrame, table_path: str, batch_id: str,
                     num_buckets: int = 64) -> DataFrame:
    """Upsert a batch of deliveries into the curated table keyed by event_id; return the table."""
    table = KeyedTable(spark, table_path, num_buckets=num_buckets)
    table.upsert(collisions, batch_id)
    return table.read()


def curated_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table after upserting every collisions delivery: the current row of each event."""
    collisions = read_table(spark, data_dir, "collisions")
    path = f"{work_dir(spark, 'curated')}/collisions"
    return merge_deliveries(spark, collisions, path, batch_id=stages.input_fingerprint(spark, data_dir))


def stage_merge(spark: SparkSession, data_dir: str, root: str) -> str:
    """First stage: upsert every collisions delivery into the curated table under ``root``."""
    def build(tmp: str) -> None:
        KeyedTable(spark, f"{tmp}/table").upsert(read_table(spark, data_dir, "collisions"), "all-deliveries")

    return stages.run_stage(spark, f"{root}/merged", build)


def stage_features(spark: SparkSession, root: str) -> PreparedFeatures:
    merged = KeyedTable(spark, f"{stages.published(spark, f'{root}/merged')}/table")
    path = stages.run_stage(spark, f"{root}/features", lambda tmp: build_features(merged.read(), tmp, "train"))
    return PreparedFeatures(path)


def stage_training(spark: SparkSession, root: str, prepared: PreparedFeatures) -> TrainedModels:
    path = stages.run_stage(spark, f"{root}/training", lambda tmp: train_and_compare(spark, prepared, tmp))
    return TrainedModels(path)


def stage_export(spark: SparkSession, root: str, prepared: PreparedFeatures, trained: TrainedModels) -> str:
    def build(tmp: str) -> None:
        export_test_scores(spark, prepared, trained.model_path("boosted_trees"), f"{tmp}/csv")

    return stages.run_stage(spark, f"{root}/export", build)


def run_workflow(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run (or resume) every stage and return the leaderboard of the training stage."""
    root = root or stages.stage_root(spark, data_dir, job="run_all")
    stage_merge(spark, data_dir, root)
    prepared = stage_features(spark, root)
    trained = stage_training(spark, root, prepared)
    stage_export(spark, root, prepared, trained)
    return trained.leaderboard(spark)


def finished_stages(spark: SparkSession, root: str) -> list[str]:
    return [s for s in STAGES if stages.is_done(spark, f"{root}/{s}")]


# The curated table equals the current row of every event.
CURATED_COLLISIONS_SQL = (
    "SELECT * FROM collisions "
    "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1"
)
