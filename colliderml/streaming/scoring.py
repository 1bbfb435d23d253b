"""Scoring collisions deliveries as they arrive, keeping the latest score per event."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, valid_event
from colliderml.operators import modeling
from colliderml.operators.merge import KeyedTable
from colliderml.sources import storage, work_dir


def score_stream(spark: SparkSession, source: str, model_path: str, table: str, checkpoint: str,
                 files_per_batch: int | None = None, num_buckets: int = 64):
    """Score each valid delivery with a saved model (scaling included) and upsert per event.

    The upsert keeps, per event, the score of its delivery with the greatest
    ingested_at. Each epoch is applied under its epoch id, so a replay after a
    restart changes nothing.
    """
    model = modeling.load_model(model_path)
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(storage.stream_source_path(spark, source))
    valid = stream.where(valid_event()).select("event_id", "ingested_at", *FEATURES)
    p1 = vector_to_array(F.col("probability"))[1]
    scored = model.transform(valid).select(
        "event_id", "ingested_at", F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        p1.alias("prob_class1"),
    )
    target = KeyedTable(spark, table, num_buckets=num_buckets)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        target.upsert(batch, f"epoch-{epoch_id}")

    query = (
        scored.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def streamed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest boosted-tree score per event over collisions read as a stream."""
    from colliderml.plans.training import trained_models

    trained = trained_models(spark, data_dir)
    out = work_dir(spark, "stream_score")
    score_stream(spark, f"{data_dir.rstrip('/')}/collisions.parquet", trained.model_path("boosted_trees"),
                 f"{out}/table", f"{out}/checkpoint")
    return KeyedTable(spark, f"{out}/table").read()
