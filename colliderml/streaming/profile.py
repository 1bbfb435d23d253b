"""Running class counts and incomplete-row counts over a stream of collisions deliveries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, LABEL
from colliderml.sources import storage, work_dir


def profile_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None):
    """Keep per-label row counts and rows with a null feature over every delivery in ``source``.

    The running counts live in the streaming state of the checkpoint; each
    epoch writes the complete result to a new folder named after the epoch, so
    a replayed epoch writes the same counts again and nothing is counted twice.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(storage.stream_source_path(spark, source))
    any_null = F.greatest(*[F.col(f).isNull() for f in FEATURES])
    counts = stream.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(any_null, 1)).alias("rows_with_null_feature")
    )

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.parquet(f"{out}/epoch={epoch_id:012d}-{uuid.uuid4().hex[:12]}")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_profile(spark: SparkSession, out: str) -> DataFrame:
    """The counts written by the latest finished epoch."""
    epochs = [d for d in storage.list_dirs(spark, out) if d.startswith("epoch=")]
    done = [d for d in epochs if storage.exists(spark, f"{out}/{d}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], f"{LABEL} double, rows bigint, rows_with_null_feature bigint")
    latest = max(done, key=lambda d: d.split("=", 1)[1].split("-", 1)[0])
    return spark.read.parquet(f"{out}/{latest}")


def streamed_collision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: deliveries and deliveries with a null feature, counted over collisions read as a stream."""
    out = work_dir(spark, "stream_profile")
    profile_stream(spark, f"{data_dir.rstrip('/')}/collisions.parquet", f"{out}/result", f"{out}/checkpoint")
    return latest_profile(spark, f"{out}/result")


# The streamed counts equal the batch counts over every delivery.
STREAMED_COLLISION_PROFILE_SQL = (
    "SELECT label, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "
    + " OR ".join(f"{f} IS NULL" for f in FEATURES)
    + ")::BIGINT AS rows_with_null_feature FROM collisions GROUP BY label"
)
