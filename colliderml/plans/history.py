"""Every version of each event with the time it was current, so that earlier training data can be reproduced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colliderml.functions import NUMERIC_COLUMNS
from colliderml.sources import read_table, work_dir

VALUES = ["run_id", "recorded_at", *NUMERIC_COLUMNS]


def event_versions(collisions: DataFrame) -> DataFrame:
    """One row per version: its number, validity, the columns changed since the version before, and its values.

    Deliveries equal in event_id and ingested_at are copies and form one version; copies are reduced before the
    shuffle. Null equals null, NaN equals NaN and 0 equals -0. A version that changes nothing is kept.
    """
    values = F.struct(*VALUES)
    distinct = collisions.groupBy("event_id", "ingested_at").agg(F.max(values).alias("own"))
    order = Window.partitionBy("event_id").orderBy("ingested_at")
    ordered = distinct.select(
        "event_id", F.row_number().over(order).alias("version"), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(order).alias("valid_to"), "own", F.lag("own").over(order).alias("last"),
    )
    changed = F.array_compact(F.array(*(F.when(~F.col("own")[c].eqNullSafe(F.col("last")[c]), F.lit(c)) for c in VALUES)))
    none = F.array().cast("array<string>")
    return ordered.select("event_id", "version", "valid_from", "valid_to", F.when(F.col("version") > 1, changed).otherwise(none).alias("changed_columns"), "own.*")


def versions_at(history: DataFrame, time: Column) -> DataFrame:
    """The versions that were current at a time."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all events as a table and return it."""
    path = f"{work_dir(spark, 'history')}/events"
    event_versions(read_table(spark, data_dir, "collisions")).write.parquet(path)
    return spark.read.parquet(path)


_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VALUES)

EVENT_HISTORY_SQL = f"""
WITH versions AS (SELECT * FROM collisions QUALIFY row_number() OVER (PARTITION BY event_id, ingested_at) = 1)
SELECT event_id, (row_number() OVER w)::INTEGER AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN []::VARCHAR[] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed_columns,
       {", ".join(VALUES)}
FROM versions WINDOW w AS (PARTITION BY event_id ORDER BY ingested_at)
"""
