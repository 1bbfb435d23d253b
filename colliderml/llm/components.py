"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): columns node and component.

    In every round a node takes the smallest label among its neighbours', then its label's own label, which halves
    the way to the smallest node. Each round is written under ``folder``, so a lost executor costs one round.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    both = stored(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "round-0")
    number, changed = 0, True
    while changed:
        number += 1
        near = both.join(labels.withColumnsRenamed({"node": "b", "component": "near"}), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        further = step.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = stored(step.join(further, "component").select("node", "before", F.least("component", "further").alias("component")), f"round-{number}")
        changed = not labels.where("component < before").isEmpty()
        labels = labels.drop("before")
    return labels
