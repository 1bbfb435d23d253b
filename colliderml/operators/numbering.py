"""Numbering the rows of a table from 0 without a gap and without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in the lower bits


def numbered(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` under ``folder`` and return them with ``number``, counted on from partition to partition.

    The order is that of the partitions and within them, so a range-partitioned and sorted table keeps its order.
    """
    rows.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    written = rows.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_place", PLACE_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each partition
    offsets = written.groupBy("_part").agg(F.count("*").alias("_rows")).select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return written.join(offsets, "_part").withColumn("number", F.col("_offset") + place).drop("_place", "_part", "_offset")
