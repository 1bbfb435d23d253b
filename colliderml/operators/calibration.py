"""Calibration curves: the non-decreasing function of a score that lies closest to the observed labels.

The curve is found by pooling neighbours whose signal rate does not rise. Pooling may be done in any order, so every
range of scores is pooled on its own first, and only the steps left are pooled again for each model. Their rates rise
strictly and are fractions of whole numbers, so n rows leave at most about n^(2/3) steps, and usually far fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colliderml.operators.ranking import bucketize_scores

STEP = pa.schema([
    ("model_name", pa.string()), ("min_score", pa.float64()), ("max_score", pa.float64()), ("events", pa.int64()), ("positives", pa.int64()),
])


def pool(steps: Iterator[tuple]) -> Iterator[tuple]:
    """Pool (model_name, min_score, max_score, events, positives), sorted by model and score, until rates rise strictly."""
    open_steps: list[tuple] = []
    for step in steps:
        if open_steps and open_steps[-1][0] != step[0]:
            yield from open_steps
            open_steps = []
        while open_steps and open_steps[-1][4] * step[3] >= step[4] * open_steps[-1][3]:
            model, low, _, events, positives = open_steps.pop()
            step = (model, low, step[2], events + step[3], positives + step[4])
        open_steps.append(step)
    yield from open_steps


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = list(pool(row for batch in batches for row in zip(*batch.to_pydict().values(), strict=True)))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), STEP, strict=True)], schema=STEP)


def calibration_curve(counts: DataFrame) -> DataFrame:
    """The steps of each model's curve from its rows ``n`` and positives ``pos`` per distinct score."""
    ddl = "model_name string, min_score double, max_score double, events bigint, positives bigint"
    steps = counts.select("model_name", F.col("score").alias("min_score"), F.col("score").alias("max_score"), F.col("n").alias("events"), F.col("pos").alias("positives"))
    order = ["model_name", "min_score"]
    pooled = steps.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pool_batches, ddl)
    whole = pooled.repartition("model_name").sortWithinPartitions(*order).mapInArrow(_pool_batches, ddl)
    return whole.withColumn("probability", F.col("positives") / F.col("events"))


def calibrated_scores(counts: DataFrame, curve: DataFrame) -> DataFrame:
    """The curve's value at every distinct score: model_name, score and probability.

    As the curve never falls, its value at a score is the highest of all steps that start at or before it. Scores are
    cut into ranges, and each range learns the highest value of those before it.
    """
    starts = curve.select("model_name", F.col("min_score").alias("score"), "probability")
    asked = counts.select("model_name", "score", F.lit(None).cast("double").alias("probability"))
    cut = bucketize_scores(starts.unionByName(asked), "score")
    earlier = Window.partitionBy("model_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = cut.groupBy("model_name", "_bucket").agg(F.max("probability").alias("top"))
    before = ranges.select("model_name", "_bucket", F.max("top").over(earlier).alias("before"))
    inside = Window.partitionBy("model_name", "_bucket").orderBy("score")  # scores equal to a start see it
    valued = cut.withColumn("value", F.max("probability").over(inside)).where("probability IS NULL").join(before, ["model_name", "_bucket"])
    return valued.select("model_name", "score", F.greatest("value", "before").alias("probability"))
