"""Exact tie-aware ranks and ROC AUC, computed without a global sort.

A global ``Window.orderBy(score)`` runs in a single task. Instead:

1. count positives, negatives and rows per distinct (group, score): a hash
   aggregation with map-side combine, so heavily tied scores shrink to one
   row each before the shuffle;
2. cut the distinct scores into ordered buckets at approximate quantiles
   (a fixed number of boundaries reaches the driver);
3. total each (group, bucket) and turn the totals into running offsets (a
   table of groups x buckets rows);
4. take running sums inside each (group, bucket), ordered by score, and add
   the offsets.

Every distinct score then knows how many rows, positives and negatives lie
strictly below it, which gives average ranks, the Mann-Whitney AUC and
coarsened ROC curves exactly.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")


def finite_or_zero(c: Column) -> Column:
    """NaN, infinities and null become 0; other values pass through."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(0.0)).otherwise(c)


def score_counts(df: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per (groups, score): rows ``n``, positives ``pos`` (label 1) and negatives ``neg`` (label 0)."""
    lab = F.col(label)
    return df.groupBy(*groups, score).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(lab == 1.0, 1)).alias("pos"),
        F.count(F.when(lab == 0.0, 1)).alias("neg"),
    )


def _num_buckets(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return max(1, int(num_buckets))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def bucketize_scores(counts: DataFrame, score: str, num_buckets: int | None = None, out: str = "_bucket") -> DataFrame:
    """Adds an order-preserving bucket index with roughly equal numbers of distinct scores per bucket."""
    b = _num_buckets(counts, num_buckets)
    if b <= 1:
        return counts.withColumn(out, F.lit(0.0))
    probs = [i / b for i in range(1, b)]
    bounds = counts.approxQuantile(score, probs, 1.0 / (4.0 * b))
    inner = sorted({float(x) for x in bounds if x is not None and not math.isnan(x) and not math.isinf(x)})
    if not inner:
        return counts.withColumn(out, F.lit(0.0))
    splits = [-INF, *inner, INF]
    return Bucketizer(splits=splits, inputCol=score, outputCol=out, handleInvalid="keep").transform(counts)


def ranked_score_counts(counts: DataFrame, groups: list[str], score: str = "score",
                        num_buckets: int | None = None) -> DataFrame:
    """Adds rows_below, pos_below, neg_below and distinct_below to each (groups, score) count row.

    ``counts`` is read three times (quantiles, bucket totals, running sums).
    It is computed once and checkpointed to the shared checkpoint folder: the
    later reads use the written copy, which survives lost executors and holds
    no executor memory even when nearly every score is distinct.
    """
    counts = counts.checkpoint(eager=True)
    bucketed = bucketize_scores(counts, score, num_buckets)
    totals = bucketed.groupBy(*groups, "_bucket").agg(
        F.sum("n").alias("_bn"), F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"),
        F.count(F.lit(1)).alias("_bd"),
    )
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off{c}") for c in ("_bn", "_bpos", "_bneg", "_bd")],
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    joined = bucketed.join(offsets, on=[*groups, "_bucket"], how="inner")
    return joined.select(
        *groups, score, "n", "pos", "neg",
        (F.col("_off_bn") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("rows_below"),
        (F.col("_off_bpos") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("_off_bneg") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
        (F.col("_off_bd") + F.coalesce(F.count(F.lit(1)).over(inside), F.lit(0))).alias("distinct_below"),
    )


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def auc_from_ranked(ranked: DataFrame, groups: list[str]) -> DataFrame:
    """positives, negatives and the exact tie-aware AUC per group (null unless both classes occur).

    AUC = sum over scores of pos * (2 * neg_below + neg) / (2 * n1 * n0), the
    share of (positive, negative) pairs ordered correctly with ties counting
    one half; accumulated in exact decimal arithmetic.
    """
    agg = ranked.groupBy(*groups).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(_exact(F.col("pos")) * _exact(F.lit(2) * F.col("neg_below") + F.col("neg"))).alias("_num"),
    )
    n1, n0 = F.col("positives"), F.col("negatives")
    pairs = F.lit(2.0) * n1.cast("double") * n0.cast("double")
    auc = F.when((n1 > 0) & (n0 > 0), F.col("_num").cast("double") / pairs)
    return agg.select(*groups, "positives", "negatives", auc.alias("auc"))


def exact_auc(df: DataFrame, groups: list[str], score: str = "score", label: str = "label",
              num_buckets: int | None = None) -> DataFrame:
    """Exact tie-aware ROC AUC per group from rows carrying a score and a 0/1 label."""
    ranked = ranked_score_counts(score_counts(df, groups, score, label), groups, score, num_buckets)
    return auc_from_ranked(ranked, groups)


def average_ranks(df: DataFrame, groups: list[str], score: str = "score", label: str = "label",
                  num_buckets: int | None = None, out: str = "avg_rank") -> DataFrame:
    """Every row with its 1-based ascending rank within its group; ties share the mean of their ranks.

    The rank of a distinct score is rows_below + (ties + 1) / 2; rows get it
    through an equi-join on (groups, score). A score shared by a huge number of
    rows is one row on the ranked side, and adaptive execution splits the
    large side of such a skewed join key.
    """
    ranked = ranked_score_counts(score_counts(df, groups, score, label), groups, score, num_buckets)
    ranks = ranked.select(*groups, score, (F.col("rows_below") + (F.col("n") + F.lit(1)) / F.lit(2.0)).alias(out))
    return df.join(ranks, on=[*groups, score], how="inner")


def binned_auc(df: DataFrame, groups: list[str], score: str = "score", label: str = "label",
               num_bins: int = 1000, num_buckets: int | None = None) -> DataFrame:
    """Trapezoid ROC AUC per group on a curve coarsened to at most ``num_bins`` points.

    Consecutive distinct scores are grouped into bins of about equal numbers of
    rows, so a score that many rows share has a bin of its own; with no more than ``num_bins`` distinct scores every bin
    holds one score and the value is exact. ``num_bins <= 0`` means no
    coarsening (the exact AUC). Null for a group missing a class.
    """
    if num_bins <= 0:
        return exact_auc(df, groups, score, label, num_buckets).select(*groups, "auc")
    ranked = ranked_score_counts(score_counts(df, groups, score, label), groups, score, num_buckets)
    per_group = ranked.groupBy(*groups).agg(F.count(F.lit(1)).alias("_nd"), F.sum("n").alias("_rows"))
    nd = F.col("_nd")
    bin_ = F.when(nd > F.lit(num_bins), F.floor(F.col("rows_below") * F.lit(num_bins) / F.col("_rows"))).otherwise(
        F.col("distinct_below")
    )
    bins = (
        ranked.join(per_group, on=groups, how="inner")
        .groupBy(*groups, bin_.alias("_bin"))
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    below = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return auc_from_ranked(bins, groups).select(*groups, "auc")
