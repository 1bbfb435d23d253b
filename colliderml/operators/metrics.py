"""Prediction metrics from (label, prediction) pairs, and checks on stored scores.

All metrics come from one aggregation of confusion counts per group, so a
table is scored once and every metric derives from the same counts.
For class c: n_c true rows, P_c = TP_c / predicted_c (0 if never predicted),
R_c = TP_c / n_c, F_c their harmonic mean (0 if both are 0); weighted values
sum (n_c / N) times the class value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, groups: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per observed (groups, label, prediction); pairs that never occur are absent."""
    return df.groupBy(*groups, label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def classification_metrics(df: DataFrame, groups: list[str], label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """rows, accuracy, weighted precision/recall/F1 over classes 0 and 1, and positive-class F1."""
    lab, pred = F.col(label), F.col(prediction)
    counts = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lab == pred, 1)).alias("_correct"),
        F.count(F.when(lab == 1.0, 1)).alias("_n1"),
        F.count(F.when(lab == 0.0, 1)).alias("_n0"),
        F.count(F.when(pred == 1.0, 1)).alias("_p1"),
        F.count(F.when(pred == 0.0, 1)).alias("_p0"),
        F.count(F.when((lab == 1.0) & (pred == 1.0), 1)).alias("_tp1"),
        F.count(F.when((lab == 0.0) & (pred == 0.0), 1)).alias("_tp0"),
    )
    n = F.col("rows")
    per_class = {}
    for c in ("0", "1"):
        tp, nc, pc = F.col(f"_tp{c}"), F.col(f"_n{c}"), F.col(f"_p{c}")
        p, r = _ratio(tp, pc), _ratio(tp, nc)
        f = F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))
        per_class[c] = (nc, p, r, f)

    def weighted(i: int) -> Column:
        return sum((_ratio(nc, n) * vals[i] for nc, *vals in per_class.values()), F.lit(0.0))

    tp1 = F.col("_tp1")
    fp1 = F.col("_p1") - tp1
    fn1 = F.col("_n1") - tp1
    denom = F.lit(2) * tp1 + fp1 + fn1
    return counts.select(
        *groups,
        "rows",
        _ratio(F.col("_correct"), n).alias("accuracy"),
        weighted(0).alias("weighted_precision"),
        weighted(1).alias("weighted_recall"),
        weighted(2).alias("weighted_f1"),
        _ratio(F.lit(2) * tp1, denom).alias("positive_f1"),
    )


def leaderboard(summary: DataFrame, by: str, name: str, position: str = "position") -> DataFrame:
    """Adds a 1-based position by ``by`` descending (nulls last), then ``name`` ascending.

    The summary holds one row per model, so the single-partition window is on a
    handful of rows.
    """
    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col(name).asc())
    return summary.withColumn(position, F.row_number().over(w))


def top_per_group(df: DataFrame, groups: list[str], order: list[Column], n: int = 10,
                  position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= n`` is planned with a window group limit that keeps only
    the top ``n`` per group inside each map task before the shuffle, so a huge
    group never lands whole on one reducer.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def probability_buckets(p: Column, buckets: int = 10) -> Column:
    """floor(buckets * p), with p = 1.0 put in the last bucket."""
    raw = F.floor(F.lit(float(buckets)) * p).cast("int")
    return F.when(p == F.lit(1.0), F.lit(buckets - 1)).otherwise(raw)


def score_problems(raw: str = "raw_prediction", prob: str = "probability", prediction: str = "prediction",
                   tolerance: float = 1e-9) -> Column:
    """Array of failed checks for a scored row: bad_length, bad_probability, prediction_mismatch."""
    r, p = F.col(raw), F.col(prob)
    bad_length = (F.size(r) != 2) | (F.size(p) != 2)
    bad_element = F.exists(p, lambda x: x.isNull() | F.isnan(x) | (x < 0.0) | (x > 1.0))
    total = F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x)
    bad_probability = bad_element | (F.abs(total - F.lit(1.0)) > F.lit(tolerance))
    p1 = F.get(p, 1)
    expected = F.when(p1.isNotNull() & ~F.isnan(p1) & (p1 > 0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    mismatch = ~F.col(prediction).eqNullSafe(expected)
    checks = [
        F.when(bad_length, F.lit("bad_length")),
        F.when(F.coalesce(bad_probability, F.lit(True)), F.lit("bad_probability")),
        F.when(mismatch, F.lit("prediction_mismatch")),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())
