"""Current versions of events, validity and quarantine.

An event may be delivered several times: exact repeats and later corrections.
Its current row is the delivery with the greatest ``ingested_at``; deliveries
equal in (event_id, ingested_at) are identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, FLOAT32_MAX, LABEL, count_features, valid_event


def current_rows(df: DataFrame, key: str = "event_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: its row with the greatest ``order``.

    Planned as one aggregation of ``max(struct(order, ...))`` with a map-side
    partial step, so every map task first reduces its own deliveries of an
    event to one row before the shuffle: a hot event with millions of re-sent
    copies costs one row per task, not a skewed reducer. Rows tied on ``order``
    are identical copies, so which one wins does not matter. Select only the
    columns you need first; the scan is pruned to them.
    """
    others = [c for c in df.columns if c not in (key, order)]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, "_latest.*").select(*df.columns)


def valid_current_events(collisions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current rows that pass :func:`valid_event`: event_id, label, f1..f28 and ``extra`` columns."""
    cols = ["event_id", "ingested_at", *extra, LABEL, *FEATURES]
    cur = current_rows(collisions.select(*dict.fromkeys(cols)))
    return cur.where(valid_event()).select("event_id", *extra, LABEL, *FEATURES)


def valid_current_labels(collisions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """event_id, ``extra`` columns and label of the current rows that pass :func:`valid_event`.

    For uses that need no feature values: each delivery is judged where it is
    read, so the shuffle on event_id carries one flag instead of 28 features.
    """
    judged = collisions.select("event_id", "ingested_at", *extra, LABEL, valid_event().alias("_valid"))
    return current_rows(judged).where("_valid").select("event_id", *extra, LABEL)


def failed_checks(features: list[str] = FEATURES) -> Column:
    """A row's failed validity checks, as an array of (reason, bad_features).

    Reasons: label_null, label_out_of_domain, feature_null, feature_nan,
    feature_infinite and feature_overflow (finite but beyond single precision).
    ``bad_features`` counts the features failing that check (0 for label reasons).
    A row passing every check is exactly a :func:`valid_event` row.
    """
    label = F.col(LABEL)
    inf = F.lit(float("inf"))
    counts = {
        "feature_null": count_features(lambda x: x.isNull(), features),
        "feature_nan": count_features(lambda x: F.isnan(x), features),
        "feature_infinite": count_features(lambda x: F.abs(x) == inf, features),
        "feature_overflow": count_features(
            lambda x: ~F.isnan(x) & (F.abs(x) != inf) & (F.abs(x) > F.lit(FLOAT32_MAX)), features
        ),
    }
    checks = [
        F.when(label.isNull(), F.struct(F.lit("label_null").alias("reason"), F.lit(0).alias("bad_features"))),
        F.when(
            label.isNotNull() & ~label.isin(0.0, 1.0),
            F.struct(F.lit("label_out_of_domain").alias("reason"), F.lit(0).alias("bad_features")),
        ),
    ] + [
        F.when(n > 0, F.struct(F.lit(reason).alias("reason"), n.alias("bad_features")))
        for reason, n in counts.items()
    ]
    return F.filter(F.array(*checks), lambda s: s.isNotNull())


def _one_row_per_check(cur: DataFrame, failed: Column) -> DataFrame:
    keys = ["event_id", "run_id", "ingested_at"]
    return cur.select(*keys, F.explode(failed).alias("check")).select(*keys, "check.reason", "check.bad_features")


def invalid_checks(cur: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per failed check of current rows (event_id, run_id, ingested_at, label, f1..f28)."""
    return _one_row_per_check(cur, failed_checks(features))


def invalid_event_report(collisions: DataFrame) -> DataFrame:
    """Every current event that fails a validity check, one row per failed check.

    Deliveries are checked before the latest of each event is found, so only
    the short list of failed checks is shuffled.
    """
    checked = collisions.select("event_id", "run_id", "ingested_at", failed_checks().alias("failed"))
    return _one_row_per_check(current_rows(checked), F.col("failed"))


def clean_feature_arrays(collisions: DataFrame) -> DataFrame:
    """Each current event's label truncated to int and its cleaned single-precision features."""
    from colliderml.functions import clean_feature_array

    cur = current_rows(collisions.select("event_id", "ingested_at", LABEL, *FEATURES))
    label_int = F.when(F.isnan(LABEL), F.lit(None)).otherwise(F.expr("try_cast(label as int)"))
    return cur.select("event_id", label_int.cast("int").alias("label_int"), clean_feature_array().alias("x"))
