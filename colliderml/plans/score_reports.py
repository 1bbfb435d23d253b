"""Reports over stored model scores: confusion counts, exact and binned AUC, ranks, metrics.

Each function takes (spark, data_dir) and reads ``model_scores`` (and, for
per-run AUC, ``collisions``). Scoring rows re-sent by a retry are exact
copies and count once; rows whose label is not 0 or 1 are left out of the
evaluation reports. A row's score is element 1 of its raw score vector with
NaN and infinities replaced by 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colliderml.functions import utc_date
from colliderml.operators import events, metrics, ranking, scores
from colliderml.plans.sql_text import CURRENT_ROWS
from colliderml.sources import read_table

GROUP = ["model_name"]

# Distinct evaluation rows in DuckDB: one per (event_id, model_name), label 0 or 1, cleaned score.
EVALUATION_ROWS_SQL_TEXT = """
SELECT event_id, model_name, label, prediction,
       CASE WHEN raw_prediction[2] IS NULL OR isnan(raw_prediction[2]) OR isinf(raw_prediction[2])
            THEN 0.0 ELSE raw_prediction[2] END AS score
FROM (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY event_id, model_name) = 1)
WHERE label IN (0, 1)
"""


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _evaluation_rows(spark: SparkSession, data_dir: str, *extra) -> DataFrame:
    return scores.evaluation_rows(_scores(spark, data_dir), *extra)


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per model and observed (label, prediction) pair."""
    return metrics.confusion_matrix(_evaluation_rows(spark, data_dir), GROUP)


SCORE_CONFUSION_MATRIX_SQL = f"""
SELECT model_name, label, prediction, count(*)::BIGINT AS rows FROM ({EVALUATION_ROWS_SQL_TEXT}) GROUP BY ALL
"""


def score_exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives, negatives and exact tie-aware ROC AUC per model."""
    return ranking.exact_auc(_evaluation_rows(spark, data_dir), GROUP)


# Average ranks in DuckDB: rank() gives the first position of a tie group; add (ties - 1) / 2.
_RANKED_SQL = f"""
SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
          + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2.0 AS avg_rank
FROM ({EVALUATION_ROWS_SQL_TEXT})
"""

SCORE_EXACT_AUC_SQL = f"""
SELECT model_name,
       count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
         (sum(avg_rank) FILTER (WHERE label = 1)
          - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
         / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS auc
FROM ({_RANKED_SQL}) GROUP BY model_name
"""


def score_binned_auc(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC per model on a curve coarsened to at most 1000 points."""
    return ranking.binned_auc(_evaluation_rows(spark, data_dir), GROUP, num_bins=num_bins)


def score_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored event with its average (tie-sharing) ascending rank within its model."""
    rows = _evaluation_rows(spark, data_dir).select("model_name", "event_id", "score", "label")
    return ranking.average_ranks(rows, GROUP).select("model_name", "event_id", "score", "avg_rank")


SCORE_AVERAGE_RANK_SQL = f"SELECT model_name, event_id, score, avg_rank FROM ({_RANKED_SQL})"


def score_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision/recall/F1 and positive-class F1 per model."""
    return metrics.classification_metrics(_evaluation_rows(spark, data_dir), GROUP)


_METRIC_COUNTS_SQL = f"""
SELECT model_name, count(*) AS n,
       count(*) FILTER (WHERE label = prediction) AS correct,
       count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0,
       count(*) FILTER (WHERE prediction = 1) AS p1, count(*) FILTER (WHERE prediction = 0) AS p0,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0
FROM ({EVALUATION_ROWS_SQL_TEXT}) GROUP BY model_name
"""

_PER_CLASS_SQL = f"""
SELECT *,
  CASE WHEN p0 > 0 THEN tp0 / p0 ELSE 0 END AS prec0, CASE WHEN n0 > 0 THEN tp0 / n0 ELSE 0 END AS rec0,
  CASE WHEN p1 > 0 THEN tp1 / p1 ELSE 0 END AS prec1, CASE WHEN n1 > 0 THEN tp1 / n1 ELSE 0 END AS rec1
FROM ({_METRIC_COUNTS_SQL})
"""

_METRICS_SQL = f"""
SELECT model_name, n::BIGINT AS rows, correct / n AS accuracy,
  (n0 / n) * prec0 + (n1 / n) * prec1 AS weighted_precision,
  (n0 / n) * rec0 + (n1 / n) * rec1 AS weighted_recall,
  (n0 / n) * (CASE WHEN prec0 + rec0 > 0 THEN 2 * prec0 * rec0 / (prec0 + rec0) ELSE 0 END)
  + (n1 / n) * (CASE WHEN prec1 + rec1 > 0 THEN 2 * prec1 * rec1 / (prec1 + rec1) ELSE 0 END) AS weighted_f1,
  CASE WHEN 2 * tp1 + (p1 - tp1) + (n1 - tp1) > 0
       THEN 2 * tp1 / (2 * tp1 + (p1 - tp1) + (n1 - tp1)) ELSE 0 END AS positive_f1
FROM ({_PER_CLASS_SQL})
"""

SCORE_CLASSIFICATION_METRICS_SQL = _METRICS_SQL


def score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model with exact AUC and four prediction metrics, positioned by AUC.

    The two metric families read the distinct scored rows separately rather
    than holding them cached for the rest of the session.
    """
    rows = _evaluation_rows(spark, data_dir)
    auc = ranking.exact_auc(rows, GROUP).select("model_name", F.col("auc").alias("roc_auc"))
    m = metrics.classification_metrics(rows, GROUP).select(
        "model_name", "accuracy", F.col("weighted_f1").alias("f1"),
        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
    )
    summary = m.join(auc, on="model_name", how="left")
    board = metrics.leaderboard(summary, by="roc_auc", name="model_name")
    return board.select("position", "model_name", "roc_auc", "accuracy", "f1", "precision", "recall")


SCORE_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY a.auc DESC NULLS LAST, m.model_name) AS INTEGER) AS position,
       m.model_name, a.auc AS roc_auc, m.accuracy, m.weighted_f1 AS f1,
       m.weighted_precision AS precision, m.weighted_recall AS recall
FROM ({_METRICS_SQL}) m LEFT JOIN ({SCORE_EXACT_AUC_SQL}) a USING (model_name)
"""


def score_top_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per model, the ``n`` events with the highest class-1 probability (ties to smaller event_id).

    Copies of a row tie exactly, so the first ``n`` ranks hold all copies of the
    first ``n`` events, and only these few rows need removing copies.
    """
    p1 = scores.class1_probability()
    rows = _scores(spark, data_dir).select("event_id", *GROUP, p1.alias("prob_class1"), "label").where("prob_class1 is not null and not isnan(prob_class1)")
    order = [F.col("prob_class1").desc(), F.col("event_id").asc()]
    first = rows.withColumn("_rank", F.dense_rank().over(Window.partitionBy(*GROUP).orderBy(*order))).where(F.col("_rank") <= n)
    top = metrics.top_per_group(scores.distinct_scores(first, "prob_class1", "label"), GROUP, order, n)
    return top.select("model_name", F.col("position").cast("int"), "event_id", "prob_class1", "label")


SCORE_TOP_EVENTS_SQL = """
SELECT model_name, CAST(position AS INTEGER) AS position, event_id, prob_class1, label FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY prob_class1 DESC, event_id) AS position
  FROM (SELECT event_id, model_name, probability[2] AS prob_class1, label
        FROM (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY event_id, model_name) = 1))
  WHERE prob_class1 IS NOT NULL AND NOT isnan(prob_class1))
WHERE position <= 10
"""


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC and mean class-1 probability per model and recording day, to see whether quality changes over time.

    The day is the UTC date of each event's current collisions row; probabilities that are missing or not finite are
    left out of the mean.
    """
    groups = ["model_name", "day"]
    days = events.current_rows(
        read_table(spark, data_dir, "collisions").select("event_id", "ingested_at", "recorded_at")
    ).select("event_id", utc_date("recorded_at").alias("day"))
    p1 = scores.class1_probability()
    finite = F.when(~F.isnan(p1) & (F.abs(p1) != F.lit(float("inf"))), p1)
    rows = _evaluation_rows(spark, data_dir, finite.alias("p1")).join(days, "event_id")
    means = rows.groupBy(*groups).agg(F.avg("p1").alias("mean_prob_class1"))
    return ranking.exact_auc(rows, groups).join(means, groups)


def score_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per model and data-taking run (run from each event's current collisions row)."""
    runs = events.current_rows(
        read_table(spark, data_dir, "collisions").select("event_id", "ingested_at", "run_id")
    ).select("event_id", "run_id")
    rows = _evaluation_rows(spark, data_dir).join(runs, on="event_id", how="inner")
    return ranking.exact_auc(rows, ["model_name", "run_id"])


SCORE_AUC_BY_RUN_SQL = f"""
WITH rows AS (
  SELECT e.*, c.run_id FROM ({EVALUATION_ROWS_SQL_TEXT}) e JOIN ({CURRENT_ROWS}) c USING (event_id)
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_name, run_id ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, run_id, score) - 1) / 2.0 AS avg_rank
  FROM rows
)
SELECT model_name, run_id,
       count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
         (sum(avg_rank) FILTER (WHERE label = 1)
          - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
         / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS auc
FROM ranked GROUP BY model_name, run_id
"""


def score_probability_histogram(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Rows per model, true class and tenth of class-1 probability."""
    rows = _evaluation_rows(spark, data_dir, scores.class1_probability().alias("p1"))
    rows = rows.where(F.col("p1").isNotNull() & ~F.isnan("p1"))
    return rows.groupBy("model_name", "label", metrics.probability_buckets(F.col("p1"), buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )


SCORE_PROBABILITY_HISTOGRAM_SQL = """
SELECT model_name, label,
       CAST(CASE WHEN p1 = 1.0 THEN 9 ELSE floor(10 * p1) END AS INTEGER) AS bucket, count(*)::BIGINT AS rows
FROM (SELECT event_id, model_name, label, probability[2] AS p1
      FROM (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY event_id, model_name) = 1))
WHERE label IN (0, 1) AND p1 IS NOT NULL AND NOT isnan(p1)
GROUP BY ALL
"""


def score_consistency_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows failing a check: bad array length, improper probabilities, prediction mismatch."""
    rows = scores.distinct_scores(_scores(spark, data_dir), "raw_prediction", "probability", "prediction")
    return rows.select("event_id", "model_name", F.explode(metrics.score_problems()).alias("problem"))


def score_calibration(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Per model and tenth of class-1 probability: rows, mean predicted probability and observed signal rate.

    A calibrated model has signal_rate close to mean_probability in every bucket.
    """
    rows = _evaluation_rows(spark, data_dir, scores.class1_probability().alias("p1"))
    rows = rows.where(F.col("p1").isNotNull() & ~F.isnan("p1"))
    return rows.groupBy("model_name", metrics.probability_buckets(F.col("p1"), buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("p1").alias("mean_probability"), F.avg("label").alias("signal_rate")
    )


SCORE_CALIBRATION_SQL = """
SELECT model_name, CAST(CASE WHEN p1 = 1.0 THEN 9 ELSE floor(10 * p1) END AS INTEGER) AS bucket,
       count(*)::BIGINT AS rows, avg(p1) AS mean_probability, avg(label) AS signal_rate
FROM (SELECT event_id, model_name, label, probability[2] AS p1
      FROM (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY event_id, model_name) = 1))
WHERE label IN (0, 1) AND p1 IS NOT NULL AND NOT isnan(p1)
GROUP BY ALL
"""


SCORE_CONSISTENCY_PROBLEMS_SQL = """
WITH r AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY event_id, model_name) = 1)
SELECT event_id, model_name, 'bad_length' AS problem FROM r WHERE len(raw_prediction) <> 2 OR len(probability) <> 2
UNION ALL
SELECT event_id, model_name, 'bad_probability' FROM r
WHERE len(list_filter(probability, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)) > 0
   OR abs(list_sum(probability) - 1) > 1e-9
UNION ALL
SELECT event_id, model_name, 'prediction_mismatch' FROM r
WHERE prediction IS DISTINCT FROM (CASE WHEN probability[2] IS NOT NULL AND NOT isnan(probability[2])
                                        AND probability[2] > 0.5 THEN 1.0 ELSE 0.0 END)
"""
