"""Preparing stored model scores for evaluation.

A score table holds one row per (event, model) with the raw score vector, the
class probabilities and the predicted class. Re-sent scoring rows are exact
copies, so a table is reduced to one row per (event_id, model_name) after
projecting the few columns a report needs: the dedup then shuffles narrow
fixed-width rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colliderml.functions import valid_label
from colliderml.operators.ranking import finite_or_zero

KEY = ["event_id", "model_name"]


def distinct_scores(scores: DataFrame, *cols) -> DataFrame:
    """One row per (event_id, model_name) carrying the given columns (names or aliased expressions)."""
    return scores.select(*KEY, *cols).dropDuplicates(KEY)


def evaluation_rows(scores: DataFrame, *extra) -> DataFrame:
    """Distinct scored rows with a 0/1 label: event_id, model_name, label, prediction, score.

    ``score`` is element 1 of the raw score vector with NaN and infinities
    replaced by 0.
    Copies of a row share their label, so the label filter runs before the
    dedup and the shuffle carries only rows that will be evaluated.
    """
    score = finite_or_zero(F.get(F.col("raw_prediction"), 1)).alias("score")
    return distinct_scores(scores.where(valid_label("label")), "label", "prediction", score, *extra)


def class1_probability(col: str = "probability") -> F.Column:
    return F.get(F.col(col), 1)
