"""Deeper looks at models: paired AUC tests, ROC curves, permutation importance and training month by month."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, LABEL, utc_date
from colliderml.operators import events, modeling, ranking, scaling
from colliderml.operators.numbering import numbered
from colliderml.operators.scores import evaluation_rows
from colliderml.plans.features import prepared_features
from colliderml.plans.training import trained_models
from colliderml.sources import read_table, work_dir

PAIR = ["model_a", "model_b"]


def compare_aucs(scores: DataFrame) -> DataFrame:
    """For each pair of models, whether their AUCs differ by more than chance on the events both scored.

    An event's placement is the share of the other class that it is ranked above (or, for class 0, below); a model's
    AUC is the mean placement of class 1. As both models place the same events, the variance of the difference of
    placements gives the standard error of the difference of AUCs. Placements come from counts per distinct score, and
    variances from partial ones, so no task holds a class.
    """
    own = F.struct("model_name", (F.col("score") + F.lit(0.0)).alias("score"))
    scored = evaluation_rows(scores).groupBy("event_id", LABEL).agg(F.array_sort(F.collect_list(own)).alias("models"))

    def pairs_with(a, i):
        later = F.slice("models", i + 2, F.size("models"))
        return F.transform(later, lambda b: F.struct(a["model_name"].alias("model_a"), b["model_name"].alias("model_b"), a["score"].alias("score_a"), b["score"].alias("score_b")))

    pairs = scored.select(LABEL, F.explode(F.flatten(F.transform("models", pairs_with))).alias("pair")).select(LABEL, "pair.*").checkpoint()
    sides = pairs.select(*PAIR, LABEL, F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"score_{side}").alias("score")) for side in "ab"))).alias("one"))
    groups = [*PAIR, "side"]
    ranked = ranking.ranked_score_counts(ranking.score_counts(sides.select(*PAIR, LABEL, "one.*"), groups), groups).checkpoint()
    placed = pairs.join(pairs.groupBy(*PAIR).agg(F.count_if(F.col(LABEL) == 1).alias("n1"), F.count_if(F.col(LABEL) == 0).alias("n0")), PAIR)
    for side in "ab":
        below = ranked.where(F.col("side") == side).select(
            *PAIR, F.col("score").alias(f"score_{side}"), (F.col("neg_below") + F.col("neg") / 2).alias("zeros"), (F.col("pos_below") + F.col("pos") / 2).alias("ones"),
        )
        placement = F.when(F.col(LABEL) == 1, F.try_divide("zeros", "n0")).otherwise(F.try_divide(F.col("n1") - F.col("ones"), F.col("n1")))
        placed = placed.join(below, [*PAIR, f"score_{side}"]).withColumn(f"placement_{side}", placement).drop("zeros", "ones")
    difference = F.col("placement_a") - F.col("placement_b")
    positive = F.col(LABEL) == 1
    figures = placed.groupBy(*PAIR, "n1", "n0").agg(
        F.avg(F.when(positive, F.col("placement_a"))).alias("auc_a"), F.avg(F.when(positive, F.col("placement_b"))).alias("auc_b"),
        F.var_samp(F.when(positive, difference)).alias("v1"), F.var_samp(F.when(~positive, difference)).alias("v0"),
    )
    error = F.when((F.col("n1") > 1) & (F.col("n0") > 1), F.sqrt(F.col("v1") / F.col("n1") + F.col("v0") / F.col("n0")))
    z = F.when(F.col("standard_error") >= 1e-12, (F.col("auc_a") - F.col("auc_b")) / F.col("standard_error"))
    return figures.withColumn("standard_error", error).select(*PAIR, "n1", "n0", "auc_a", "auc_b", "standard_error", z.alias("z"))


def compared_model_aucs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired AUC tests between all stored models."""
    return compare_aucs(read_table(spark, data_dir, "model_scores"))


def roc_points(scores: DataFrame) -> DataFrame:
    """Every point of each model's ROC curve, with the precision at its threshold."""
    rows = evaluation_rows(scores).withColumn("score", F.col("score") + F.lit(0.0))
    ranked = ranking.ranked_score_counts(ranking.score_counts(rows, ["model_name"]), ["model_name"])
    totals = ranked.groupBy("model_name").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    counted = ranked.join(totals, "model_name").select(
        "model_name", F.col("score").alias("threshold"), "positives", "negatives",
        (F.col("positives") - F.col("pos_below")).alias("true_positives"), (F.col("negatives") - F.col("neg_below")).alias("false_positives"),
    )
    return counted.select(
        "model_name", "threshold", "true_positives", "false_positives",
        F.try_divide("true_positives", "positives").alias("tpr"), F.try_divide("false_positives", "negatives").alias("fpr"),
        (F.col("true_positives") / (F.col("true_positives") + F.col("false_positives"))).alias("precision"),
    )


def stored_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROC curve of every stored model."""
    return roc_points(read_table(spark, data_dir, "model_scores"))


def importance_by_permutation(model, rows: DataFrame, folder: str, features: list[str] = FEATURES, seed: int = 42) -> DataFrame:
    """The AUC a model loses on ``rows`` (event_id, label and the features) when one feature is shuffled.

    Every row is given another row's values by one random permutation of all rows. Each feature is then replaced
    alone: a row is scored once for each feature, and only counts per score are shuffled.
    """
    spark = rows.sparkSession
    rows = rows.select("event_id", LABEL, *features)
    own = numbered(rows, f"{folder}/rows")
    mixed = rows.withColumn("order", F.xxhash64(F.lit(seed), "event_id")).repartitionByRange("order").sortWithinPartitions("order")
    other = numbered(mixed.select(F.struct(*features).alias("other")), f"{folder}/shuffled")
    variants = F.explode(F.array(F.lit(""), *map(F.lit, features))).alias("feature")
    both = own.join(other, "number").select(LABEL, *features, "other", variants)
    replaced = both.select("feature", LABEL, *(F.when(F.col("feature") == f, F.col("other")[f]).otherwise(F.col(f)).alias(f) for f in features))
    score = ranking.finite_or_zero(vector_to_array("rawPrediction")[1]).alias("score")
    aucs = {row["feature"]: row["auc"] for row in ranking.exact_auc(model.transform(replaced).select("feature", LABEL, score), ["feature"]).collect()}
    base = aucs.get("")
    found = [(f, base, aucs.get(f), None if base is None else base - aucs[f]) for f in features]
    return spark.createDataFrame(found, "feature string, baseline_auc double, shuffled_auc double, auc_drop double")


def boosted_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the saved boosted-tree model relies on each feature, over the whole test split."""
    model = modeling.load_model(trained_models(spark, data_dir).model_path("boosted_trees"))
    test = prepared_features(spark, data_dir).split(spark, "test")
    return importance_by_permutation(model, test, work_dir(spark, "importance"))


def merge_moments(one: tuple[int, float, float], other: tuple[int, float, float]) -> tuple[int, float, float]:
    """Rows, mean and sum of squared deviations of two sets together."""
    n = one[0] + other[0]
    if not n:
        return one
    gap = other[1] - one[1]
    return n, one[1] + gap * other[0] / n, one[2] + other[2] + gap * gap * one[0] * other[0] / n


def backtest(collisions: DataFrame, folder: str, alpha: float = 1e-4) -> DataFrame:
    """For each month but the first: L2 logistic regression trained on all earlier months and tested on it.

    Events are written once by month, and each month's moments are taken once and merged into those of the months
    before, so scaling a longer training window costs nothing more.
    """
    spark = collisions.sparkSession
    valid = events.valid_current_events(collisions, extra=("recorded_at",))
    valid.withColumn("month", F.trunc(utc_date("recorded_at"), "month")).drop("recorded_at").write.partitionBy("month").parquet(f"{folder}/months")
    written = spark.read.schema(f"event_id bigint, label double, {', '.join(f'{f} double' for f in FEATURES)}, month date").parquet(f"{folder}/months")
    sizes = {row["month"]: row for row in written.groupBy("month").agg(F.count("*").alias("rows"), F.sum(LABEL).alias("ones")).collect()}
    moments: dict = {month: {} for month in sizes}
    for row in scaling.feature_moments(written, by=["month"]).collect():  # a row for each month and feature
        moments[row["month"]][row["feature"]] = (row["rows"], row["mean"], (row["stddev"] or 0.0) ** 2 * (row["rows"] - 1))
    running, train_rows, train_ones, found = dict.fromkeys(FEATURES, (0, 0.0, 0.0)), 0, 0, []
    for month in sorted(sizes):
        rows, ones = sizes[month]["rows"], int(sizes[month]["ones"])
        if train_rows:
            auc = None
            if 0 < train_ones < train_rows and 0 < ones < rows:
                spread = {f: (mean, (squares / n) ** 0.5) for f, (n, mean, squares) in running.items()}
                scaled = written.select(LABEL, "month", F.array(*scaling.standardize_population_columns(spread)).alias("x"))
                model = modeling.fit(
                    modeling.logistic(max_iter=1000, reg=alpha, tol=1e-10, standardization=False),
                    modeling.as_vectors(scaled.where(F.col("month") < F.lit(month)), "x"),
                )
                test = model.transform(modeling.as_vectors(scaled.where(F.col("month") == F.lit(month)), "x"))
                auc = ranking.exact_auc(test.select("month", LABEL, vector_to_array("rawPrediction")[1].alias("score")), ["month"]).first()["auc"]
            found.append((month, train_rows, rows, auc))
        running = {f: merge_moments(running[f], moments[month][f]) for f in FEATURES}
        train_rows, train_ones = train_rows + rows, train_ones + ones
    return spark.createDataFrame(found, "month date, train_rows bigint, test_rows bigint, auc double")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model does on the month after those it was trained on."""
    return backtest(read_table(spark, data_dir, "collisions"), work_dir(spark, "backtest"))
