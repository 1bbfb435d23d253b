"""Hyper-parameter search by cross-validation on keyed samples of the prepared splits.

Samples are rows with u(sample42, event_id) below the fraction and folds are
floor(k * u(fold42, event_id)), so the search is reproducible on any
partitioning. Candidates are cross-validated with MLlib's CrossValidator,
scored by the exact tie-aware AUC; the best is refitted on the whole train
sample and tested on the test sample.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from colliderml.functions import LABEL
from colliderml.operators import modeling, sampling, tuning
from colliderml.plans.features import PreparedFeatures, prepared_features
from colliderml.sources import read_table, work_dir


FOREST_AXES = {"numTrees": [20, 40], "maxDepth": [6, 10]}
BOOSTED_AXES = {"maxDepth": [3, 5], "maxIter": [15]}


def tuning_sample(spark: SparkSession, prepared: PreparedFeatures, split: str, fraction: float, k: int) -> DataFrame:
    """The keyed sample of a split as model-input vectors, with its folds.

    Each partition of a tree fit keeps and sends statistics of every tree node, so the sample has its share of the
    split's partitions, or one per core if that is more.
    """
    rows = prepared.split(spark, split).select("event_id", LABEL, "scaled_features")
    sample = modeling.as_vectors(sampling.assign_folds(sampling.keyed_sample(rows, fraction), k)).drop("scaled_features")
    share = math.ceil(fraction * rows.rdd.getNumPartitions())
    return sample.coalesce(max(share, spark.sparkContext.defaultParallelism))


def search(spark: SparkSession, prepared: PreparedFeatures, estimator, axes: dict[str, list], fraction: float,
           k: int, out_dir: str, parallelism: int = 4) -> list[tuple[dict, float, bool, float | None]]:
    """Cross-validate the grid ``axes`` (first axis varying slowest); returns per-candidate results.

    Each result is (params, mean_cv_auc, is_best, test_auc); test_auc is set
    for the best candidate only. The sample sizes (``sample_rows``) and the
    refitted best model (``best_model``) are written under ``out_dir``. The model
    is saved with the feature scaling, so it scores raw f1..f28.
    """
    train, test = (tuning_sample(spark, prepared, split, fraction, k).persist() for split in ("train", "test"))
    sizes = [("train_sample", train.count()), ("test_sample", test.count())]
    spark.createDataFrame(sizes, "sample string, rows long").write.parquet(f"{out_dir}/sample_rows")
    try:
        names = list(axes)
        candidates = [dict(zip(names, values)) for values in product(*(axes[n] for n in names))]
        maps = tuning.param_maps(estimator, candidates)
        cv_model = tuning.cross_validate(train, estimator, maps, k, parallelism=min(parallelism, len(maps)))
        means = [float(m) for m in cv_model.avgMetrics]
        best = max(range(len(means)), key=lambda i: (means[i], -i))
        test_auc = tuning.ExactAucEvaluator().evaluate(cv_model.bestModel.transform(test))
        modeling.save_model(modeling.with_scaling(prepared.feature_model(), cv_model.bestModel), f"{out_dir}/best_model")
        return [(c, means[i], i == best, test_auc if i == best else None) for i, c in enumerate(candidates)]
    finally:
        train.unpersist()
        test.unpersist()


def forest_search(spark: SparkSession, data_dir: str, fraction: float = 0.05, k: int = 3) -> DataFrame:
    """Random forests of 20 or 40 trees and depth 6 or 10, cross-validated on a 5% train sample."""
    prepared = prepared_features(spark, data_dir)
    results = search(
        spark, prepared, modeling.random_forest(), FOREST_AXES, fraction, k,
        work_dir(spark, "forest_search"),
    )
    schema = StructType([
        StructField("num_trees", IntegerType()), StructField("max_depth", IntegerType()),
        StructField("mean_cv_auc", DoubleType()), StructField("is_best", BooleanType()),
        StructField("test_auc", DoubleType()),
    ])
    rows = [(c["numTrees"], c["maxDepth"], m, b, t) for c, m, b, t in results]
    return spark.createDataFrame(rows, schema)


def boosted_tree_search(spark: SparkSession, data_dir: str, fraction: float = 0.02, k: int = 2) -> DataFrame:
    """Boosted trees of depth 3 or 5 with 15 iterations, cross-validated on a 2% train sample."""
    prepared = prepared_features(spark, data_dir)
    results = search(
        spark, prepared, modeling.boosted_trees(), BOOSTED_AXES, fraction, k,
        work_dir(spark, "boosted_tree_search"),
    )
    schema = StructType([
        StructField("max_depth", IntegerType()), StructField("max_iter", IntegerType()),
        StructField("mean_cv_auc", DoubleType()), StructField("is_best", BooleanType()),
        StructField("test_auc", DoubleType()),
    ])
    rows = [(c["maxDepth"], c["maxIter"], m, b, t) for c, m, b, t in results]
    return spark.createDataFrame(rows, schema)


def stored_space_search(spark: SparkSession, data_dir: str, space_name: str = "lr_search", fraction: float = 0.05,
                        k: int = 3) -> DataFrame:
    """Cross-validate every candidate of a stored search space; mean fold AUC per candidate number."""
    grid = (
        tuning.param_grid_table(read_table(spark, data_dir, "search_space"))
        .where(F.col("space_name") == space_name)
        .orderBy("candidate")
        .collect()
    )
    schema = StructType([
        StructField("candidate", IntegerType()), StructField("mean_cv_auc", DoubleType()),
        StructField("is_best", BooleanType()),
    ])
    if not grid:
        return spark.createDataFrame([], schema)
    estimator = modeling.ESTIMATORS[grid[0]["estimator"]]()
    prepared = prepared_features(spark, data_dir)
    train = tuning_sample(spark, prepared, "train", fraction, k).persist()
    try:
        maps = tuning.param_maps(estimator, [dict(r["params"]) for r in grid])
        cv_model = tuning.cross_validate(train, estimator, maps, k, parallelism=min(4, len(maps)))
    finally:
        train.unpersist()
    means = [float(m) for m in cv_model.avgMetrics]
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    rows = [(int(r["candidate"]), means[i], i == best) for i, r in enumerate(grid)]
    return spark.createDataFrame(rows, schema)


def random_train_folds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Every train event in one of k folds drawn with a seeded generator.

    The train split is read from its stored table, so the same seed gives the same folds again.
    """
    train = prepared_features(spark, data_dir).split(spark, "train").select("event_id")
    return sampling.seeded_folds(train, k, seed)
