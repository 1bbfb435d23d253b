"""Reports over tuning search spaces and saved-model metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colliderml.operators import metadata, tuning
from colliderml.sources import read_table


def search_space_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate parameter setting of every stored search space, numbered from 1."""
    return tuning.param_grid_table(read_table(spark, data_dir, "search_space"))


def latest_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective parameter values of the latest save of each model: set values, else defaults."""
    return metadata.effective_params(read_table(spark, data_dir, "model_metadata"))
