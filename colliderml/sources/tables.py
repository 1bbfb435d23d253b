"""Reading and writing the tables a job passes between stages.

Writes never replace existing data: they fail when the target exists, so a
job only ever writes into folders it created (jobs take fresh folders from
:func:`colliderml.sources.work_dir`). Pass ``mode="overwrite"`` explicitly to
replace a table you own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from colliderml.sources import storage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a Parquet table (vector columns included) and return its path."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: str = "label", mode: str = "errorifexists") -> str:
    """Write a table with one directory per value of ``by``; nulls go to the default partition.

    Rows are clustered by the partition value with a rebalance hint, so each
    task writes few files per directory, and adaptive execution splits a
    value holding a large share of the rows over several writers instead of
    sending it to a single task.
    """
    df.hint("rebalance", by).write.mode(mode).partitionBy(by).parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, schema: StructType, by: str = "label") -> DataFrame:
    """Read a partitioned table back, restoring ``by`` with the declared type.

    ``schema`` lists the data columns; the partition column is appended as a
    double, so values such as 0.0 and 1.0 come back as numbers, not text.
    Filters on ``by`` prune whole directories.
    """
    fields = [f for f in schema.fields if f.name != by] + [StructField(by, DoubleType(), True)]
    return spark.read.schema(StructType(fields)).parquet(path)


def write_single_csv(df: DataFrame, folder: str, mode: str = "errorifexists",
                     order_by: list[str] | None = None) -> str:
    """Write ``df`` as exactly one CSV part file with a header; return that file's path.

    The data is computed in parallel and only gathered into one task for the
    write itself (``repartition(1)`` rather than ``coalesce(1)``, which would
    pull the upstream work into that single task too). With ``order_by`` the
    rows are sorted inside that one partition, so the same input always gives
    the same file content.
    """
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    single.write.mode(mode).option("header", True).csv(folder)
    parts = storage.list_files(df.sparkSession, folder, suffix=".csv")
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {folder}, found {len(parts)}")
    return parts[0]


def read_csv_with_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV file written with a header back with every column as double."""
    schema = StructType([StructField(c, DoubleType(), True) for c in columns])
    return spark.read.schema(schema).option("header", True).csv(path)
