"""Small DataFrame helpers: projection, label casts, column selection by prefix, rebalancing, caching, top rows."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, cols: dict[str, str | Column] | list[str]) -> DataFrame:
    """Keep, order and alias columns: a list keeps names, a dict maps output names to columns."""
    if isinstance(cols, dict):
        return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in cols.items()])
    return df.select(*cols)


def cast_label(df: DataFrame, col: str = "label", to: str = "double") -> DataFrame:
    """Cast the label (double for training, int for integer-label consumers; int truncates toward zero)."""
    return df.withColumn(col, F.col(col).cast(to))


def select_by_prefix(df: DataFrame, prefix: str = "f", before: tuple[str, ...] = (),
                     after: tuple[str, ...] = ()) -> DataFrame:
    """``before`` columns, then the other columns starting with ``prefix`` (case-sensitive), then ``after``."""
    fixed = set(before) | set(after)
    middle = [c for c in df.columns if c.startswith(prefix) and c not in fixed]
    return df.select(*before, *middle, *after)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (a round-robin shuffle)."""
    return df.repartition(n)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Persist and materialise a table for the duration of a block, then release it."""
    kept = df.persist(level)
    kept.count()
    try:
        yield kept
    finally:
        kept.unpersist()


def top_rows(df: DataFrame, order_by: list[str | Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows of an ordered report (Spark plans this as a per-task top-n, then a merge)."""
    return df.orderBy(*order_by).limit(n)
