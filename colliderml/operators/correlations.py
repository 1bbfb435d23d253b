"""Correlations of all pairs of columns from mergeable, mean-centred cross moments, in one pass."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MOMENTS = "rows bigint, means array<double>, products array<double>, low array<double>, high array<double>"
MERGE_WAYS = 64  # partial results merged by different tasks before the last one


class CrossMoments:
    """Rows, means and centred products of all pairs of columns; ``low`` and ``high`` tell constant columns."""

    def __init__(self, rows: int, means: np.ndarray, products: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.rows, self.means, self.products, self.low, self.high = rows, means, products, low, high

    @classmethod
    def of(cls, values: np.ndarray) -> CrossMoments:
        """The moments of a block of rows (rows x columns), which has at least one row."""
        means = values.mean(axis=0)
        centred = values - means
        return cls(len(values), means, centred.T @ centred, values.min(axis=0), values.max(axis=0))

    def __add__(self, other: CrossMoments) -> CrossMoments:
        rows, gap = self.rows + other.rows, other.means - self.means
        products = self.products + other.products + np.outer(gap, gap) * (self.rows * other.rows / rows)
        return CrossMoments(rows, self.means + gap * (other.rows / rows), products, np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def correlations(self) -> np.ndarray:
        """The matrix of correlations; NaN where a column has a single value."""
        varies = np.where(self.low < self.high, np.sqrt(self.products.diagonal()), np.nan)
        return np.clip(self.products / varies[:, None] / varies, -1, 1)

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "rows": [self.rows], "means": [self.means], "products": [self.products.ravel()], "low": [self.low], "high": [self.high],
        })


def _emit(parts: Iterator[CrossMoments]) -> Iterator[pa.RecordBatch]:
    total = reduce(lambda one, other: other if one is None else one + other, parts, None)
    if total is not None:
        yield total.batch()


def _of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _emit(CrossMoments.of(np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns])) for b in batches if b.num_rows)


def _stored(row) -> CrossMoments:
    means, products, low, high = (np.array(row[name]) for name in ("means", "products", "low", "high"))
    return CrossMoments(row["rows"], means, products.reshape(len(means), -1), low, high)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _emit(_stored(row) for batch in batches for row in batch.to_pylist())


def pair_correlations(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every pair of ``columns``, in their order: feature_a, feature_b and correlation.

    Values must not be null. The correlation is null with fewer than two rows or where a column has one value only.
    Each task reduces its rows to one partial result, and these are merged in two steps.
    """
    partial = rows.select(*columns).mapInArrow(_of_rows, MOMENTS)
    found = partial.repartition(MERGE_WAYS).mapInArrow(_merged, MOMENTS).collect()  # at most MERGE_WAYS rows
    total = reduce(lambda one, other: one + other, map(_stored, found)) if found else None
    matrix = total.correlations() if total and total.rows > 1 else np.full((len(columns), len(columns)), np.nan)
    pairs = [
        (a, b, None if np.isnan(matrix[i, j]) else float(matrix[i, j]))
        for i, a in enumerate(columns) for j, b in enumerate(columns) if i < j
    ]
    return rows.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string, correlation double")
