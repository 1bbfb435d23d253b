"""Data-quality profiling: schema, counts, class balance, nulls and non-finite values.

Each profile is a single aggregation pass whose result size depends on the
number of columns or groups, never on the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from colliderml.functions import FLOAT32_MAX

INF = float("inf")


def describe_schema(df: DataFrame) -> DataFrame:
    """Each column's 1-based position, name, SQL type name and nullability, as stored."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields, start=1)]
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("column_name", StringType(), False),
            StructField("data_type", StringType(), False),
            StructField("nullable", BooleanType(), False),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its stored row count, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def label_distribution(df: DataFrame, col: str = "label") -> DataFrame:
    """Rows per label value; null is its own group and odd values get their own groups."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row with, per column, the number of nulls (NaN is a value, not a null)."""
    cols = cols or df.columns
    return df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])


def long_values(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "x",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (input row, column): ``keep`` columns, the column's name and its value.

    Per-column statistics then become one small grouped aggregation keyed by
    the column name instead of a single aggregate with hundreds of
    expressions. The unpivot is pipelined inside the scan stage and every task
    pre-aggregates to one row per column before the shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols]))
    return df.select(*keep, pairs.alias("_p")).select(*keep, f"_p.{name}", f"_p.{value}")


def for_each_column(report: DataFrame, cols: list[str], name: str, counts: list[str]) -> DataFrame:
    """``report`` with a row for every column name, also where there was no input: counts are then 0."""
    zeros = [F.lit(0).cast("bigint").alias(c) if c in counts else F.lit(None).alias(c) for c in report.columns if c != name]
    names = report.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias(name), *zeros)
    rows = report.unionByName(names)  # one or two rows for each name
    return rows.groupBy(name).agg(*[F.max(c).alias(c) for c in report.columns if c != name]).select(report.columns)


def non_finite_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: NaN, +inf, -inf and finite-but-beyond-float32 counts, in one pass."""
    x = F.col("x")
    report = long_values(df, cols).groupBy("column_name").agg(
        F.count(F.when(F.isnan(x), 1)).alias("nan_count"),
        F.count(F.when(x == F.lit(INF), 1)).alias("pos_inf_count"),
        F.count(F.when(x == F.lit(-INF), 1)).alias("neg_inf_count"),
        F.count(F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)) & (F.abs(x) > F.lit(FLOAT32_MAX)), 1)).alias(
            "overflow_count"
        ),
    )
    return for_each_column(report, cols, "column_name", ["nan_count", "pos_inf_count", "neg_inf_count", "overflow_count"])


def data_quality_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per numeric column: null, NaN, infinite and finite counts, and min, max, mean of finite values."""
    x = F.col("x")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))
    fx = F.when(finite, x)
    report = long_values(df, cols).groupBy("column_name").agg(
        F.count(F.when(x.isNull(), 1)).alias("null_count"),
        F.count(F.when(F.isnan(x), 1)).alias("nan_count"),
        F.count(F.when(F.abs(x) == F.lit(INF), 1)).alias("inf_count"),
        F.count(fx).alias("finite_count"),
        F.min(fx).alias("min_finite"),
        F.max(fx).alias("max_finite"),
        F.avg(fx).alias("mean_finite"),
    )
    return for_each_column(report, cols, "column_name", ["null_count", "nan_count", "inf_count", "finite_count"])


def duplicate_rows_summary(df: DataFrame, key: str = "event_id", version: str = "ingested_at") -> DataFrame:
    """Rows, distinct rows, distinct events and corrected events (more than one version).

    Deliveries equal in (key, version) are identical, so distinct rows are the
    distinct (key, version) pairs. One shuffle by ``key``: the distinct count
    is planned with a map-side partial aggregation on (key, version), which
    also collapses hot repeated copies before they move.
    """
    per_event = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.col(version)).alias("versions")
    )
    return per_event.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("corrected_events"),
    )


def run_label_balance(current: DataFrame, run: str = "run_id", label: str = "label",
                      recorded: str = "recorded_at") -> DataFrame:
    """Per run: current events by class and the recorded time range."""
    lab = F.col(label)
    return current.groupBy(run).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lab == 1.0, 1)).alias("signal_events"),
        F.count(F.when(lab == 0.0, 1)).alias("background_events"),
        F.count(F.when(lab.isNull() | ~lab.isin(0.0, 1.0), 1)).alias("other_events"),
        F.min(recorded).alias(f"first_{recorded}"),
        F.max(recorded).alias(f"last_{recorded}"),
    )
