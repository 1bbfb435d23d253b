"""Landed CSV files: writing lines out as files, reading them back, parsing and checking lines.

A data line holds ``label,f1,...,f28``. Lines split on every comma; a trailing
carriage return is dropped; empty or all-space lines give no row; missing
trailing fields are null and extra fields are ignored. Fields follow
:mod:`colliderml.functions.fields`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from colliderml.functions import NUMERIC_COLUMNS, is_parsable_field, parse_number_field

RAW_SCHEMA = StructType([StructField(c, DoubleType(), True) for c in NUMERIC_COLUMNS])
WIDTH = len(NUMERIC_COLUMNS)


def line_body(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(body: Column) -> Column:
    return F.trim(body) == F.lit("")


def split_fields(body: Column) -> Column:
    """All comma-separated fields, empty ones included."""
    return F.split(body, ",", -1)


def typed_fields(fields: Column) -> list[Column]:
    """The 29 typed columns from an array of field texts (absent fields are null)."""
    return [parse_number_field(F.get(fields, i)).alias(c) for i, c in enumerate(NUMERIC_COLUMNS)]


def parse_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parse raw lines into the 29-column numeric schema, keeping the ``keep`` columns."""
    body = line_body(F.col(line))
    fields = split_fields(F.col("_body"))
    return (
        lines.select(*keep, body.alias("_body"))
        .where(~is_blank(F.col("_body")))
        .select(*keep, *typed_fields(fields))
    )


def line_problems(lines: DataFrame, file_col: str = "file_name", line: str = "line") -> DataFrame:
    """Per file: total, blank, short, long, bad-field and clean line counts, in one aggregation."""
    body = line_body(F.col(line))
    fields = split_fields(body)
    blank = is_blank(body)
    n = F.size(fields)
    first = F.slice(fields, 1, WIDTH)
    bad = F.exists(first, lambda x: (x != F.lit("")) & ~is_parsable_field(x))
    clean = (n == WIDTH) & F.forall(fields, lambda x: (x != F.lit("")) & is_parsable_field(x))

    def count_of(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        count_of(blank).alias("blank_lines"),
        count_of(~blank & (n < WIDTH)).alias("short_lines"),
        count_of(~blank & (n > WIDTH)).alias("long_lines"),
        count_of(~blank & bad).alias("bad_field_lines"),
        count_of(~blank & clean).alias("clean_lines"),
    )


def land_lines(lines: DataFrame, folder: str, file_col: str = "file_name", order_col: str = "line_no",
               line: str = "line") -> str:
    """Write each distinct file's lines, in ``order_col`` order, as one text file.

    Files go to ``<folder>/<file_col>=<name>/part-*.txt``; all lines of a file
    are routed to one task, so each name gets exactly one file, and partition
    discovery gives the name back when the folder is read.
    """
    (
        lines.select(file_col, order_col, line)
        .repartition(file_col)
        .sortWithinPartitions(file_col, order_col)
        .select(file_col, line)
        .write.partitionBy(file_col)
        .text(folder)
    )
    return folder


def read_csv(spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA, sep: str = ",") -> DataFrame:
    """Read headerless CSV by position into ``schema``; double columns follow the field rule, bad fields are null.

    Lines end at line feeds only: a carriage return or another line-end character within a line is part of it.
    """
    body = line_body(F.col("value"))
    lines = spark.read.option("lineSep", "\n").text(path).select(body.alias("body")).where(~is_blank(F.col("body")))
    fields = F.split("body", re.escape(sep), -1)
    return lines.select(*(
        (parse_number_field(F.get(fields, i)) if isinstance(f.dataType, DoubleType) else F.get(fields, i).try_cast(f.dataType)).alias(f.name)
        for i, f in enumerate(schema.fields)
    ))
