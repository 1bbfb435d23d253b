"""Reports over raw landed CSV lines (the ``csv_lines`` table: file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.functions import NUMERIC_COLUMNS
from colliderml.sources import read_table
from colliderml.sources.csv_files import line_problems, parse_lines


def parsed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line parsed into label, f1..f28, keeping file_name and line_no."""
    return parse_lines(read_table(spark, data_dir, "csv_lines"))


def csv_file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: total, blank, short, long, bad-field and clean line counts."""
    return line_problems(read_table(spark, data_dir, "csv_lines"))


def resent_files(lines: DataFrame) -> DataFrame:
    """Files that hold the same lines at the same places as another file: file_name, copy_group and lines.

    A file's fingerprint combines hashes of its numbered lines, so it is built from partial results and no task
    gathers a file. ``copy_group`` is the first name among a file and its copies.
    """
    place = F.struct("line_no", "line")
    files = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64(place)).alias("high"), F.bit_xor(F.xxhash64(F.lit(1), place)).alias("low"),
    )
    key = ["lines", "high", "low"]
    groups = files.groupBy(*key).agg(F.min("file_name").alias("copy_group"), F.count("*").alias("files")).where("files > 1")
    return files.join(groups, key).select("file_name", "copy_group", "lines")


def resent_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that were sent more than once under different names."""
    return resent_files(read_table(spark, data_dir, "csv_lines"))


RESENT_CSV_FILES_SQL = """
WITH files AS (SELECT file_name, count(*) AS lines, string_agg(line_no || ':' || length(line) || ':' || line, '|' ORDER BY line_no) AS content
               FROM csv_lines GROUP BY file_name)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS copy_group, lines FROM files
QUALIFY count(*) OVER (PARTITION BY content) > 1
"""

# A field is a number when it matches this pattern (DuckDB regex syntax).
_NUM = r"'^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$'"


def _field_value_sql(f: str) -> str:
    return (
        f"CASE WHEN {f} = 'NaN' THEN 'NaN'::DOUBLE WHEN {f} = 'Inf' THEN 'Infinity'::DOUBLE "
        f"WHEN {f} = '-Inf' THEN '-Infinity'::DOUBLE "
        f"WHEN regexp_matches({f}, {_NUM}) THEN "
        f"coalesce(TRY_CAST(trim({f}, ' ') AS DOUBLE), "
        f"CASE WHEN starts_with(trim({f}, ' '), '-') THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) "
        f"END"
    )


PARSED_CSV_LINES_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(f"{_field_value_sql(f'fields[{i + 1}]')} AS {c}" for i, c in enumerate(NUMERIC_COLUMNS))
    + " FROM (SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS fields, "
    "regexp_replace(line, '\\r$', '') AS body FROM csv_lines) WHERE trim(body, ' ') <> ''"
)

_PARSABLE = f"(x IN ('NaN', 'Inf', '-Inf') OR regexp_matches(x, {_NUM}))"

CSV_FILE_PROBLEMS_SQL = f"""
SELECT file_name, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
  count(*) FILTER (WHERE NOT blank AND len(fields) < 29)::BIGINT AS short_lines,
  count(*) FILTER (WHERE NOT blank AND len(fields) > 29)::BIGINT AS long_lines,
  count(*) FILTER (WHERE NOT blank AND len(list_filter(fields[1:29], lambda x: x <> '' AND NOT {_PARSABLE})) > 0)::BIGINT
    AS bad_field_lines,
  count(*) FILTER (WHERE NOT blank AND len(fields) = 29
                   AND len(list_filter(fields, lambda x: x = '' OR NOT {_PARSABLE})) = 0)::BIGINT AS clean_lines
FROM (SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), ',') AS fields,
             trim(regexp_replace(line, '\\r$', ''), ' ') = '' AS blank FROM csv_lines)
GROUP BY file_name
"""
