"""Ingestion: landed CSV lines to typed, profiled, flat and label-partitioned Parquet.

The CSV is parsed once and written as flat Parquet; the profile reads that
columnar copy, not the text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colliderml.functions import LABEL, NUMERIC_COLUMNS
from colliderml.operators import profile
from colliderml.sources import read_table, work_dir
from colliderml.sources.csv_files import RAW_SCHEMA, land_lines, read_csv
from colliderml.sources.tables import read_partitioned, write_parquet, write_partitioned


@dataclass
class IngestResult:
    """Where an ingest wrote its tables, and the profile of what it read."""

    flat_path: str
    partitioned_path: str
    schema: DataFrame
    row_count: DataFrame
    label_distribution: DataFrame
    null_counts: DataFrame
    table: DataFrame


def ingest_csv(spark: SparkSession, csv_folder: str, out_dir: str, by: str = LABEL,
               schema: StructType = RAW_SCHEMA) -> IngestResult:
    """Read headerless CSV files by position into ``schema``, profile them, write flat and partitioned Parquet.

    Returns the partitioned copy read back (the partition column restored as a
    double and moved back to its schema position) together with the profile
    tables, which are also written under ``<out_dir>/profile``.
    """
    parsed = read_csv(spark, csv_folder, schema)
    flat_path = write_parquet(parsed, f"{out_dir}/flat")
    flat = spark.read.parquet(flat_path)
    schema_report = profile.describe_schema(flat)
    counts = flat.agg(F.count(F.lit(1)).alias("rows"))
    labels = profile.label_distribution(flat, by)
    nulls = profile.null_counts(flat)
    for name, report in (("schema", schema_report), ("row_count", counts), ("label_distribution", labels),
                         ("null_counts", nulls)):
        report.write.parquet(f"{out_dir}/profile/{name}")
    part_path = write_partitioned(flat, f"{out_dir}/partitioned", by=by)
    back = read_partitioned(spark, part_path, schema, by=by).select(*schema.fieldNames())
    return IngestResult(flat_path, part_path, schema_report, counts, labels, nulls, back)


def ingest_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each csv_lines file as a text file, then ingest the folder; returns the read-back rows."""
    out = work_dir(spark, "ingest")
    folder = land_lines(read_table(spark, data_dir, "csv_lines"), f"{out}/landing")
    return ingest_csv(spark, folder, f"{out}/tables").table


def partitioned_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write collisions partitioned by label and read it back with partition discovery.

    The other columns keep their stored order; label comes last as a double.
    """
    coll = read_table(spark, data_dir, "collisions")
    path = write_partitioned(coll, f"{work_dir(spark, 'partitioned')}/collisions", by=LABEL)
    return read_partitioned(spark, path, coll.schema, by=LABEL)


def _ingested_sql() -> str:
    from colliderml.plans.csv_reports import PARSED_CSV_LINES_SQL

    return f"SELECT {', '.join(NUMERIC_COLUMNS)} FROM ({PARSED_CSV_LINES_SQL})"


# Ingested rows equal the parsed non-blank lines without their file position.
INGESTED_LINES_SQL = _ingested_sql()

# The partitioned copy holds every row with label moved to the end.
PARTITIONED_COLLISIONS_SQL = (
    "SELECT event_id, run_id, recorded_at, ingested_at, "
    + ", ".join(f"f{i}" for i in range(1, 29))
    + ", label FROM collisions"
)
