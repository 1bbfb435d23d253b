"""Incremental ingestion of CSV files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colliderml.functions import NUMERIC_COLUMNS
from colliderml.sources import read_table, work_dir
from colliderml.sources.csv_files import land_lines, parse_lines


def ingest_stream(spark: SparkSession, inbox: str, table: str, checkpoint: str,
                  files_per_batch: int | None = None):
    """Start a stream that parses every new file in ``inbox`` and appends its rows to ``table``.

    ``inbox`` holds landed files as ``file_name=<name>/part-*``; each row
    carries its file's name. The file sink's commit log and the checkpoint make
    the appended table exactly-once across restarts. Runs until the files
    present are processed (availableNow) and returns the finished query.
    """
    reader = spark.readStream.schema("value string, file_name string").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = parse_lines(reader.text(inbox), "value", keep=("file_name",))
    query = (
        rows.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def streamed_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every csv_lines file in an inbox folder, ingest it as a stream, return the appended table."""
    out = work_dir(spark, "stream_ingest")
    land_lines(read_table(spark, data_dir, "csv_lines"), f"{out}/inbox")
    ingest_stream(spark, f"{out}/inbox", f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").select("file_name", *NUMERIC_COLUMNS)




def _streamed_csv_sql() -> str:
    from colliderml.plans.csv_reports import PARSED_CSV_LINES_SQL

    cols = ", ".join(NUMERIC_COLUMNS)
    return f"SELECT file_name, {cols} FROM ({PARSED_CSV_LINES_SQL})"


# Every non-blank line of every landed file, parsed, with its file name.
STREAMED_CSV_TABLE_SQL = _streamed_csv_sql()
