"""Table reads and writes, CSV landing and parsing, and storage helpers."""

from colliderml.sources.tables import (
    read_parquet,
    read_partitioned,
    read_table,
    write_parquet,
    write_partitioned,
    write_single_csv,
)
from colliderml.sources.storage import work_dir

__all__ = [
    "read_parquet",
    "read_partitioned",
    "read_table",
    "write_parquet",
    "write_partitioned",
    "write_single_csv",
    "work_dir",
]
