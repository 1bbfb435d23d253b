"""Small helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SPARK_TYPES = {
    pa.int64(): "bigint",
    pa.int32(): "int",
    pa.int16(): "smallint",
    pa.float64(): "double",
    pa.bool_(): "boolean",
    pa.string(): "string",
    pa.binary(): "binary",
    pa.list_(pa.int64()): "array<bigint>",
    pa.list_(pa.int32()): "array<int>",
}


def map_rows(df: DataFrame, columns: list[str], function: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema) -> DataFrame:
    """Apply ``function`` to a partition's batches, each given and returned as a dict of column lists.

    Integers keep their full precision beside nulls, which pandas would turn into floats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in function(batch.to_pydict() for batch in batches):
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    ddl = ", ".join(f"`{field.name}` {SPARK_TYPES[field.type]}" for field in schema)
    return df.select(*columns).mapInArrow(run, ddl)
