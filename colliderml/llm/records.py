"""Token sequences as files of length-delimited binary records, with an offset index for reads in any order.

A record is framed as: length of the data (8 bytes), masked checksum of the length (4), data, masked checksum
of the data (4), all little-endian. A checksum is zlib's CRC-32, rotated right by 15 bits plus 0xa282ead8, so
that checksums of data that itself holds checksums stay sound. The data is the doc_id (8 bytes), a byte that is
1 where there is one, the bytes per token id (1) and the ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colliderml.llm.arrow import map_rows
from colliderml.llm.tokens import encoded_documents

INDEX = pa.schema([("file", pa.string()), ("doc_id", pa.int64()), ("offset", pa.int64()), ("size", pa.int64()), ("start_in_file", pa.int64()), ("n_tokens", pa.int64())])
SEQUENCES = pa.schema([("file", pa.string()), ("doc_id", pa.int64()), ("start_in_file", pa.int64()), ("ids", pa.binary())])
HEAD = "<qBB"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))))


def unframe(record: bytes) -> bytes:
    """The data of one framed record; raises ValueError where a length or checksum is wrong."""
    data = record[12:-4]
    if len(record) < 16 or record[:12] + record[-4:] != (whole := frame(data))[:12] + whole[-4:]:
        raise ValueError("damaged record: length or checksum does not match")
    return data


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path in it; Hadoop's s3a and s3n are S3."""
    scheme, mark, rest = folder.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else folder)


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 2) -> None:
    """Write each document's token ids, ended by ``end_id``, in ascending doc_id order under ``folder``.

    Null and empty texts are the end id alone; null doc_ids come first and equal ones follow each other in any
    order. Each task writes one file under a name of its own attempt; ``folder``/index lists the records of the
    attempts that counted, so files of lost or repeated attempts are never read. ``id_bytes`` is 2 for
    vocabularies of up to 65,536 ids, else 4.
    """

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}-{context.taskAttemptId()}.records"
        store, path = file_system(folder)
        out, offset, start = None, 0, 0
        rows: dict[str, list] = {column: [] for column in INDEX.names}
        try:
            for doc_id, ids in encoded_documents(batches, tokenizer, end_id):
                head = struct.pack(HEAD, doc_id or 0, doc_id is not None, id_bytes)
                record = frame(head + np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes())
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}")
                out.write(record)
                for values, value in zip(rows.values(), (name, doc_id, offset, len(record), start, len(ids) // 4), strict=True):
                    values.append(value)
                offset, start = offset + len(record), start + len(ids) // 4
                if len(rows["file"]) >= 10_000:
                    yield rows
                    rows = {column: [] for column in INDEX.names}
            yield rows
        finally:
            if out is not None:
                out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(ordered, ["doc_id", "text"], run, INDEX).write.parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that rows of the index name, in their order, and check them.

    A shuffled read passes shuffled or sampled index rows. ``ids`` holds unsigned 32-bit little-endian ids.
    """

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        store, path = file_system(folder)
        name, file = None, None
        for batch in batches:
            rows: dict[str, list] = {column: [] for column in SEQUENCES.names}
            for wanted, offset, size, start in zip(*batch.values(), strict=True):
                if wanted != name:
                    if file is not None:
                        file.close()
                    name, file = wanted, store.open_input_file(f"{path}/{wanted}")
                data = unframe(file.read_at(size, offset))
                doc_id, given, id_bytes = struct.unpack_from(HEAD, data)
                ids = np.frombuffer(data, f"<u{id_bytes}", offset=struct.calcsize(HEAD)).astype("<u4").tobytes()
                for values, value in zip(rows.values(), (name, doc_id if given else None, start, ids), strict=True):
                    values.append(value)
            yield rows
        if file is not None:
            file.close()

    return map_rows(index, ["file", "offset", "size", "start_in_file"], run, SEQUENCES)


def read_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every document read back from its file: doc_id, ids, and ``start``, the ids of all documents before it."""
    index = spark.read.schema("file string, doc_id bigint, offset bigint, size bigint, start_in_file bigint, n_tokens bigint").parquet(f"{folder}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))  # one row per file
    starts = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))
    return read_token_records(index, folder).join(starts, "file").select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "ids")
