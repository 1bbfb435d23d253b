"""A training corpus from raw documents: reject poor text, remove repeats and leaked test items, pack the rest.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept. Its result is written as
Parquet in the shared checkpoint folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.llm.decontamination import remove_leaked_documents
from colliderml.llm.line_dedup import remove_repeated_lines
from colliderml.llm.near_duplicates import drop_near_duplicates
from colliderml.llm.packing import pack_documents
from colliderml.llm.quality import keep_good_documents, train_line_labeller
from colliderml.llm.tokens import tokenizer_path
from colliderml.sources.storage import work_dir
from colliderml.sources.tables import read_table


def reject_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and that the line labeller finds to be mostly content."""
    return keep_good_documents(docs, train_line_labeller(docs, read_table(spark, data_dir, "labels")))


def remove_known_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that occurred before; documents of which nothing is left go."""
    rest = remove_repeated_lines(docs).where(F.col("text").rlike(r"[^ \t-\r]"))
    return rest.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 between their five-word shingles."""
    return drop_near_duplicates(docs, shingle=5, similarity=0.8)


def remove_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that hold a benchmark item."""
    return remove_leaked_documents(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document, with its token ids."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_poor_text),
    ("line dedup", remove_known_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
