"""Ready-made corpus jobs: each reads its tables from a data folder and applies an operator with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colliderml.llm.decontamination import find_leaks
from colliderml.llm.lexical_search import rank_documents
from colliderml.llm.line_dedup import remove_repeated_lines
from colliderml.llm.near_duplicates import near_duplicate_groups
from colliderml.llm.packing import pack_documents
from colliderml.llm.quality import COUNTS, quality_verdicts, train_line_labeller
from colliderml.llm.records import read_in_order, write_token_records
from colliderml.llm.repeated_passages import remove_repeated_passages
from colliderml.llm.token_alignment import align_corpus
from colliderml.llm.token_trees import build_token_trees, recount_after_edits
from colliderml.llm.tokens import tokenizer_path
from colliderml.llm.toxicity import toxicity_scores, train_toxicity
from colliderml.sources.storage import work_dir
from colliderml.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 256, 512 and 1024 tokens: one row per piece with its ids' checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0, tiers=(256, 512, 1024))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group")


def token_counts_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents before and after e-mail and IP addresses and phone numbers give way to placeholders."""
    path = tokenizer_path("byte_bpe_50k.json")
    return recount_after_edits(build_token_trees(read_table(spark, data_dir, "documents"), path), path)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur more than once: word counts and the rest's digest."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with at most one edit per ten characters."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, read the files back and describe each document found in them."""
    folder = work_dir(spark, "token-records")
    write_token_records(read_table(spark, data_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json"), end_id=1)
    read = read_in_order(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and the line labeller's verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    verdicts = quality_verdicts(docs, train_line_labeller(docs, read_table(spark, data_dir, "labels")))
    return verdicts.select("doc_id", *COUNTS, "base_failed", "kept", "content_share")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels; the others are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents linked by a similarity of 0.85 or more between their sets of three-word shingles."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, similarity=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after removal of lines that repeat or resemble an earlier line: line counts and the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    return remove_repeated_lines(docs).select("doc_id", "n_lines", F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n"))).alias("n_kept"), "text")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a byte-level and a sentence-piece tokenizer agree in every document, and how usual its linked ids are."""
    return align_corpus(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def documents_for_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), top=10)
