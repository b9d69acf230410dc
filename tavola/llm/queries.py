"""Each text operator applied to its whole table in a folder of Parquet tables.

The tokenizer files are those of the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.class_model import class_scores
from tavola.llm.decontamination import contaminated
from tavola.llm.filter_audit import filter_audit
from tavola.llm.fingerprints import fingerprint_groups
from tavola.llm.line_quality import line_quality
from tavola.llm.line_windows import drop_repeated_lines
from tavola.llm.mixing import mix_sources
from tavola.llm.near_duplicates import near_duplicates
from tavola.llm.token_counts import token_counts
from tavola.llm.token_files import read_token_files, write_token_files
from tavola.llm.toxicity import labelled_sample, toxicity_scores
from tavola.llm.vector_codes import codebook_digest, vector_codes
from tavola.llm.warc import read_archives, write_archives
from tavola.session import checkpoint_root

#: The id that ends a document in token files.
END_ID = 2
#: Documents with more tokens than this don't fit a training window.
TOKEN_LIMIT = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing has written to yet."""
    return f"{checkpoint_root(spark)}/llm/{purpose}-{uuid.uuid4().hex}"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its lines, with the counts behind the verdict."""
    return line_quality(table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "lines_removed")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a class model that nine tenths of them trained."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return class_scores(docs, docs.where(~held_out)).withColumn("doc_id", F.col("row.doc_id")).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity after learning from two thirds of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = labelled_sample(docs, table(spark, data_dir, "labels").where(~held_out))
    return toxicity_scores(docs, labelled).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the group of near copies that each document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that repeat across documents and say which lines went."""
    return drop_repeated_lines(table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "lines_removed", "removed", F.col("clean_text").alias("text"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that documents contain."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that are read back."""
    path = new_folder(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).where("damage is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and summarize what is read back."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer_file(), END_ID, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide how much of each document a mix of all sources takes."""
    return mix_sources(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and flag those over the limit."""
    return token_counts(table(spark, data_dir, "documents"), tokenizer_file()).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all embeddings in eight parts of sixteen entries and sum the errors of each label."""
    codes, books = vector_codes(table(spark, data_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what five text filters remove from each source, in every order of the filters."""
    return filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the group of documents with close fingerprints that each document belongs to."""
    return fingerprint_groups(table(spark, data_dir, "documents"))
