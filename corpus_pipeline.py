"""From raw documents to token files: the stages of a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of
the ``documents`` table, and works on everything that the stage before it kept.
All but the last return those columns again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.decontamination import contaminated
from tavola.llm.line_quality import line_quality
from tavola.llm.mixing import first_words, mix_sources
from tavola.llm.near_duplicates import near_duplicates
from tavola.llm.queries import END_ID, new_folder, table, tokenizer_file
from tavola.llm.scratch import stored
from tavola.llm.token_files import read_token_files, write_token_files


def with_text(docs: DataFrame, row: str, text) -> DataFrame:
    """The columns of ``row`` with another text and its length."""
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast("bigint").alias("n_chars")}
    return docs.select(*[new.get(c, F.col(f"{row}.`{c}`")) for c in docs.schema[row].dataType.names])


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and the documents that lose too much or fail the document rules."""
    return with_text(line_quality(docs).where("kept"), "row", F.col("clean_text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once.

    Each row goes by its own text, also where an id has several. Rows without an id all stay.
    """
    # Numbers in the order of the ids tell apart rows that share one. The hash spreads rows without an id.
    rows = stored(docs.orderBy("doc_id", F.xxhash64("text")).select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    known = rows.where("row.doc_id is not null")
    copies = near_duplicates(known.select(F.col("number").alias("doc_id"), "row.text")).where("not kept")
    # Texts without words have no near copies, but a repeated row is still one too many.
    blank = known.where(~F.coalesce("row.text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    again = blank.select("number", F.min("number").over(Window.partitionBy("row.doc_id", "row.text")).alias("first"))
    found = copies.select(F.col("doc_id").alias("number")).union(again.where("number > first").select("number"))
    return rows.join(found, "number", "left_anti").select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that contain a benchmark item of five words or more.

    A shorter item, such as an answer of one word, also stands in documents that have nothing to do with it.
    Null and empty texts stay.
    """
    # What a text contains depends on the text alone, so its hash stands for the id, which may be missing or repeated.
    by_text = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contaminated(by_text, table(spark, sf_dir, "benchmark"), min_words=5).select(F.col("doc_id").alias("found")).distinct()
    return docs.join(found, F.xxhash64("text") == F.col("found"), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that each source has its share of words.

    A document taken twice is on two rows. The last one that a source's budget
    reaches has only its first words.
    """
    rows = mix_sources(docs.withColumn("row", F.struct("*")), also=("row",)).where("taken > 0")
    rows = rows.select("row", "size", F.explode(F.expr(
        "transform(sequence(1, cast(ceil(taken / size) as int)), i -> least(size, taken - (i - 1) * size))")).alias("left"))
    text = F.when(F.col("left") == F.col("size"), F.col("row.text")).otherwise(F.expr(first_words("row.text", "left")))
    return with_text(rows, "row", text)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return what they hold: ``doc_id, start, n_tokens, ids``."""
    path = new_folder(spark, "corpus")
    write_token_files(docs, tokenizer_file(), END_ID, path)
    return read_token_files(spark, path)


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table, each written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
