"""Line-first cleaning of documents, in Spark's own expressions.

Each line is judged by itself. It fails when it is

* boilerplate: it holds one of ``BOILERPLATE``'s phrases;
* navigation: a short line (under ``NAV_WORDS`` words) that ends without
  punctuation, or one with several menu separators;
* wrongly punctuated: symbols and marks other than sentence punctuation make
  up over ``MARK_SHARE`` of it, or most of its words end with an exclamation mark.

Failed lines are removed. A document is rejected when the lines that pass hold
less than ``1 - MOST_LOST`` of its words, when it has under ``LEAST_WORDS``
words, or when over half of its words repeat in three-word windows. Every step
works within the row, so nothing is shuffled however large a source is.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.words import WORD_GAP

#: Phrases that mark a line as boilerplate, in any case.
BOILERPLATE = [
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "use cookies", "uses cookies", "enable javascript", "javascript is disabled", "lorem ipsum",
    "sign up for our newsletter", "subscribe to our newsletter", "click here to", "powered by",
    "licensed under", "released under the", "skip to content", "back to top",
]
NAV_WORDS = 4
MARK_SHARE = 0.1
MOST_LOST = 0.5
LEAST_WORDS = 50
SPACES = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text that isn't null."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words inside three-word windows that occur twice or more.

    Reads the arrays ``_words`` and their length ``n_words``. A window is a
    number: a hash in the upper bits and its position in the lower ``_bits``.
    Sorting these numbers brings equal windows together, in time n log n for
    a text of any length. At least 44 bits of hash tell windows apart in a
    text of up to a million words.
    """
    return (df.withColumn("_bits", F.length(F.bin("n_words"))).withColumn("_windows", F.expr("""
        sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (word, i) -> ifnull(
            shiftleft(shiftright(xxhash64(word, get(_words, i + 1), get(_words, i + 2)), _bits), _bits) | i, 0L)))"""))
            .withColumn("_starts", F.expr("""
        sort_array(transform(filter(_windows, (x, i) ->
            shiftrightunsigned(x ^ get(_windows, i - 1), _bits) = 0
            or shiftrightunsigned(x ^ get(_windows, i + 1), _bits) = 0),
            x -> x & (shiftleft(1L, _bits) - 1)))"""))
            .withColumn("n_repeat_words", F.expr("""
        aggregate(transform(_starts, (p, i) -> least(3L, ifnull(get(_starts, i + 1) - p, 3L))),
                  0L, (a, x) -> a + x)""")))


def line_passes(line: Column, lower: Column) -> Column:
    """True if a line that has words passes every rule; ``lower`` is the line in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    n_words = F.size(F.split(bare, " "))
    boilerplate = reduce(or_, [F.contains(lower, F.lit(x)) for x in BOILERPLATE])
    menu = F.size(F.split(bare, r" [|>»·•/] ")) > 2
    navigation = ((n_words < NAV_WORDS) & ~bare.rlike(r"\p{P}$")) | menu
    marks = F.length(F.regexp_replace(bare, r"[^#*$%&|<>{}\[\]\\^~=_+@]++", ""))
    shouted = F.size(F.split(bare, "!(?: |$)")) - 1 > 0.5 * n_words
    return ~(boilerplate | navigation | (marks > MARK_SHARE * F.length(bare)) | shouted)


def line_quality(docs: DataFrame) -> DataFrame:
    """Judge each row of ``docs`` by the lines of its ``text``.

    Returns a row for each row of ``docs``: ``row``, a struct of all its
    columns; the counts ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with words that equal an earlier
    line) and ``n_repeat_words``; ``n_lines`` and ``lines_removed`` of lines with words;
    ``clean_text`` (the lines that pass and the blank ones between them);
    ``base_failed`` (too few words, or too many of them repeated) and ``kept``.

    A null text counts as empty: no words, an empty ``clean_text``, not kept.
    """
    df = docs.select(F.struct("*").alias("row")).withColumn("_text", F.coalesce("row.text", F.lit("")))
    df = df.withColumn("_words", words(F.col("_text"))).withColumn("_lines", F.split("_text", "\n"))
    df = df.withColumn("_lower", F.split(F.lower("_text"), "\n"))
    df = df.withColumn("n_words", F.size("_words").cast("bigint"))
    df = df.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
    df = df.withColumn("n_symbols", F.length(F.regexp_replace("_text", r"[^#*$%&|<>]++", "")).cast("bigint"))
    df = repeated_words(df)
    df = df.withColumn("_full", F.filter("_lines", lambda x: F.btrim(x, F.lit(SPACES)) != ""))
    df = df.withColumn("_kept", F.filter("_lines", lambda x, i: (F.btrim(x, F.lit(SPACES)) == "")
                                             | line_passes(x, F.get("_lower", i))))
    df = df.withColumn("clean_text", F.array_join("_kept", "\n"))
    n_kept = (F.when(F.size("_kept") == F.size("_lines"), F.col("n_words"))
              .otherwise(F.size(words(F.col("clean_text")))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Always true. Spark doesn't move a filter on such a column below this step, where it would
    # replace each name by its expression, over and over, until planning takes minutes.
    settled = F.monotonically_increasing_id() >= 0
    return df.select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words", F.size("_full").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size("_kept")).cast("bigint").alias("lines_removed"), "clean_text",
        failed.alias("base_failed"),
        (settled & ~failed & (n_kept >= (1 - MOST_LOST) * F.col("n_words"))).alias("kept"))
