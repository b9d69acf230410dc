"""Removal of passages that repeat across documents, by overlapping windows of three sentences.

Lines with words are split at sentence ends, as a line may hold a whole page; a
line without any is one part. Parts are hashed after trimming; every three
consecutive ones make a window. A window that occurs more than once in the whole table is a repeat.
Its first occurrence (smallest ``doc_id``, then position) stays. The parts of
all later occurrences are removed; overlapping windows merge into one passage,
so a long repeated passage goes as a whole. A text with one or two parts is one
window of what it has.

Only hashes and positions are shuffled to find repeats, and each hash is reduced
to its first occurrence on the map side. Windows that make up over one in
``FREQUENT`` of all are looked up in a broadcast table, which can't have more
rows than that, so a passage that a third of all documents share is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.line_quality import SPACES
from tavola.llm.scratch import Scratch, stored

WINDOW = 3
#: At most so many windows are frequent ones.
FREQUENT = 10_000
#: The end of a sentence and the blanks after it.
_SENTENCE_END = r"([.!?][\"')\]]{0,2}[ \t\x0B\f\r]++)"


def _has_words(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES)) != ""


def sentences(text: str) -> Column:
    """The trimmed sentences of a text, those of all its lines in one array."""
    broken = F.split(F.regexp_replace(text, _SENTENCE_END, "$1\n"), "\n")
    return F.filter(F.transform(broken, lambda x: F.btrim(x, F.lit(SPACES))), lambda x: x != "")


def parts_of(text: str) -> Column:
    """The sentences of a text's lines with words, as structs of ``line``, from 0, and ``part``."""
    # A line holds no line feed, so one can mark the ends of its sentences.
    return F.flatten(F.transform(F.filter(F.split(text, "\n"), _has_words), lambda line, i: F.transform(
        F.split(F.regexp_replace(line, _SENTENCE_END + r"(?=[^\n])", "$1\n"), "\n"),
        lambda x: F.struct(i.alias("line"), x.alias("part")))))


def line_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, at, window``: the hash of each window and the position of its first part, from 0."""
    df = docs.select(F.col("doc_id").cast("bigint"), sentences("text").alias("parts"))
    # The outer transform names the parts, so that a text is split once and not again for each window.
    # A shorter text is padded with nulls, which hashes skip; the length keeps it apart from other windows.
    df = df.select("doc_id", F.expr(f"""
        flatten(transform(array(parts), own -> transform(
            slice(own, 1, greatest(size(own) - {WINDOW - 1}, 1)), (part, i) ->
            xxhash64(part, get(own, i + 1), get(own, i + 2), least(size(own), {WINDOW})))))""").alias("windows"))
    # The outer explode keeps Spark from computing all windows once more to filter out empty texts.
    return df.select("doc_id", F.posexplode_outer("windows").alias("at", "window")).where("window is not null")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove repeated passages from ``docs``, a table with ``doc_id`` and ``text``.

    Returns a row for each row of ``docs``: ``row``, a struct of all its
    columns, ``n_lines`` (lines with words), ``lines_removed`` (those of which
    nothing stays), ``removed`` (the passages removed, as arrays of the
    ``first`` and ``last`` line that they touch, from 0) and ``clean_text``: the
    whole text where nothing was removed, else the sentences that stay in their
    lines, without blank lines. A null text stays null.

    Ids should be unique: rows that repeat an id and a text get equal results,
    and a passage removed from one text of an id is removed at the same place
    of the others. Rows without an id are left as they are.
    """
    scratch = Scratch(docs.sparkSession)
    found = scratch.keep(line_windows(docs.where("doc_id is not null")))
    firsts = scratch.keep(found.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc"))
                          .where("n > 1"))
    later = stored(_later(found, firsts))
    scratch.clear()
    return _without(docs, later)


def _later(found: DataFrame, firsts: DataFrame) -> DataFrame:
    """``of_doc, starts``: the sorted first parts of each document's later occurrences."""
    often = F.col("n") > found.count() // FREQUENT
    frequent = F.broadcast(firsts.where(often).drop("n"))
    repeats = found.join(frequent, "window").unionByName(
        found.join(frequent, "window", "left_anti").join(firsts.where(~often).drop("n"), "window"))
    # In the document that has a window first, its first place stays: the one that no equal window stands before.
    places = repeats.groupBy(F.col("doc_id").alias("of_doc")).agg(F.sort_array(F.collect_set(F.struct(
        "window", "at", (F.col("doc_id") == F.col("first_doc")).alias("first")))).alias("places"))
    return places.select("of_doc", F.expr("""
        array_sort(array_distinct(transform(filter(places, (x, i) ->
            not x.first or ifnull(get(places, i - 1).window = x.window, false)), x -> x.at)))""").alias("starts")
    ).where("size(starts) > 0")


def _without(docs: DataFrame, later: DataFrame) -> DataFrame:
    df = docs.select(F.struct("*").alias("row")).join(later, F.col("row.doc_id") == F.col("of_doc"), "left")
    # Only texts that lose something are split again.
    df = df.withColumn("_parts", F.when(F.col("starts").isNotNull(), parts_of("row.text")))
    # A window that starts over a whole window after the last one begins a new passage.
    df = df.withColumn("_begins", F.expr(
        f"filter(starts, (x, i) -> i = 0 or x > get(starts, i - 1) + {WINDOW})"))
    df = df.withColumn("_ends", F.expr(
        f"filter(starts, (x, i) -> ifnull(get(starts, i + 1) > x + {WINDOW}, true))"))
    df = df.withColumn("_gone", F.expr(f"""
        transform(ifnull(_begins, array()), (x, i) -> named_struct(
            'first', x, 'last', least(get(_ends, i) + {WINDOW - 1}, size(_parts) - 1)))"""))
    df = df.withColumn("_stays", F.expr("""
        flatten(transform(sequence(0, size(_gone)), i -> slice(
            _parts, ifnull(get(_gone, i - 1).last + 1, 0) + 1,
            greatest(ifnull(get(_gone, i).first, size(_parts)) - ifnull(get(_gone, i - 1).last + 1, 0), 0))))"""))
    # Parts of different lines are joined by a line feed.
    text = F.expr("""array_join(transform(_stays, (x, i) ->
        concat(if(i > 0 and get(_stays, i - 1).line != x.line, '\\n', ''), x.part)), '')""")
    lines = F.size(F.filter(F.split("row.text", "\n"), _has_words))
    n_lines = F.when(F.col("row.text").isNull(), 0).otherwise(lines).cast("bigint")
    some = F.size("_gone") > 0
    return df.select(
        "row", n_lines.alias("n_lines"),
        F.when(some, n_lines - F.size(F.array_distinct("_stays.line"))).otherwise(0).cast("bigint").alias("lines_removed"),
        F.expr("transform(_gone, x -> named_struct('first', get(_parts, x.first).line, 'last', get(_parts, x.last).line))")
        .alias("removed"),
        F.when(some, text).otherwise(F.col("row.text")).alias("clean_text"))
