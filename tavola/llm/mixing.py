"""Mixing of sources to target weights by exact word budgets.

Each source gets a budget of words. Its documents are put in an order that
depends only on a seed and their ids, and words are taken in this order until
the budget is used up; a budget above the source's size takes all of it again.

The order is cut into ranges of a uniform hash, so one source's documents
spread over many tasks. The sums of the ranges give each range its place in
the source, and a document's own place follows within its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.scratch import stored

#: Documents in a range of the order, on average.
RANGE_ROWS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_epochs: int) -> DataFrame:
    """Add ``target`` to a table with a row for each ``source`` and its ``source_size``.

    Sources in order of code points, null last, weigh ``weights``, repeated as
    needed, and together get ``share`` of all words. No target exceeds
    ``most_epochs`` times its source; the excess goes to the others by weight.
    So a target is its weight times one common rate, or that limit: with the
    sources sorted by the rate at which they reach their limits, running sums give the rate.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    df = sizes.withColumn("_n", (F.row_number().over(order) - 1) % len(weights))
    df = df.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), "_n").cast("double"))
    df = df.withColumn("_limit", (most_epochs * F.col("source_size")).cast("double"))
    full = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    after = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The rate if this source and all later ones stay below their limits.
    df = df.withColumn("_rate", F.greatest(F.lit(0.0), share * F.sum("source_size").over(everything)
                                           - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                       / F.sum("_weight").over(after))
    fits = F.when(F.col("_rate") * F.col("_weight") <= F.col("_limit"), F.col("_rate"))
    df = df.withColumn("_rate", F.max(fits).over(everything))
    return df.select("source", "source_size", F.least(
        F.col("_limit"), F.coalesce(F.col("_rate") * F.col("_weight"), F.col("_limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most_epochs: int = 2, seed: int = 9, also: tuple[str, ...] = ()) -> DataFrame:
    """Decide how many words of each row of ``doc_id, text, source`` the mix takes.

    Returns a row for each row of ``docs``: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (words to take from the source), ``taken``,
    ``source`` and the columns of ``docs`` that ``also`` names. The last
    document that a budget reaches gives only the first words, so each source's
    sum is its target, rounded.

    Null texts have no words and nothing is taken from them. A null source is
    a source like others. A row without an id is placed by its text. Equal rows are ordered among themselves at random,
    which changes nothing in the result's rows.
    """
    gap = r"[^\x20\x09-\x0D]+"
    rows = stored(docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(gap)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))).alias("key"),
        F.xxhash64("text").alias("text_key"), *also))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most_epochs)
    known = stored(targets.join(sources.select(F.col("source").alias("_s"), "n"), F.col("source").eqNullSafe(F.col("_s")))
                   .select(F.col("source").alias("of"), "source_size", "target",
                           F.ceil(F.col("n") / RANGE_ROWS).alias("ranges")))
    # The upper 31 bits of the key, scaled to the number of ranges: a range is a span of keys.
    placed = (rows.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("range", F.expr("shiftright(shiftrightunsigned(key, 33) * ranges, 31)")))
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of"), F.col("range").alias("of_range"),
                         F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    inside = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", "text_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    df = placed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    df = df.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range")))
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return df.select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"), "source", *also)


def first_words(text: str, count: str) -> str:
    """SQL for the first words of a text, with the spaces before and between them."""
    ends = r"'(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])'"
    return f"array_join(slice(split({text}, {ends}), 1, cast({count} as int)), '')"
