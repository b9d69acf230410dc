"""What each quality filter removes, and what it would remove in another place of the order.

Each filter has a table with the rows that fail it. What a filter removes
depends only on which filters ran before it, not on their order. So the rows
that fail a filter (left-semi join) are followed through each set of filters
that may precede it (left-anti joins with their tables): the survivors are
what it removes there. All other counts follow from these and the totals, and
the counts of all orders from those of the sets.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.scratch import stored

_UPPER_CASE = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"

MEASURES = ("row bigint, doc_id bigint, part string, n_words bigint, n_distinct bigint, n_upper bigint, "
            "n_chars bigint, n_symbols bigint, digest binary")


def text_measures(docs: DataFrame) -> DataFrame:
    """Count what the filters ask for in each row of ``doc_id, text, source``, and give each row a number."""

    def count(text: bytes | None) -> tuple:
        text = text or b""
        words = text.split()
        without = [len(text) - len(text.translate(None, chars)) for chars in (_UPPER_CASE, _CONTINUATION, _SYMBOLS)]
        return (len(words), len(set(words)), without[0], len(text) - without[1], without[2],
                hashlib.blake2b(text, digest_size=16).digest())

    def measure(batches):
        for batch in batches:
            rows = [count(text.as_py()) for text in batch.column("text")]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("part"),
                 *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                names=["row", "doc_id", "part", "n_words", "n_distinct", "n_upper", "n_chars", "n_symbols", "digest"])

    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
        F.coalesce("source", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"),
    ).mapInArrow(measure, MEASURES)


def failing_rows(measures: DataFrame) -> dict[str, DataFrame]:
    """The numbers of the rows that fail each filter.

    A: under 200 words. B: fewer than half of the words are distinct. C: over
    2 % of the characters are capital letters A-Z. D: has one of ``#$%&*|``.
    E: has the text of a smaller ``doc_id``.
    """
    first = measures.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = measures.join(first.where("first < last").select("digest", "first"), "digest").where("doc_id > first")
    failing = {
        "A": measures.where("n_words < 200"),
        "B": measures.where("100 * n_distinct < 50 * n_words"),
        "C": measures.where("100 * n_upper > 2 * n_chars"),
        "D": measures.where("n_symbols > 0"),
        "E": copies,
    }
    return {name: stored(rows.select("row")) for name, rows in failing.items()}


def removals(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``part, name, before, removed, good_lost, toxic_lost`` for each filter and set of filters before it.

    A set is named by its filters' letters in alphabetical order. Sets after
    which the filter removes nothing have no row.
    """
    by_filter = []
    for name, its_rows in failing.items():
        left = rows.join(its_rows, "row", "left_semi").withColumn("before", F.lit(""))
        for other in sorted(set(failing) - {name}):
            left = (left.withColumn("runs", F.explode(F.array(F.lit(False), F.lit(True))))
                    .join(failing[other].withColumn("runs", F.lit(True)), ["row", "runs"], "left_anti")
                    .withColumn("before", F.when(F.col("runs"), F.concat("before", F.lit(other))).otherwise(F.col("before")))
                    .drop("runs"))
        by_filter.append(left.groupBy("part", "before").agg(
            F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
            .withColumn("name", F.lit(name)))
    out = by_filter[0]
    for other in by_filter[1:]:
        out = out.unionByName(other)
    return out


def sorted_letters(text: Column) -> Column:
    return F.array_join(F.array_sort(F.split(text, "")), "")


def audit(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Every filter's effect in every order of the filters.

    ``rows`` has ``row, part, good, toxic``; ``failing`` a table of ``row``
    for each filter, named by one letter. Returns a row for each part, order
    and step: ``part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley``.
    """
    names = "".join(sorted(failing))
    found = removals(rows, failing).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws("|", "before", "name"), F.struct("removed", "good_lost", "toxic_lost")))).alias("found"))
    totals = rows.groupBy("part").agg(F.count("*").alias("total")).join(found, "part", "left")
    orders = F.array(*(F.lit("".join(order)) for order in permutations(names)))
    steps = (totals.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names))))))

    def count(before: Column, name: Column, what: str = "removed") -> Column:
        return F.coalesce(F.col("found")[F.concat_ws("|", sorted_letters(before), name)][what], F.lit(0).cast("bigint"))

    order, name = F.col("filter_order"), F.expr("substring(filter_order, step, 1)")
    before = F.expr("substring(filter_order, 1, step - 1)")
    gone = F.aggregate(
        F.sequence(F.lit(1), F.col("step")), F.lit(0).cast("bigint"),
        lambda sum_, at: sum_ + count(F.substring(order, F.lit(1), at - 1), F.substring(order, at, F.lit(1))))
    shapley = F.lit(0).cast("bigint")
    for size in range(len(names)):
        orders_each = factorial(size) * factorial(len(names) - 1 - size)
        for chosen in sorted({"".join(sorted(order[:size])) for order in permutations(names)}):
            shapley = shapley + orders_each * count(F.lit(chosen), name)
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), count(before, name).alias("removed"),
        (count(F.lit(""), name) - count(before, name)).alias("redundant"),
        count(F.replace(F.lit(names), name, F.lit("")), name).alias("unique_fails"),
        count(before, name, "good_lost").alias("good_lost"), count(before, name, "toxic_lost").alias("toxic_lost"),
        shapley.alias("shapley"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters of ``failing_rows`` over the rows of ``doc_id, text, source``.

    A part is a ``source``, with null as empty text. ``good_lost`` and
    ``toxic_lost`` count removed documents that ``labels`` (``doc_id, quality,
    toxic``) marks with 1, on any of their rows if an id is repeated there.

    Null texts count as empty. Rows with a repeated ``doc_id`` are separate
    documents, and equal rows aren't copies of each other, as neither has a
    smaller id. A row without an id is no copy either and has no labels. An
    empty table gives no rows. Other columns are ignored.
    """
    measures = stored(text_measures(docs))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = stored(measures.select("row", "part", "doc_id").join(marks, "doc_id", "left").select(
        "row", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))
    return audit(rows, failing_rows(measures))
