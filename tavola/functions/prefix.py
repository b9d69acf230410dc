"""Running totals per key that stay parallel when one key is hot.

``exclusive_running_sums`` gives, for each row, the sum of a value over
the rows of the same key that come earlier in sequence order. A plain
``Window.partitionBy(key).orderBy(seq)`` would put every row of a hot key
(an ingredient used by a third of all orders) into one task. Here the
sequence is cut into blocks at fixed cut points: per (key, block) the
block total is aggregated first; a window over those block totals (at most
one row per block and key) gives each block's offset; and a window over
(key, block) gives the offset inside the block. ``last_before`` finds the last
known value before each row in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.ids import default_blocks, with_block


def sequence_cuts(df: DataFrame, seq: str, max_blocks: int | None = None) -> list[float]:
    """Approximate quantiles of ``seq`` to cut it into similar-sized blocks."""
    max_blocks = max_blocks or default_blocks(df.sparkSession)
    probs = [i / max_blocks for i in range(1, max_blocks)]
    return sorted(set(df.approxQuantile(seq, probs, 1.0 / (4 * max_blocks))))


def exclusive_running_sums(df: DataFrame, key: str, seq: str, values: dict[str, str],
                           cuts: list[float]) -> DataFrame:
    """Add ``out`` = sum of ``src`` over earlier rows of the same ``key``.

    ``values`` maps output column to source column. Rows with equal ``seq``
    must not occur within one key (the order inside a key must be total).
    """
    b = with_block(df, seq, cuts, "__blk")
    totals = b.groupBy(key, "__blk").agg(*[F.sum(src).alias(f"__t_{out}") for out, src in values.items()])
    wb = Window.partitionBy(key).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "__blk", *[
        F.coalesce(F.sum(f"__t_{out}").over(wb), F.lit(0)).alias(f"__o_{out}") for out in values])
    wi = Window.partitionBy(key, "__blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.select("*", *[F.coalesce(F.sum(src).over(wi), F.lit(0)).alias(f"__i_{out}")
                            for out, src in values.items()])
    j = inner.join(offsets, [key, "__blk"])
    for out in values:
        j = j.withColumn(out, F.col(f"__o_{out}") + F.col(f"__i_{out}"))
    return j.drop("__blk", *[f"__o_{o}" for o in values], *[f"__i_{o}" for o in values])


def last_before(df: DataFrame, key: str, seq: str, order: list[str], values: dict[str, Column],
                cuts: list[float]) -> DataFrame:
    """Add ``out`` = the last non-NULL value of an expression over earlier rows of the same ``key``.

    Rows go by ``order``, which is total within a key and never goes against
    ``seq``, the numeric sequence that ``cuts`` cuts into blocks.
    """
    b = with_block(df.withColumns({f"__v_{out}": value for out, value in values.items()}), seq, cuts, "__blk")
    at = F.struct(*order)
    ends = b.groupBy(key, "__blk").agg(*[
        F.max_by(f"__v_{out}", F.when(F.col(f"__v_{out}").isNotNull(), at)).alias(f"__e_{out}") for out in values])
    earlier = Window.partitionBy(key).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "__blk", *[
        F.last(f"__e_{out}", ignorenulls=True).over(earlier).alias(f"__c_{out}") for out in values])
    inside = Window.partitionBy(key, "__blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.select("*", *[F.last(f"__v_{out}", ignorenulls=True).over(inside).alias(f"__i_{out}") for out in values])
    j = inner.join(carried, [key, "__blk"]).withColumns({
        out: F.coalesce(f"__i_{out}", f"__c_{out}") for out in values})
    return j.drop("__blk", *[f"__{kind}_{out}" for kind in "vic" for out in values])
