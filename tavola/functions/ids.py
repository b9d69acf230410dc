"""Dense row numbering without a single-task global sort.

A global ``row_number()`` would pull every row into one task. Here a sort cuts
the rows into ranges over many tasks, and the sorted rows are stored with their
place in their range. A row's position is then that place, plus the sizes of the
ranges before it. There is one size for each task of the sort, so the sizes are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.session import materialize

#: ``monotonically_increasing_id`` puts the task above this bit and the row's place below it.
PLACE_BITS = 33


def max_id(df: DataFrame, col: str) -> int:
    """The largest value of an id column, 0 for an empty table."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def default_blocks(spark) -> int:
    """Blocks to cut a sequence into: about twice the shuffle parallelism."""
    return max(8, 2 * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def with_block(df: DataFrame, seq: str, cuts: list[float], out: str) -> DataFrame:
    """Add ``out`` = index of the block holding ``seq``: the number of cuts at or below it.

    Uses a binary search per row (``Bucketizer``); a NULL ``seq`` gets the
    last index, ``len(cuts) + 1``.
    """
    from pyspark.ml.feature import Bucketizer

    tmp = f"{out}__d"
    with_d = df.withColumn(tmp, F.col(seq).cast("double"))
    if not cuts:
        return with_d.withColumn(out, F.when(F.col(seq).isNull(), F.lit(1)).otherwise(F.lit(0))
                                 .cast("long")).drop(tmp)
    splits = [float("-inf")] + list(cuts) + [float("inf")]
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    last = F.lit(len(cuts) + 1).cast("long")
    return (b.transform(with_d.fillna(float("nan"), [tmp]))
            .withColumn(out, F.when(F.col(seq).isNull(), last).otherwise(F.col(out).cast("long")))
            .drop(tmp))


def number_rows(df: DataFrame, seq: str | Column, start: int, id_col: str,
                tie_breakers: list[str | Column] | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based position by ``seq``.

    ``seq`` must be an integral column or expression; rows with a NULL
    ``seq`` come last. Ties are broken by ``tie_breakers``, then by a hash of
    the whole row, so that many rows with one ``seq`` are spread over tasks as well.
    Positions are dense (no gaps) and do not depend on partitioning.
    """
    seq_col = F.col(seq) if isinstance(seq, str) else seq
    ties = [F.col(t) if isinstance(t, str) else t for t in (tie_breakers or [])]
    order = [seq_col.cast("long").asc_nulls_last(), *ties, F.xxhash64(*df.columns)]
    return rank_rows(df, order, id_col, start)


def rank_rows(df: DataFrame, order: list[Column], id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based position under ``order``.

    The sorted rows are stored once, as a second sort could cut its ranges
    elsewhere. ``order`` must be total (end with a unique key) for the numbering
    to be deterministic.
    """
    rows = materialize(df.orderBy(*order).withColumn("__nr_at", F.monotonically_increasing_id()))
    sizes = rows.groupBy(F.shiftright("__nr_at", PLACE_BITS).alias("__nr_part")).agg(F.count(F.lit(1)).alias("__nr_n"))
    before = Window.orderBy("__nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__nr_part", F.coalesce(F.sum("__nr_n").over(before), F.lit(0)).alias("__nr_offset"))
    place = F.col("__nr_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    out = rows.withColumn("__nr_part", F.shiftright("__nr_at", PLACE_BITS)).join(F.broadcast(offsets), "__nr_part")
    return (out.withColumn(id_col, (F.lit(start + 1) + F.col("__nr_offset") + place).cast("long"))
            .drop("__nr_part", "__nr_at", "__nr_offset"))
