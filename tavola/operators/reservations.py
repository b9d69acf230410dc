"""Dining tables and their single reservation.

A reservation never lapses by itself: a table stays reserved, even for a
time long past, until it is cancelled. Only a table whose ``reserved`` flag
is exactly false can take a new order; a NULL flag shows as free but is not
usable.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import ts


def table_status(tables: DataFrame) -> DataFrame:
    """Every table with state ``reserved`` or ``free`` and the reservation time."""
    state = F.when(F.col("reserved") == F.lit(True), F.lit("reserved")).otherwise(F.lit("free"))
    return tables.select("table_id", "table_number", "seats", state.alias("state"), "reserved_for")


def usable(tables: DataFrame) -> DataFrame:
    """Tables that can take an order: ``reserved`` exactly false."""
    return tables.filter(F.col("reserved") == F.lit(False))


def free_tables(tables: DataFrame) -> DataFrame:
    return usable(tables).select("table_id", "table_number")


def reserve_tables(tables: DataFrame, requests: DataFrame, as_of: datetime
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reserve free tables for strictly future times; first valid request per table wins.

    ``requests`` has ``seq, table_id, reserved_for``. Returns ``(winners,
    rejected, next_tables)``: winners hold ``table_id, reserved_for, seq``;
    rejected hold ``seq, table_id, reason`` (``table_not_free``,
    ``not_future`` or ``later_request``).
    """
    free = usable(tables).select("table_id", F.lit(True).alias("_free"))
    r = requests.join(free, "table_id", "left")
    reason = (F.when(F.col("_free").isNull(), F.lit("table_not_free"))
              .when(~F.coalesce(F.col("reserved_for") > ts(as_of), F.lit(False)), F.lit("not_future")))
    r = r.withColumn("reason", reason)
    valid = r.filter(F.col("reason").isNull())
    winners = valid.groupBy("table_id").agg(
        F.min_by(F.struct("seq", "reserved_for"), F.col("seq")).alias("_w")).select(
        "table_id", F.col("_w.reserved_for").alias("reserved_for"), F.col("_w.seq").alias("seq"))
    later = valid.join(winners.select("table_id", F.col("seq").alias("_ws")), "table_id").filter(
        F.col("seq") != F.col("_ws")).select("seq", "table_id", F.lit("later_request").alias("reason"))
    rejected = r.filter(F.col("reason").isNotNull()).select("seq", "table_id", "reason").unionByName(later)
    upd = winners.select("table_id", F.col("reserved_for").alias("_t"), F.lit(True).alias("_hit"))
    nxt = tables.join(upd, "table_id", "left").select(
        "table_id", "table_number", "seats",
        F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("reserved")).alias("reserved"),
        F.when(F.col("_hit"), F.col("_t")).otherwise(F.col("reserved_for")).alias("reserved_for"))
    return winners, rejected, nxt


def cancel_reservations(tables: DataFrame, table_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clear the flag and the time of the named tables.

    Returns ``(report, next_tables)``; the report holds each named table's
    stored ``reserved_before`` and ``reserved_for_before``.
    """
    named = table_ids.select("table_id").distinct()
    report = tables.join(named, "table_id", "left_semi").select(
        "table_id", F.col("reserved").alias("reserved_before"),
        F.col("reserved_for").alias("reserved_for_before"))
    hit = named.withColumn("_hit", F.lit(True))
    nxt = tables.join(hit, "table_id", "left").select(
        "table_id", "table_number", "seats",
        F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("reserved")).alias("reserved"),
        F.when(F.col("_hit"), F.lit(None)).otherwise(F.col("reserved_for"))
        .cast("timestamp_ntz").alias("reserved_for"))
    return report, nxt
