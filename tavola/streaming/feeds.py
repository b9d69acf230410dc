"""Structured Streaming over the change feeds.

Every stream reads new feed files with ``readStream`` and handles each
micro-batch in ``foreachBatch``:

1. **Landing.** The batch's rows are deduplicated on their id and against
   what earlier batches landed for the same time span (copies of a row carry
   the same time, so other files are skipped by their statistics), then
   written to ``landed/batch=<id>``. A replayed batch id overwrites its own
   folder, so a restart neither loses nor repeats rows; the stream's
   checkpoint records which files were consumed.
2. **Applying.** The rows landed since the newest published state that
   they all come after are applied on top of that state: the previous state
   for an in-order batch, an older one when a batch holds late rows, the
   base snapshot when rows come before every state. Late rows thus take their
   place in event order. The next state is published as
   version ``<batch id>`` (``tavola.sources.snapshots``): a replayed batch
   rewrites its own version, and the final state equals the batch job over
   the whole feed, however the feed was split into micro-batches.

Shift closings need no landed rows, as each shift's state says which closing
counts (``tavola.streaming.shifts``).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import ts
from tavola.schemas import ORDER_STATUSES, SCHEMAS, SIDE_SCHEMAS, key_column
from tavola.session import path_exists
from tavola.sources.snapshots import SnapshotStore

BATCH_COL = "batch"
# The time column of each feed that is replayed in event order.
TIME_COLUMNS = {"order_events": "event_at", "menu_changes": "changed_at"}

log = logging.getLogger(__name__)


def feed_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the feed files of ``table`` in ``folder``.

    ``file_glob`` picks the feed by name where the folder holds other tables
    too. What it matches may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS.get(table) or SIDE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark takes a plain path for a folder; the braces make it a pattern, which may also match a file.
    return reader.parquet(f"{folder}/{{{file_glob}}}" if file_glob else folder)


def _read_landed(spark: SparkSession, root: str, table: str, upto: int | None = None) -> DataFrame:
    path = f"{root}/landed"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[table]).withColumn(BATCH_COL, F.lit(0).cast("long"))
    df = spark.read.parquet(path)
    if upto is not None:
        df = df.filter(F.col(BATCH_COL) < upto)
    return df


def land_batch(batch: DataFrame, batch_id: int, root: str, table: str) -> DataFrame:
    """Write the batch's new distinct rows under ``landed/batch=<id>``; return them."""
    spark = batch.sparkSession
    key, time = key_column(table), F.col(TIME_COLUMNS[table])
    first, last = batch.agg(F.min(time), F.max(time)).first()
    earlier = _read_landed(spark, root, table, batch_id)
    if first is not None:
        earlier = earlier.filter(time.isNull() | time.between(ts(first), ts(last)))
    fresh = batch.dropDuplicates([key]).join(earlier.select(key), key, "left_anti")
    fresh.write.mode("overwrite").parquet(f"{root}/landed/{BATCH_COL}={batch_id}")
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/landed/{BATCH_COL}={batch_id}")


def landed_feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Everything landed so far, one row per id, without the batch column."""
    df = _read_landed(spark, root, table)
    return df.drop(BATCH_COL).dropDuplicates([key_column(table)])


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], available_now: bool):
    """Run ``handle(batch, batch_id)`` on each micro-batch; return the query, ended if ``available_now``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_feed(stream: DataFrame, root: str, checkpoint: str, table: str,
             on_batch: Callable[[DataFrame, int], None] | None = None,
             available_now: bool = True):
    """Run the landing stream; ``on_batch(landed_rows, batch_id)`` applies what each batch landed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = land_batch(batch, batch_id, root, table)
        if on_batch is not None:
            on_batch(landed, batch_id)

    return run_batches(stream, checkpoint, handle, available_now)


# ---------------------------------------------------------------- order events

def split_valid_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events with a known status, and the rest (NULL or another status)."""
    ok = F.coalesce(F.col("new_status").isin(*ORDER_STATUSES), F.lit(False))
    return events.filter(ok), events.filter(~ok)


def land_order_events(spark: SparkSession, folder: str, out_root: str, checkpoint: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Land the status feed exactly once; return ``(events, quarantined)``."""
    stream = feed_stream(spark, folder, "order_events", file_glob, max_files_per_trigger)
    run_feed(stream, out_root, checkpoint, "order_events")
    good, bad = split_valid_events(landed_feed(spark, out_root, "order_events"))
    return good, bad


WINDOW = timedelta(minutes=15)


def window_start(col: str) -> F.Column:
    """Start of the 15-minute window, aligned to the hour, holding ``col`` (as written)."""
    c = F.col(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                (F.floor(F.minute(c) / 15) * 15).cast("int"), F.lit(0))


def window_counts(events: DataFrame) -> DataFrame:
    """Distinct events and orders per (15-minute window, status)."""
    return events.groupBy(window_start("event_at").alias("window_start"), "new_status").agg(
        F.countDistinct("event_id").alias("events"), F.countDistinct("order_id").alias("orders"))


def kitchen_load_windows(spark: SparkSession, folder: str, out_root: str, checkpoint: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Streaming kitchen load per 15-minute window, updated when late events arrive.

    Each batch recounts only the windows its new events fall in, from the
    landed events of those windows, and replaces them in the window table.
    """
    store = SnapshotStore(spark, f"{out_root}/windows")

    def on_batch(landed: DataFrame, batch_id: int) -> None:
        new_good, _ = split_valid_events(landed)
        touched = new_good.select(window_start("event_at").alias("window_start")).distinct()
        first, last = touched.agg(F.min("window_start"), F.max("window_start")).first()
        good, _ = split_valid_events(_read_landed(spark, out_root, "order_events"))
        if first is not None:
            good = good.filter(F.col("event_at").between(ts(first), ts(last + WINDOW)))
        fresh = window_counts(good.withColumn("window_start", window_start("event_at")).join(
            touched, "window_start", "left_semi").drop("window_start"))
        prev = store.latest(before=f"{batch_id:012d}")
        if prev is None:
            table = fresh
        else:
            table = store.read("windows", prev).join(touched, "window_start", "left_anti").unionByName(fresh)
        store.publish({"windows": table}, f"{batch_id:012d}")

    stream = feed_stream(spark, folder, "order_events", file_glob, max_files_per_trigger)
    run_feed(stream, out_root, checkpoint, "order_events", on_batch)
    return store.read("windows")


def current_orders(base_orders: DataFrame, changed: DataFrame) -> DataFrame:
    """The full orders table: the base with the stream's changed rows laid over it."""
    return base_orders.join(changed.select("order_id"), "order_id", "left_anti").unionByName(changed)


def replay_point(store: SnapshotStore, out_root: str, table: str, version: str, landed: DataFrame
                 ) -> tuple[str | None, DataFrame, DataFrame]:
    """Where to take up the replay of a feed for the batch that landed ``landed``.

    Returns the newest earlier version that all rows landed since come after
    and those rows, or None and all rows landed so far. The third result is
    the version's ``frontier`` table: for each version that a later batch may
    still take up, itself included, its latest row. A version that a row came
    too late for is left out for good, so old rows are never read to find this
    out.
    """
    spark, time, key = store.spark, TIME_COLUMNS[table], key_column(table)
    first, last = landed.agg(F.min(F.struct(time, key)), F.max(F.struct(time, key))).first()
    before = store.latest(before=version)
    known = [] if before is None else sorted(tuple(r) for r in store.read("frontier", before).collect())
    usable = [k for k in known if first is None or k[1] is None or k[1:] < tuple(first)]
    latest = max((tuple(k[1:]) for k in known if k[1] is not None), default=None)
    if last is not None:
        latest = max(tuple(last), latest or tuple(last))
    frontier = spark.createDataFrame([*usable, (version, *(latest or (None, None)))],
                                     "version string, at timestamp_ntz, id long")
    since = _read_landed(spark, out_root, table)
    if usable:
        since = since.filter(F.col(BATCH_COL) > int(usable[-1][0]))
    return usable[-1][0] if usable else None, since.drop(BATCH_COL).dropDuplicates([key]), frontier


def status_change_stream(spark: SparkSession, snapshot_dir: str, folder: str, out_root: str,
                         checkpoint: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> SnapshotStore:
    """Keep orders and stock current from the status feed; publish per batch.

    Each published version holds the outcome of every event so far
    (``result``), the orders the feed has changed (``orders_changed``, to be
    laid over the base table with ``current_orders``), the full stock table
    and the rejected events. A batch is applied on top of the newest
    earlier version that every event landed since comes after
    (``replay_point``): the previous version for an in-order batch, an
    older one for a batch with late events, the base snapshot when there is
    none. Late events thus take their place in event order.
    """
    from tavola.operators.settlement import apply_status_changes
    from tavola.sources.tables import Restaurant

    store = SnapshotStore(spark, f"{out_root}/state")

    def on_batch(landed: DataFrame, batch_id: int) -> None:
        db = Restaurant(spark, snapshot_dir)
        version = f"{batch_id:012d}"
        prev, since, frontier = replay_point(store, out_root, "order_events", version, landed)
        log.info("status batch %d: %s", batch_id,
                 f"on top of version {prev}" if prev else "replay from the base snapshot")
        if prev is not None:
            changed_prev = store.read("orders_changed", prev)
            orders_in = current_orders(db.guest_orders, changed_prev)
            report_new, orders_next, ing_next = apply_status_changes(
                since, orders_in, db.order_items, db.recipes, store.read("ingredients", prev),
                db.employees, db.positions)
            done = report_new.select("event_id")
            report = store.read("result", prev).join(done, "event_id", "left_anti").unionByName(report_new)
            touched = since.select("order_id").distinct()
            changed = changed_prev.join(touched, "order_id", "left_anti").unionByName(
                orders_next.join(touched, "order_id", "left_semi"))
        else:
            report, orders_next, ing_next = apply_status_changes(
                since, db.guest_orders, db.order_items, db.recipes, db.ingredients, db.employees,
                db.positions)
            changed = orders_next.join(since.select("order_id").distinct(), "order_id", "left_semi")
        store.publish({"result": report, "orders_changed": changed, "ingredients": ing_next,
                       "rejected_events": report.filter(F.col("outcome") == "rejected"),
                       "frontier": frontier}, version)

    stream = feed_stream(spark, folder, "order_events", file_glob, max_files_per_trigger)
    store.query = run_feed(stream, out_root, checkpoint, "order_events", on_batch, available_now)
    return store


def menu_change_stream(spark: SparkSession, snapshot_dir: str, folder: str, out_root: str,
                       checkpoint: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> SnapshotStore:
    """Keep ingredients, recipes and dish costs current from the menu feed; publish per batch.

    As for the status stream, the changes landed since the newest
    qualifying earlier version are applied on top of it (the touched dishes
    accumulate and are recosted on the final tables); with no qualifying
    version the landed feed is replayed from the base snapshot.
    """
    from tavola.operators import menu_changes as mc
    from tavola.sources.tables import Restaurant

    store = SnapshotStore(spark, f"{out_root}/state")

    def on_batch(landed: DataFrame, batch_id: int) -> None:
        db = Restaurant(spark, snapshot_dir)
        version = f"{batch_id:012d}"
        prev, since, frontier = replay_point(store, out_root, "menu_changes", version, landed)
        log.info("menu batch %d: %s", batch_id,
                 f"on top of version {prev}" if prev else "replay from the base snapshot")
        if prev is not None:
            ing, rec, dishes = (store.read("ingredients", prev), store.read("recipes", prev),
                                store.read("dishes", prev))
            latest, rej_p = mc.price_changes(since, ing)
            nxt_ing = mc.apply_prices(ing, latest)
            nxt_rec, touched_r, rej_r = mc.recipe_changes(since, rec, dishes, ing)
            touched_p = nxt_rec.join(latest.select("ingredient_id"), "ingredient_id", "left_semi").select(
                "dish_id")
            touched = (store.read("result", prev).select("dish_id").unionByName(touched_r)
                       .unionByName(touched_p).distinct())
            report, nxt_dishes = mc.recost_touched(dishes, nxt_rec, nxt_ing, touched)
            tables = {"ingredients": nxt_ing, "recipes": nxt_rec, "dishes": nxt_dishes,
                      "rejected_changes": store.read("rejected_changes", prev).unionByName(
                          rej_p.unionByName(rej_r))}
        else:
            report, tables = mc.apply_menu_changes(since, db.ingredients, db.recipes, db.dishes)
        store.publish({"result": report, **tables, "frontier": frontier}, version)

    stream = feed_stream(spark, folder, "menu_changes", file_glob, max_files_per_trigger)
    store.query = run_feed(stream, out_root, checkpoint, "menu_changes", on_batch, available_now)
    return store


def change_feed(spark: SparkSession, kind: str, feed_folder: str, snapshot_dir: str, out_root: str,
                checkpoint: str, file_glob: str | None = None, available_now: bool = True
                ) -> SnapshotStore:
    """Keep the snapshot tables current from a change feed.

    ``kind`` is ``status`` (order status events: orders and stock), ``menu``
    (purchase-price and recipe changes: ingredients, recipes and dish costs)
    or ``shifts`` (shift close events: worked hours). With ``available_now``
    the stream processes what has arrived and stops; otherwise it keeps
    running, one micro-batch a minute, until ``store.query.stop()``.
    """
    from tavola.streaming.shifts import shift_close_stream

    streams = {"status": status_change_stream, "menu": menu_change_stream, "shifts": shift_close_stream}
    if kind not in streams:
        raise ValueError(f"unknown feed kind {kind!r}; expected one of {sorted(streams)}")
    return streams[kind](spark, snapshot_dir, feed_folder, out_root, checkpoint, file_glob,
                         available_now=available_now)
