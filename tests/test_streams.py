"""Streaming the feeds in pieces, with a restart, ends where the batch jobs end."""

from __future__ import annotations

import tempfile
import time

import pytest

from pyspark.sql import functions as F

from comparing import duck, rows_of, same_rows
from tavola.operators import menu_changes as mc
from tavola.operators import settlement
from tavola.sources.tables import Restaurant, load_table
from tavola.plans import streams
from tavola.plans.streams import SHIFT_CLOSE_STREAM_SQL
from tavola.streaming import feeds
from tavola.streaming.shifts import rejected_closings, shift_close_stream


def _split(spark, df, key, parts, folder, time_col=None):
    """Write the feed as ``parts`` files.

    In shuffled id order (later files hold earlier events), or, with
    ``time_col``, in time order so that every file comes after the last.
    """
    n = df.count()
    if time_col is None:
        ordered = df.withColumn("_p", (F.hash(key) % parts + parts) % parts)
    else:
        from pyspark.sql import Window
        ordered = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(time_col, key)) - 1)
    for p in range(parts):
        ordered.filter(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{p}")
    return n


def _stream_twice(spark, feed_df, key, run, time_col=None, later=(2, 3)):
    """Stream the first two pieces, stop, add the rest (in ``later`` order), and stream again."""
    src = tempfile.mkdtemp(prefix="tavola-feed-")
    out = tempfile.mkdtemp(prefix="tavola-out-")
    stage = tempfile.mkdtemp(prefix="tavola-stage-")
    _split(spark, feed_df, key, 4, stage, time_col)
    for p in range(2):
        spark.read.parquet(f"{stage}/part{p}").write.parquet(f"{src}/f{p}")
    first = run(f"{src}/*", out)
    for p in later:
        time.sleep(1.1)
        spark.read.parquet(f"{stage}/part{p}").write.parquet(f"{src}/f{p}")
    return first, run(f"{src}/*", out)


@pytest.mark.parametrize("time_col,later", [(None, (2, 3)), ("event_at", (2, 3)), ("event_at", (3, 2))],
                         ids=["late", "in_order", "one_piece_late"])
def test_status_stream_equals_batch(spark, sf_small, time_col, later):
    db = Restaurant(spark, sf_small)
    feed = db.order_events.unionByName(db.order_events.limit(5))

    def run(folder, out):
        store = feeds.status_change_stream(spark, sf_small, folder, out, f"{out}/_ckpt",
                                           max_files_per_trigger=1)
        return store

    _, store = _stream_twice(spark, feed, "event_id", run, time_col, later)
    want, want_orders, want_ing = settlement.apply_status_changes(
        db.order_events, db.guest_orders, db.order_items, db.recipes, db.ingredients,
        db.employees, db.positions)
    assert rows_of(store.read("result")) == rows_of(want)
    assert rows_of(store.read("ingredients")) == rows_of(want_ing)
    got_orders = feeds.current_orders(db.guest_orders, store.read("orders_changed"))
    assert rows_of(got_orders) == rows_of(want_orders)


@pytest.mark.parametrize("time_col", [None, "changed_at"], ids=["late", "in_order"])
def test_menu_stream_equals_batch(spark, sf_odd, time_col):
    db = Restaurant(spark, sf_odd)

    def run(folder, out):
        return feeds.menu_change_stream(spark, sf_odd, folder, out, f"{out}/_ckpt",
                                        max_files_per_trigger=1)

    _, store = _stream_twice(spark, db.menu_changes, "change_id", run, time_col)
    want, tables = mc.apply_menu_changes(db.menu_changes, db.ingredients, db.recipes, db.dishes)
    assert rows_of(store.read("result")) == rows_of(want)
    for name in ("ingredients", "recipes", "dishes"):
        assert rows_of(store.read(name)) == rows_of(tables[name])


def test_landing_and_windows(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    events = db.order_events

    def land(folder, out):
        return feeds.land_order_events(spark, folder, out, f"{out}/_ckpt", max_files_per_trigger=1)

    _, (good, bad) = _stream_twice(spark, events, "event_id", land)
    distinct = events.dropDuplicates(["event_id"])
    ok = F.coalesce(F.col("new_status").isin("created", "cooking", "ready"), F.lit(False))
    assert rows_of(good) == rows_of(distinct.filter(ok))
    assert rows_of(bad) == rows_of(distinct.filter(~ok))

    def windows(folder, out):
        return feeds.kitchen_load_windows(spark, folder, out, f"{out}/_ckpt", max_files_per_trigger=1)

    _, got = _stream_twice(spark, events, "event_id", windows)
    assert rows_of(got) == rows_of(feeds.window_counts(distinct.filter(ok)))


def test_shift_stream_credits_each_shift_once(spark, sf_odd):
    closings = load_table(spark, f"{sf_odd}/shift_closings.parquet", "shift_closings")

    def run(folder, out):
        return shift_close_stream(spark, sf_odd, folder, out, f"{out}/_ckpt", max_files_per_trigger=1)

    _, store = _stream_twice(spark, closings.unionByName(closings.limit(7)), "closing_id", run)
    same_rows(store.read("result"), duck(sf_odd), SHIFT_CLOSE_STREAM_SQL)


def test_an_earlier_closing_takes_the_place_of_a_later_one(spark, tmp_path):
    base, feed = str(tmp_path / "base"), str(tmp_path / "feed")
    at = "timestamp_ntz'2026-05-17 {}'".format
    spark.sql(f"select 1L shift_id, date'2026-05-17' shift_date, {at('08:00')} starts_at, {at('16:00')} ends_at "
              f"union all select 2L, date'2026-05-17', {at('08:00')}, {at('16:00')}").write.parquet(f"{base}/shifts.parquet")
    spark.sql("select * from values (1L, 7L, 1L), (2L, 7L, 1L), (3L, 8L, 1L), (4L, 9L, 2L), (5L, 99L, 1L) "
              "as t(assignment_id, employee_id, shift_id)").write.parquet(f"{base}/shift_assignments.parquet")
    spark.sql("select employee_id, hours from values (7L, 10), (8L, null), (9L, 5) as t(employee_id, hours)").write.parquet(
        f"{base}/employees.parquet")

    def send(*rows):
        spark.sql(" union all ".join(f"select {i}L closing_id, {shift}L shift_id, {at(time)} closed_at"
                                     for i, shift, time in rows)).coalesce(1).write.mode("append").parquet(feed)
        store = shift_close_stream(spark, base, feed, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        return store, {r.employee_id: (r.hours_before, r.added, r.hours_after) for r in store.read("result").collect()}

    assert send((5, 1, "15:31"), (6, 1, "17:00"), (7, 3, "17:00"))[1] == {7: (10, 8, 18), 8: (None, 8, 8)}
    assert send((4, 1, "12:29"), (5, 1, "15:31"), (3, 1, "08:00"))[1] == {7: (10, 4, 14), 8: (None, 4, 4)}
    store, hours = send((9, 2, "08:29"), (5, 1, "15:31"))
    assert hours == {7: (10, 4, 14), 8: (None, 4, 4), 9: (5, 0, 5)}
    assert {r.employee_id: r.hours for r in store.read("employees").collect()} == {7: 14, 8: 4, 9: 5}
    assert sorted((r.closing_id, r.reason) for r in rejected_closings(store).collect()) == [
        (3, "bad_time"), (5, "already_closed"), (6, "already_closed"), (7, "unknown_shift")]


def test_change_feed_names_its_kinds(spark):
    with pytest.raises(ValueError, match="status"):
        feeds.change_feed(spark, "tables", "/nonexistent", "/nonexistent", "/nonexistent", "/nonexistent")


AT = "timestamp_ntz '2026-05-01 12:00:00'"
SMALL_TABLES = {
    "positions": ["id as position_id", "'cook' as title", "cast(100 as decimal(10,2)) as salary"],
    "employees": ["id as employee_id", "id as position_id", "10 as hours", "'active' as status"],
    "ingredients": ["id as ingredient_id", "cast(9 as decimal(10,3)) as stock", "date '2027-01-01' as expires_on",
                    "cast(3 as decimal(10,2)) as purchase_price"],
    "dishes": ["id as dish_id", "cast(1 as decimal(10,2)) as cost", "cast(2 as decimal(10,2)) as price"],
    "recipes": ["id as recipe_id", "id as dish_id", "id as ingredient_id", "cast(1 as decimal(10,3)) as amount"],
    "guest_orders": ["id as order_id", "id as waiter_id", "'created' as status", f"{AT} as created_at"],
    "order_items": ["id as item_id", "id as order_id", "id as dish_id", "1 as quantity"],
    "shifts": ["id as shift_id", f"{AT} as starts_at"],
    "shift_assignments": ["id as assignment_id", "id as employee_id", "id as shift_id"],
    "order_events": ["id as event_id", "id as order_id", "'cooking' as new_status", f"{AT} as event_at"],
    "menu_changes": ["id as change_id", f"{AT} as changed_at", "'price' as op", "id as ingredient_id",
                     "cast(4 as decimal(10,2)) as purchase_price"],
    "shift_closings": ["id as closing_id", "id as shift_id", f"{AT} + interval 8 hours as closed_at"],
}


@pytest.mark.parametrize("stream,rows", [
    (streams.land_order_events, 6),
    (streams.kitchen_load_windows, 1),
    (streams.menu_change_stream, 6),
    (streams.shift_close_stream, 6),
    (streams.status_change_stream, 6),
], ids=lambda x: getattr(x, "__name__", ""))
def test_feed_in_a_folder_of_part_files(spark, tmp_path, stream, rows):
    for name, columns in SMALL_TABLES.items():
        spark.range(0, 6, 1, 3).selectExpr(*columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert stream(spark, str(tmp_path)).count() == rows
