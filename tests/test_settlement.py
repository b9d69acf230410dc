"""Batch settlement equals the plain sequential loop over the same requests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sequential import apply_events, complete_in_order
from tavola.operators import settlement
from tavola.schemas import AS_OF
from tavola.sources.tables import Restaurant


def _stock_map(df):
    return {r["ingredient_id"]: (None if r["stock"] is None else Decimal(r["stock"])) for r in df.collect()}


def test_complete_orders_equals_sequential(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    req = db.guest_orders.filter(F.col("status").isin("created", "cooking")).select("order_id")
    ids = [r["order_id"] for r in req.collect()]
    report, nxt_orders, nxt_ing = settlement.complete_orders(
        req, db.guest_orders, db.order_items, db.recipes, db.ingredients, AS_OF)
    got = {r["order_id"]: r["reason"] for r in report.collect()}
    want, want_stock = complete_in_order(sf_odd, ids, AS_OF.date())
    assert got == want
    got_stock = _stock_map(nxt_ing)
    assert got_stock == want_stock
    assert all(v is None or v >= 0 for v in got_stock.values())
    ready = {r["order_id"] for r in nxt_orders.filter(F.col("status") == "ready")
             .join(req, "order_id", "left_semi").collect()}
    assert ready == {o for o, why in want.items() if why is None}


def test_only_open_orders_are_completed(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    ready = db.guest_orders.filter(F.col("status") == "ready").select("order_id").limit(20)
    report, nxt_orders, nxt_ing = settlement.complete_orders(
        ready.union(spark.createDataFrame([(-5,)], "order_id bigint")), db.guest_orders, db.order_items, db.recipes,
        db.ingredients, AS_OF)
    assert {(r.outcome, r.reason) for r in report.collect()} == {("refused", "not_open")}
    assert _stock_map(nxt_ing) == _stock_map(db.ingredients)


def test_status_feed_equals_sequential(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    report, nxt_orders, nxt_ing = settlement.apply_status_changes(
        db.order_events, db.guest_orders, db.order_items, db.recipes, db.ingredients,
        db.employees, db.positions)
    got = {r["event_id"]: (r["outcome"], r["reason"], r["status_after"]) for r in report.collect()}
    want, want_stock, want_status = apply_events(sf_odd)
    assert got == want
    assert _stock_map(nxt_ing) == want_stock
    touched = {o for o in db.order_events.select("order_id").distinct().toPandas()["order_id"]}
    got_status = {r["order_id"]: r["status"] for r in nxt_orders.collect() if r["order_id"] in touched}
    assert got_status == {o: s for o, s in want_status.items() if o in touched}


def test_status_feed_reports_the_status_at_each_event(spark):
    from datetime import date, datetime

    from tavola.schemas import SCHEMAS

    t = lambda m: datetime(2026, 5, 18, 10, m)
    mk = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    orders = mk("guest_orders", [(1, 1, 1, None, "created", Decimal("1.00"), None, t(0)),
                                 (2, 1, 1, None, "cooking", Decimal("1.00"), None, t(0))])
    items = mk("order_items", [(1, 1, 1, 2, Decimal("1.00")), (2, 2, 1, 3, Decimal("1.00"))])
    recipes = mk("recipes", [(1, 1, 1, Decimal("1.000"))])
    ingredients = mk("ingredients", [(1, "flour", "kg", Decimal("4.000"), date(2026, 5, 1), date(2026, 6, 1),
                                      Decimal("1.00"))])
    positions = mk("positions", [(1, "cook", Decimal("1.00"))])
    employees = mk("employees", [(9, "C", 1, None, "p", 0, "active", "l")])
    events = mk("order_events", [
        (10, 1, "cooking", t(1)), (11, 1, "served", t(2)), (12, 2, "ready", t(3)), (13, 1, "ready", t(4)),
        (14, 1, "cancelled", t(5)), (15, 7, "ready", t(6)), (16, 2, None, t(7)), (13, 1, "ready", t(4))])
    report, nxt_orders, nxt_ing = settlement.apply_status_changes(
        events, orders, items, recipes, ingredients, employees, positions)
    got = {r["event_id"]: (r["outcome"], r["reason"], r["status_after"]) for r in report.collect()}
    assert got == {10: ("applied", None, "cooking"), 11: ("rejected", "bad_status", "cooking"),
                   12: ("applied", None, "ready"), 13: ("rejected", "short_stock", "cooking"),
                   14: ("rejected", "bad_status", "cooking"), 15: ("rejected", "unknown_order", None),
                   16: ("rejected", "bad_status", "ready")}
    assert {r["order_id"]: (r["status"], r["cook_id"]) for r in nxt_orders.collect()} == {
        1: ("cooking", 9), 2: ("ready", None)}
    assert nxt_ing.first()["stock"] == Decimal("1.000")
