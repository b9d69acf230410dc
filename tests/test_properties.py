"""Laws the operators must keep, checked on the given tables."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tavola.operators import menu, menu_changes, sales, settlement, stock
from tavola.plans import reports
from tavola.schemas import AS_OF
from tavola.sources.tables import Restaurant


def _totals(df):
    r = df.agg(F.sum("order_count").alias("n"), F.sum("revenue").alias("r")).first()
    return r["n"], r["r"]


def test_calendar_reports_have_equal_totals(spark, sf_odd):
    orders = Restaurant(spark, sf_odd).guest_orders
    a = _totals(sales.sales_by_weekday(orders))
    assert a == _totals(sales.sales_by_daypart(orders)) == _totals(sales.sales_by_month(orders))


def test_partial_recost_equals_full_recost(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    some = db.dishes.filter(F.col("dish_id") % 3 == 0).select("dish_id")
    part = {tuple(r) for r in menu.recost_dishes(db.dishes, db.recipes, db.ingredients, some).collect()}
    full = {tuple(r) for r in menu.recost_dishes(db.dishes, db.recipes, db.ingredients)
            .join(some, "dish_id", "left_semi").collect()}
    assert part == full


def test_touched_recost_equals_full_recost_after_price_changes(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    report, tables = menu_changes.apply_price_changes(db.menu_changes, db.ingredients, db.recipes, db.dishes)
    full = menu.recost_dishes(db.dishes, db.recipes, tables["ingredients"])
    assert {tuple(r) for r in report.collect()} == {
        tuple(r) for r in full.join(report.select("dish_id"), "dish_id", "left_semi").collect()}


def test_settlement_conserves_stock(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    req = db.guest_orders.filter(F.col("status").isin("created", "cooking")).select("order_id")
    report, _, nxt = settlement.complete_orders(req, db.guest_orders, db.order_items, db.recipes,
                                                db.ingredients, AS_OF)
    accepted = report.filter(F.col("reason").isNull()).select("order_id")
    used = (stock.ingredient_demand(db.order_items, db.recipes, db.ingredients, accepted)
            .groupBy("ingredient_id").agg(F.sum("required").alias("used")))
    before = {r["ingredient_id"]: r["stock"] for r in db.ingredients.collect()}
    after = {r["ingredient_id"]: r["stock"] for r in nxt.collect()}
    spent = {r["ingredient_id"]: r["used"] for r in used.collect() if r["used"] is not None}
    for ing, was in before.items():
        if was is None:
            assert after[ing] is None
            continue
        assert after[ing] == was - spent.get(ing, Decimal(0))
        assert after[ing] >= 0 or was < 0


REPORTS = [n for n in dir(reports) if not n.startswith("_") and n.upper() != n
           and callable(getattr(reports, n)) and getattr(getattr(reports, n), "__module__", "") == reports.__name__]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf_small, name):
    df = getattr(reports, name)(spark, sf_small)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    plan = buf.getvalue()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "Scan parquet" in plan
