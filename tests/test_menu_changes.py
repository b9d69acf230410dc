"""The menu change feed applied in batch equals a one-at-a-time replay."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

from sequential import apply_menu_feed
from tavola.operators import menu_changes as mc
from tavola.schemas import SCHEMAS
from tavola.sources.tables import Restaurant


def test_menu_feed_equals_sequential(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    report, tables = mc.apply_menu_changes(db.menu_changes, db.ingredients, db.recipes, db.dishes)
    prices, rec, touched, rejected = apply_menu_feed(sf_odd)
    assert {r["ingredient_id"]: Decimal(r["purchase_price"]) for r in tables["ingredients"].collect()} == prices
    got_rec = {r["recipe_id"]: (r["dish_id"], r["ingredient_id"], r["amount"]) for r in tables["recipes"].collect()}
    assert got_rec == rec
    assert {r["dish_id"] for r in report.collect()} == touched
    assert {r["change_id"] for r in tables["rejected_changes"].collect()} == rejected


def test_price_only_feed(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    report, tables = mc.apply_price_changes(db.menu_changes, db.ingredients, db.recipes, db.dishes)
    prices, rec, touched, _ = apply_menu_feed(sf_odd, kinds=("price",))
    assert {r["ingredient_id"]: Decimal(r["purchase_price"]) for r in tables["ingredients"].collect()} == prices
    assert {r["dish_id"] for r in report.collect()} == touched


def test_recipe_only_feed(spark, sf_odd):
    db = Restaurant(spark, sf_odd)
    report, tables = mc.apply_recipe_changes(db.menu_changes, db.recipes, db.ingredients, db.dishes)
    _, rec, touched, _ = apply_menu_feed(sf_odd, kinds=("insert", "update", "delete"))
    got_rec = {r["recipe_id"]: (r["dish_id"], r["ingredient_id"], r["amount"]) for r in tables["recipes"].collect()}
    assert got_rec == rec
    assert {r["dish_id"] for r in report.collect()} == touched


def test_a_long_history_of_one_recipe_row(spark):
    """Thousands of made-up changes to one row, most at equal times, end as a plain replay does."""
    rng = random.Random(7)
    recipes = spark.createDataFrame([(1, 1, 1, Decimal("1.000"))], SCHEMAS["recipes"])
    feed = []
    for i in range(6000):
        op = rng.choice(("insert", "update", "update", "delete"))
        values = (None,) * 3 if op == "delete" else (rng.randrange(1, 9), 1, Decimal(rng.randrange(3)))
        feed.append((i, datetime(2026, 5, 18, 10, rng.randrange(60)), op, values[1], None, 1 if i % 50 else 2, values[0], values[2]))
    rng.shuffle(feed)
    dishes = spark.range(1, 8).selectExpr("id as dish_id")
    nxt, touched, rejected = mc.recipe_changes(
        spark.createDataFrame(feed, SCHEMAS["menu_changes"]), recipes, dishes, spark.range(1, 2).selectExpr("id as ingredient_id"))
    rows, want_touched, want_rejected = {1: (1, Decimal(1))}, set(), set()
    for change, _, op, _, _, row, dish, amount in sorted(feed, key=lambda c: (c[1], c[0])):
        valid = op == "delete" or dish < 8 and amount > 0
        if (row in rows) == (op == "insert") or not valid:
            want_rejected.add(change)
            continue
        want_touched |= {rows[row][0]} if row in rows else set()
        if op == "delete":
            del rows[row]
        else:
            rows[row] = dish, amount
            want_touched.add(dish)
    assert {r.recipe_id: (r.dish_id, r.amount) for r in nxt.collect()} == rows
    assert {r.dish_id for r in touched.collect()} == want_touched
    assert {r.change_id for r in rejected.collect()} == want_rejected
