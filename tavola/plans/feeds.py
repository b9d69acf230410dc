"""Batch jobs over the two change feeds: order status events and menu changes.

Each job reads the snapshot tables and the whole feed from ``data_dir``,
applies the feed with the library's rules, publishes the next tables
together (see ``tavola.sources.snapshots``) and returns its report.
Rerunning a job recomputes from the same inputs and republishes the same
tables, so stock is never deducted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import settlement
from tavola.session import job_dir
from tavola.sources.snapshots import SnapshotStore
from tavola.sources.tables import Restaurant


def publish(spark: SparkSession, job: str, result: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish ``tables`` and the report together; return the written report."""
    store = SnapshotStore(spark, job_dir(spark, job))
    version = store.publish({"result": result, **tables})
    return store.read("result", version)


def status_feed_result(db: Restaurant):
    return settlement.apply_status_changes(db.order_events, db.guest_orders, db.order_items,
                                           db.recipes, db.ingredients, db.employees, db.positions)


def apply_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole order status feed; publish orders, stock and rejected events."""
    db = Restaurant(spark, data_dir)
    report, nxt_orders, nxt_ing = status_feed_result(db)
    rejected = report.filter(F.col("outcome") == "rejected")
    return publish(spark, "apply_status_changes", report, {
        "guest_orders": nxt_orders, "ingredients": nxt_ing, "rejected_events": rejected})


def _menu_job(spark: SparkSession, data_dir: str, job: str, kind: str) -> DataFrame:
    from tavola.operators import menu_changes as mc
    db = Restaurant(spark, data_dir)
    if kind == "price":
        report, tables = mc.apply_price_changes(db.menu_changes, db.ingredients, db.recipes, db.dishes)
    elif kind == "recipe":
        report, tables = mc.apply_recipe_changes(db.menu_changes, db.recipes, db.ingredients, db.dishes)
    else:
        report, tables = mc.apply_menu_changes(db.menu_changes, db.ingredients, db.recipes, db.dishes)
    return publish(spark, job, report, tables)


def apply_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's purchase-price changes and recost the dishes using them."""
    return _menu_job(spark, data_dir, "apply_price_changes", "price")


def apply_recipe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's recipe changes and recost every dish whose recipe changed."""
    return _menu_job(spark, data_dir, "apply_recipe_changes", "recipe")


def apply_menu_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole price and recipe feed and recost every touched dish."""
    return _menu_job(spark, data_dir, "apply_menu_changes", "all")


# The price-only feed job in plain SQL: last valid price per ingredient, then
# the recost of every dish with a recipe row naming a repriced ingredient.
APPLY_PRICE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM menu_changes WHERE op = 'price'),
v AS (SELECT c.* FROM c JOIN ingredients i ON i.ingredient_id = c.ingredient_id
      WHERE c.purchase_price IS NOT NULL AND c.purchase_price >= 0),
latest AS (SELECT ingredient_id, purchase_price FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY ingredient_id ORDER BY changed_at DESC, change_id DESC) AS rn
             FROM v) WHERE rn = 1),
ing AS (SELECT i.ingredient_id, COALESCE(l.purchase_price, i.purchase_price) AS purchase_price
        FROM ingredients i LEFT JOIN latest l ON l.ingredient_id = i.ingredient_id),
touched AS (SELECT DISTINCT dish_id FROM recipes WHERE ingredient_id IN (SELECT ingredient_id FROM latest)),
raw AS (SELECT r.dish_id, SUM(r.amount * g.purchase_price) AS raw
        FROM recipes r JOIN ing g ON g.ingredient_id = r.ingredient_id GROUP BY r.dish_id),
cost AS (SELECT d.dish_id, d.markup, d.cost AS stored_cost, d.price AS stored_price,
                CAST(COALESCE(ROUND(raw.raw, 2), 0) AS DECIMAL(10,2)) AS cost
         FROM dishes d JOIN touched t ON t.dish_id = d.dish_id LEFT JOIN raw ON raw.dish_id = d.dish_id)
SELECT dish_id, CASE WHEN markup IS NULL THEN stored_cost ELSE cost END AS cost,
       CASE WHEN markup IS NULL THEN stored_price ELSE CAST(ROUND(cost * (1 + markup), 2) AS DECIMAL(10,2)) END
         AS price,
       markup IS NULL AS rejected
FROM cost
"""
