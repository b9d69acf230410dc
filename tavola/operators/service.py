"""A day's service from the requests of the waiters' and kitchen terminals."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import first_reason
from tavola.operators.orders import place_orders
from tavola.operators.settlement import apply_status_changes
from tavola.schemas import COOKING, READY, SUM_MONEY
from tavola.session import materialize


class ServiceDay(NamedTuple):
    """What a day's requests lead to: a row for each cart, the new rows, the next stock and the refused requests."""

    carts: DataFrame
    orders: DataFrame
    items: DataFrame
    ingredients: DataFrame
    refused: DataFrame


def serve(requests: DataFrame, orders: DataFrame, items: DataFrame, dishes: DataFrame, tables: DataFrame,
          employees: DataFrame, positions: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> ServiceDay:
    """Turn carts into orders for the named waiters, cook them one step at a time and write off stock.

    ``requests`` has ``request_id, cart_id, action, table_id, employee_id,
    dish_id, quantity, requested_at``; a repeated ``request_id`` counts once.
    A cart's first ``open`` gives its table, waiter and time, and all its
    ``add`` requests are its lines. Carts are placed first, by the rules of
    ``place_orders``. Then the other requests apply by time and id: ``start``
    moves an order from created to cooking with the named cook, ``finish``
    from cooking to ready, by the strict rules of ``apply_status_changes``.

    ``carts`` has ``cart_id, order_id, waiter_id, cook_id, status, total,
    closed_at, reason, refused``: the order as it ends, or the reason why the
    cart was rejected, and how many of its other requests had no effect.
    ``refused`` lists those requests with their reason, also those of carts
    that were never opened (``not_opened``).
    """
    req = materialize(requests.dropDuplicates(["request_id"]))
    opened = req.filter(F.col("action") == "open").groupBy("cart_id").agg(
        F.min(F.struct("requested_at", "request_id", "table_id", "employee_id")).alias("o"))
    opened = materialize(opened.select("cart_id", F.col("o.request_id").alias("first_id"), "o.table_id",
                                       F.col("o.employee_id").alias("waiter_id"),
                                       F.col("o.requested_at").alias("created_at")))
    lines = req.filter(F.col("action") == "add").join(opened.select("cart_id"), "cart_id", "left_semi").select(
        "cart_id", F.struct("requested_at", "request_id").alias("line_seq"), "dish_id", "quantity")
    placed, new_orders, new_items = place_orders(opened, lines, orders, items, dishes, tables, employees, positions)
    placed = materialize(placed.select("cart_id", "order_id", "reason"))

    others = (req.filter(~F.col("action").eqNullSafe("add"))
              .join(opened.select(F.col("first_id").alias("request_id")), "request_id", "left_anti")
              .join(placed, "cart_id", "left")
              .withColumn("new_status", F.when(F.col("action") == "start", COOKING).when(F.col("action") == "finish", READY))
              .withColumn("why", first_reason(
                  (F.col("order_id").isNull() & F.col("reason").isNull(), "not_opened"),
                  (F.col("reason").isNotNull(), "cart_rejected"), (F.col("action") == "open", "already_open"),
                  (F.col("new_status").isNull(), "unknown_action"))))
    steps = others.filter(F.col("why").isNull()).select(
        F.col("request_id").alias("event_id"), "order_id", "new_status", F.col("requested_at").alias("event_at"),
        F.when(F.col("action") == "start", F.col("employee_id")).alias("cook_id"))
    report, served, next_ingredients = apply_status_changes(
        steps, new_orders, new_items, recipes, ingredients, employees, positions, strict=True)
    served = materialize(served)
    refused = materialize(
        others.filter(F.col("why").isNotNull()).select("request_id", "cart_id", F.col("why").alias("reason"))
        .unionByName(report.filter(F.col("reason").isNotNull()).join(placed.select("order_id", "cart_id"), "order_id")
                     .select(F.col("event_id").alias("request_id"), "cart_id", "reason")))
    carts = (placed.join(served.drop("table_id", "created_at"), "order_id", "left")
             .join(refused.groupBy("cart_id").agg(F.count("*").alias("refused")), "cart_id", "left")
             .select("cart_id", "order_id", "waiter_id", "cook_id", "status", F.col("total").cast(SUM_MONEY).alias("total"),
                     "closed_at", "reason", F.coalesce("refused", F.lit(0)).cast("long").alias("refused")))
    return ServiceDay(carts, served, new_items, next_ingredients, refused)
