"""Orders and kitchen: order history, the kitchen queue and receipts.

Line contents are gathered per order (an order's lines are few), never per
dish or waiter, so no hot key is collected into one group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import contains_text, money_sum, ts
from tavola.functions.ids import rank_rows
from tavola.schemas import ACTIVE, KITCHEN_TITLES, OPEN_STATUSES, READY, WAITER_TITLE

NO_COOK = "—"


def order_contents(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Per order with a line of a known dish: ``contents`` and ``known_lines``.

    contents joins 'dish_name xQUANTITY' by dish name (binary), then item id,
    with ', '; lines with a NULL quantity are left out, and contents is NULL
    when none remain.
    """
    lines = items.select("item_id", "order_id", "dish_id", "quantity").join(
        dishes.select("dish_id", "dish_name"), "dish_id")
    text = F.when(F.col("quantity").isNotNull(),
                  F.concat(F.col("dish_name"), F.lit(" x"), F.col("quantity").cast("string")))
    g = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("known_lines"),
        F.sort_array(F.collect_list(F.when(text.isNotNull(), F.struct(
            F.col("dish_name"), F.col("item_id"), text.alias("t"))))).alias("_parts"))
    joined = F.array_join(F.transform("_parts", lambda p: p["t"]), ", ")
    return g.select("order_id", "known_lines",
                    F.when(F.size("_parts") > 0, joined).alias("contents"))


def order_history(orders: DataFrame, items: DataFrame, dishes: DataFrame, tables: DataFrame,
                  employees: DataFrame, date_from: datetime | None = None,
                  date_to: datetime | None = None, dish: str | None = None,
                  status: str | None = None, table_number: int | None = None) -> DataFrame:
    """One row per order with table, waiter, cook, contents, status, total, times.

    Orders are kept when created in ``[date_from, date_to)``, their table
    and waiter exist and they have a line of a known dish. ``dish`` keeps
    whole orders holding a dish whose name contains the text (case ignored).
    Cook is the text ``—`` when unknown or unset.
    """
    o = orders
    if date_from is not None:
        o = o.filter(F.col("created_at") >= ts(date_from))
    if date_to is not None:
        o = o.filter(F.col("created_at") < ts(date_to))
    if status is not None:
        o = o.filter(F.col("status") == status)
    # Lines are cut down by the order filters alone (a cheap scan), before
    # the headers meet the table and staff dimensions.
    lines = items.join(o.select("order_id"), "order_id", "left_semi")
    o = o.join(tables.select("table_id", "table_number"), "table_id")
    if table_number is not None:
        o = o.filter(F.col("table_number") == table_number)
    waiters = employees.select(F.col("employee_id").alias("waiter_id"),
                               F.col("full_name").alias("waiter"))
    cooks = employees.select(F.col("employee_id").alias("cook_id"), F.col("full_name").alias("_cook"))
    o = o.join(waiters, "waiter_id").join(cooks, "cook_id", "left")
    if dish is not None and dish.strip():
        wanted = dishes.filter(contains_text("dish_name", dish)).select("dish_id")
        with_dish = lines.join(wanted, "dish_id", "left_semi").select("order_id")
        lines = lines.join(with_dish, "order_id", "left_semi")
    contents = order_contents(lines, dishes)
    out = o.join(contents, "order_id")
    return out.select(
        "order_id", "table_number", "waiter",
        F.coalesce(F.col("_cook"), F.lit(NO_COOK)).alias("cook"),
        "contents", "status", "total", "created_at", "closed_at")


def kitchen_queue(orders: DataFrame, items: DataFrame, dishes: DataFrame,
                  tables: DataFrame) -> DataFrame:
    """Every line of every created or cooking order, numbered in queue order.

    Queue order: creation time (NULL last), order id, dish name (binary),
    item id. The order's header total repeats on each line.
    """
    open_orders = orders.filter(F.col("status").isin(*OPEN_STATUSES)).select(
        "order_id", "table_id", F.col("total").alias("order_total"), "status", "created_at")
    o = open_orders.join(tables.select("table_id", "table_number"), "table_id")
    lines = (items.select("item_id", "order_id", "dish_id", "quantity")
             .join(o, "order_id")
             .join(dishes.select("dish_id", "dish_name"), "dish_id"))
    order = [F.col("created_at").asc_nulls_last(), F.col("order_id").asc(),
             F.col("dish_name").asc(), F.col("item_id").asc()]
    ranked = rank_rows(lines, order, "queue_pos")
    return ranked.select("queue_pos", "item_id", "order_id", "table_number", "dish_name",
                         "quantity", "order_total", "status", "created_at")


def receipt_lines(items: DataFrame, dishes: DataFrame,
                  order_ids: DataFrame | None = None) -> DataFrame:
    """Lines with today's menu price beside the stored line total."""
    if order_ids is not None:
        items = items.join(order_ids.select("order_id"), "order_id", "left_semi")
    j = items.join(dishes.select("dish_id", "dish_name", F.col("price").alias("unit_price")),
                   "dish_id")
    return j.select("item_id", "order_id", "dish_name", "quantity", "unit_price", "line_total")


def receipt_totals(orders: DataFrame, items: DataFrame, tables: DataFrame,
                   employees: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Receipt header and summed lines per order, or why no receipt can be issued.

    error: NULL for a ready order with lines, ``not_ready`` for any other
    status, ``no_lines`` for a ready order without lines.
    """
    if order_ids is not None:
        orders = orders.join(order_ids.select("order_id"), "order_id", "left_semi")
        items = items.join(order_ids.select("order_id"), "order_id", "left_semi")
    sums = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"),
                                         money_sum("line_total").alias("total"))
    j = (orders.select("order_id", "created_at", "table_id", "waiter_id", "status")
         .join(tables.select("table_id", "table_number"), "table_id", "left")
         .join(employees.select(F.col("employee_id").alias("waiter_id"),
                                F.col("full_name").alias("waiter")), "waiter_id", "left")
         .join(sums, "order_id", "left"))
    error = (F.when(~F.coalesce(F.col("status") == READY, F.lit(False)), F.lit("not_ready"))
             .when(F.col("_n").isNull(), F.lit("no_lines")))
    return j.select("order_id", "created_at", "table_number", "waiter", "total",
                    error.alias("error"))


def staff_in_role(employees: DataFrame, positions: DataFrame, role: str | None = None) -> DataFrame:
    """``employee_id, role`` of active waiters and cooks, or of one ``role`` only."""
    staff = employees.filter(F.col("status") == ACTIVE).select("employee_id", "position_id").join(
        positions.select("position_id", "title"), "position_id")
    of_title = (F.when(F.col("title") == WAITER_TITLE, F.lit("waiter"))
                .when(F.col("title").isin(*KITCHEN_TITLES), F.lit("cook")))
    return staff.select("employee_id", of_title.alias("role")).filter(
        F.col("role").isNotNull() if role is None else F.col("role") == role)


def default_staff(employees: DataFrame, positions: DataFrame) -> DataFrame:
    """The default waiter and cook: lowest id among active staff of each role."""
    return staff_in_role(employees, positions).groupBy("role").agg(F.min("employee_id").alias("employee_id"))


def default_id(employees: DataFrame, positions: DataFrame, role: str) -> int | None:
    """The default employee id of ``role`` (one aggregated value), or None."""
    row = default_staff(employees, positions).filter(F.col("role") == role).first()
    return int(row["employee_id"]) if row is not None else None


def named_or_default(requests: DataFrame, column: str, employees: DataFrame, positions: DataFrame, role: str) -> DataFrame:
    """``requests`` with ``column`` as the employee who serves each one.

    A named employee stays if active and in ``role``, else NULL takes the
    place; NULL, or no such column, means the default employee.
    """
    default = F.lit(default_id(employees, positions, role)).cast("long")
    if column not in requests.columns:
        return requests.withColumn(column, default)
    able = staff_in_role(employees, positions, role).select(F.col("employee_id").alias(column),
                                                            F.col("employee_id").alias("_able"))
    return requests.join(able, column, "left").withColumn(
        column, F.when(F.col(column).isNull(), default).otherwise(F.col("_able"))).drop("_able")


def place_orders(carts: DataFrame, cart_lines: DataFrame, orders: DataFrame, items: DataFrame,
                 dishes: DataFrame, tables: DataFrame, employees: DataFrame,
                 positions: DataFrame, as_of: datetime | None = None
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Turn carts into new ``created`` orders priced at today's menu.

    ``carts`` has ``cart_id, table_id`` and may name the waiter in
    ``waiter_id`` (NULL: the default one) and the time in ``created_at``;
    ``cart_lines`` has ``cart_id, line_seq, dish_id, quantity`` (a repeated
    dish stays a separate line). A cart is rejected with the first reason that holds: ``table_not_free``
    (unknown table or ``reserved`` not exactly false), ``no_waiter`` (the
    named one isn't an active waiter, or there is none),
    ``empty``, ``unknown_dish``, ``bad_quantity`` (NULL or below 1). A
    rejected cart writes nothing. Accepted carts get order ids after the
    last one in cart order; line total = quantity x current price.

    Returns ``(report, new_orders, new_items)``: the report has ``cart_id,
    order_id, line_count, total, reason``.
    """
    from tavola.operators.inserts import append_rows
    from tavola.operators.reservations import usable
    from tavola.schemas import MONEY, SUM_MONEY
    from tavola.session import materialize

    given = ["created_at"] if "created_at" in carts.columns else []
    free = usable(tables).select("table_id", F.lit(True).alias("_free"))
    priced = cart_lines.join(dishes.select("dish_id", "price"), "dish_id", "left")
    per_cart = priced.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max(F.col("price").isNull().cast("int")).alias("_unknown"),
        F.max((F.col("quantity").isNull() | (F.col("quantity") < 1)).cast("int")).alias("_badq"),
        F.sum((F.col("quantity") * F.col("price")).cast(MONEY)).alias("_total"))
    c = (named_or_default(carts, "waiter_id", employees, positions, "waiter")
         .select("cart_id", "table_id", "waiter_id", *given)
         .join(free, "table_id", "left").join(per_cart, "cart_id", "left"))
    reason = (F.when(F.col("_free").isNull(), F.lit("table_not_free"))
              .when(F.col("waiter_id").isNull(), F.lit("no_waiter"))
              .when(F.col("_lines").isNull(), F.lit("empty"))
              .when(F.col("_unknown") == 1, F.lit("unknown_dish"))
              .when(F.col("_badq") == 1, F.lit("bad_quantity")))
    c = materialize(c.withColumn("reason", reason))
    ok = c.filter(F.col("reason").isNull())
    headers = materialize(append_rows("guest_orders", orders, ok.select(
        "cart_id", "table_id", "waiter_id", *given, F.col("_total").alias("total")), "cart_id", as_of))
    id_map = headers.select("cart_id", "order_id")
    new_orders = headers.drop("cart_id")
    lines = priced.join(id_map, "cart_id").select(
        "cart_id", "line_seq", "order_id", "dish_id", "quantity",
        (F.col("quantity") * F.col("price")).cast(MONEY).alias("line_total"))
    new_items = materialize(append_rows("order_items", items, lines, "cart_id",
                                        tie_breakers=["line_seq"]).drop("cart_id"))
    report = c.join(id_map, "cart_id", "left").select(
        "cart_id", "order_id",
        F.when(F.col("reason").isNull(), F.col("_lines")).cast("int").alias("line_count"),
        F.when(F.col("reason").isNull(), F.col("_total")).cast(SUM_MONEY).alias("total"),
        "reason")
    return report, new_orders, new_items


def start_cooking(order_ids: DataFrame, orders: DataFrame, items: DataFrame,
                  recipes: DataFrame, ingredients: DataFrame, employees: DataFrame,
                  positions: DataFrame, as_of_date) -> tuple[DataFrame, DataFrame]:
    """Move created orders to cooking with the cook named in ``cook_id``, or the default one.

    Of several requests for an order, one that names the lowest id counts.
    Refused with ``not_created`` (unknown or not created), ``expired`` (a
    line's dish has an ingredient expiring on or before ``as_of_date``) or
    ``no_cook`` (the named one isn't on the active kitchen staff, or there is
    none). Returns ``(report, next_orders)``; the report has
    ``order_id, outcome, reason, cook_id``.
    """
    from tavola.operators.menu import expired_dishes

    named = [F.min("cook_id").alias("cook_id")] if "cook_id" in order_ids.columns else []
    asked = order_ids.groupBy("order_id").agg(*named) if named else order_ids.select("order_id").distinct()
    req = named_or_default(asked, "cook_id", employees, positions, "cook").withColumnRenamed("cook_id", "_cook")
    bad_dishes = expired_dishes(recipes.select("dish_id").distinct(), recipes, ingredients,
                                as_of_date).filter("has_expired").select("dish_id")
    expired_orders = (items.join(req, "order_id", "left_semi").join(bad_dishes, "dish_id", "left_semi")
                      .select("order_id").distinct().withColumn("_exp", F.lit(True)))
    r = (req.join(orders.select("order_id", "status"), "order_id", "left")
         .join(expired_orders, "order_id", "left"))
    reason = (F.when(~F.coalesce(F.col("status") == "created", F.lit(False)), F.lit("not_created"))
              .when(F.col("_exp").isNotNull(), F.lit("expired"))
              .when(F.col("_cook").isNull(), F.lit("no_cook")))
    r = r.withColumn("reason", reason)
    report = r.select("order_id",
                      F.when(F.col("reason").isNull(), F.lit("cooking")).otherwise(F.lit("refused"))
                      .alias("outcome"), "reason",
                      F.when(F.col("reason").isNull(), F.col("_cook")).alias("cook_id"))
    moved = report.filter(F.col("reason").isNull()).select(
        "order_id", F.col("cook_id").alias("_new_cook"))
    nxt = orders.join(moved, "order_id", "left").withColumns({
        "status": F.when(F.col("_new_cook").isNotNull(), F.lit("cooking")).otherwise(F.col("status")),
        "cook_id": F.coalesce(F.col("_new_cook"), F.col("cook_id")),
    }).select(*orders.columns)
    return report, nxt
