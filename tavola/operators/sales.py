"""Sales analytics over ready orders.

Revenue counts only orders whose status is exactly ``ready``. The calendar
reports bucket on the close time and sum the stored header total; the dish
reports sum the stored line totals. Every report aggregates on the map side
first (partial aggregation), so a hot key such as the shared online till or
the bread sold with every order never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.columns import (daypart_name, daypart_no, money_sum, month_period,
                                      ts, weekday_name, weekday_no, zero_if_null)
from tavola.schemas import MONEY, READY


def ready_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("status") == READY)


def ready_closed(orders: DataFrame) -> DataFrame:
    """Ready orders with a close time: the input of the calendar reports."""
    return orders.filter((F.col("status") == READY) & F.col("closed_at").isNotNull())


def top_dishes(orders: DataFrame, items: DataFrame, dishes: DataFrame,
               start: datetime, end: datetime, n: int = 5) -> DataFrame:
    """The ``n`` dishes with the highest line revenue over a close-time period.

    Orders count when ready and closed between ``start`` and ``end``, both
    included (a bare end date counts only at midnight). Lines of unknown
    dishes drop. Ties on revenue go to the lower dish id; NULL revenue ranks
    last. Returns ``rank, dish_id, dish_name, units_sold, revenue``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    period = ready_orders(orders).filter(F.col("closed_at").between(ts(start), ts(end)))
    lines = items.select("order_id", "dish_id", "quantity", "line_total").join(
        period.select("order_id"), "order_id")
    per_dish = lines.groupBy("dish_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        money_sum("line_total").alias("revenue"))
    named = per_dish.join(dishes.select("dish_id", "dish_name"), "dish_id")
    order = [F.col("revenue").desc_nulls_last(), F.col("dish_id").asc()]
    best = named.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "dish_id", "dish_name", "units_sold", "revenue")


def table_sales(orders: DataFrame, tables: DataFrame) -> DataFrame:
    """Ready-order count and header revenue per table number.

    One row per distinct ``table_number`` (NULL is one group); idle numbers
    show 0. Orders are aggregated per ``table_id`` before the join, so the
    join only sees one row per table.
    """
    per_table = ready_orders(orders).groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("rev"))
    joined = tables.select("table_id", "table_number").join(per_table, "table_id", "left")
    return joined.groupBy("table_number").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("order_count"),
        zero_if_null(F.sum("rev")).alias("revenue"))


def revenue_by_table(orders: DataFrame, tables: DataFrame) -> DataFrame:
    """Ready-order revenue per table number, idle numbers at 0.00."""
    return table_sales(orders, tables).select("table_number", "revenue")


def sales_by_weekday(orders: DataFrame) -> DataFrame:
    """Orders and revenue per weekday of closing, 0 = Sunday first."""
    g = ready_closed(orders).groupBy(weekday_no("closed_at").alias("weekday_no")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("_rev"))
    return g.select("weekday_no", weekday_name(F.col("weekday_no")).alias("period"),
                    "order_count", zero_if_null(F.col("_rev")).alias("revenue"))


def sales_by_daypart(orders: DataFrame) -> DataFrame:
    """Orders and revenue per part of the day of closing.

    0 morning (6-11), 1 day (12-17), 2 evening (18-22), 3 night (23-5).
    """
    g = ready_closed(orders).groupBy(daypart_no("closed_at").alias("daypart_no")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("_rev"))
    return g.select("daypart_no", daypart_name(F.col("daypart_no")).alias("period"),
                    "order_count", zero_if_null(F.col("_rev")).alias("revenue"))


def sales_by_month(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of closing."""
    g = ready_closed(orders).groupBy(
        F.year("closed_at").alias("year"), F.month("closed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("_rev"))
    return g.select("year", "month", month_period(F.col("year"), F.col("month")).alias("period"),
                    "order_count", zero_if_null(F.col("_rev")).alias("revenue"))


def waiter_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per waiter and month of closing: ready orders, header revenue, lines.

    Lines are counted per order first, so the join sees one row per order.
    """
    line_counts = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    base = ready_closed(orders).select(
        "order_id", "waiter_id", "total",
        F.year("closed_at").alias("year"), F.month("closed_at").alias("month"))
    joined = base.join(line_counts, "order_id", "left")
    return joined.groupBy("waiter_id", "year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        zero_if_null(F.sum("total")).alias("revenue"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"))


def table_turnover(orders: DataFrame, tables: DataFrame) -> DataFrame:
    """Per dining table and day of creation: orders taken and orders made ready."""
    per_day = orders.filter(F.col("created_at").isNotNull()).groupBy(
        "table_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == READY, 1)).alias("ready_orders"))
    seats = tables.select("table_id", "seats")
    return per_day.join(seats, "table_id", "left").select(
        "table_id", "day", "seats", "orders", "ready_orders")


def line_sums(items: DataFrame) -> DataFrame:
    """Per order: number of lines and the sum of stored line totals."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), money_sum("line_total").alias("lines_total"))


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Ready orders whose header total disagrees with their summed line totals.

    Both NULL counts as agreeing; exactly one NULL as disagreeing.
    """
    sums = line_sums(items).select("order_id", "lines_total")
    ready = ready_orders(orders).select("order_id", F.col("total").alias("header_total"))
    joined = ready.join(sums, "order_id", "left")
    return joined.filter(~F.col("header_total").eqNullSafe(F.col("lines_total"))).select(
        "order_id", "header_total", "lines_total",
        (F.col("header_total") - F.col("lines_total")).cast("decimal(19,2)").alias("difference"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    g = ready_closed(orders).groupBy(
        F.year("closed_at").alias("year"), F.month("closed_at").alias("month")).agg(
        F.sum("total").alias("_rev"))
    return g.select("year", "month", zero_if_null(F.col("_rev")).alias("revenue"))


def dish_profitability(orders: DataFrame, items: DataFrame, dish_costs: DataFrame) -> DataFrame:
    """Units, line revenue, cost of goods and margin per dish over ready orders.

    ``dish_costs`` holds ``dish_id, cost`` as today's recipe costing gives it
    (``recost_dishes``); only dishes in it count.
    """
    lines = items.select("order_id", "dish_id", "quantity", "line_total").join(
        ready_orders(orders).select("order_id"), "order_id")
    # Aggregate per dish before meeting the dish table: one row per dish.
    per_dish = lines.groupBy("dish_id").agg(
        F.sum("quantity").alias("_units"), F.sum("line_total").alias("_rev"))
    joined = per_dish.join(dish_costs.select("dish_id", F.col("cost").alias("unit_cost")), "dish_id")
    cogs = (F.col("_units").cast("decimal(20,0)") * F.col("unit_cost"))
    return joined.select(
        "dish_id",
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units"),
        zero_if_null(F.col("_rev")).alias("revenue"),
        "unit_cost",
        F.coalesce(cogs, F.lit(0)).cast("decimal(22,2)").alias("cogs"),
    ).withColumn("margin", (F.col("revenue") - F.col("cogs")).cast("decimal(22,2)"))


def waiter_revenue_share(orders: DataFrame) -> DataFrame:
    """Each waiter's part of the ready-order revenue of every month of closing.

    Orders without a total add nothing. The share is NULL in a month without revenue.
    """
    ready = orders.filter((F.col("status") == READY) & F.col("closed_at").isNotNull())
    own = ready.groupBy("waiter_id", F.year("closed_at").alias("year"), F.month("closed_at").alias("month")).agg(
        zero_if_null(money_sum("total")).alias("revenue"))
    months = own.groupBy("year", "month").agg(money_sum("revenue").alias("month_revenue"))
    return own.join(months, ["year", "month"]).select(
        "waiter_id", "year", "month", "revenue", "month_revenue",
        F.when(F.col("month_revenue") != 0, F.col("revenue").cast("double") / F.col("month_revenue").cast("double"))
        .alias("share"))


def sales_facts(orders: DataFrame, items: DataFrame, costs: DataFrame, dishes: DataFrame, dining_tables: DataFrame,
                employees: DataFrame) -> DataFrame:
    """One row for each line of each ready order, with its share of the order's total.

    The total is split in proportion to the lines' totals, or equally if none
    is positive. Shares are rounded down to cents, and the cents left over go
    to the lines that lost most, so an order's revenues add up to its total.
    An order without lines keeps its total on one row. ``costs`` has each
    dish's unit cost today (``dish_id``, ``cost``).
    """
    ready = orders.where("status = 'ready'").select("order_id", "closed_at", "table_id", "waiter_id", "total")
    lines = ready.join(items.select("order_id", "item_id", "dish_id", "quantity", "line_total"), "order_id", "left")
    order = Window.partitionBy("order_id")
    paid = F.greatest(F.coalesce("line_total", F.lit(0)), F.lit(0)) * 100
    lines = lines.withColumn("_paid", paid.cast("decimal(12,0)"))
    lines = lines.withColumn("_weight", F.when(F.max("_paid").over(order) > 0, F.col("_paid")).otherwise(1).cast("decimal(12,0)"))
    lines = lines.withColumn("_weights", F.sum("_weight").over(order).cast("decimal(20,0)"))
    # Whole cents times weight; the remainder tells what rounding down takes from a line.
    lines = lines.withColumn("_parts", (F.col("total") * 100).cast("decimal(12,0)") * F.col("_weight"))
    lines = lines.withColumn("_lost", F.expr("pmod(_parts, _weights)"))
    more = F.row_number().over(order.orderBy(F.desc("_lost"), "item_id")) <= F.expr("sum(_lost) over (partition by order_id) div _weights")
    cents = F.expr("(_parts - _lost) div _weights") + more.cast("int")
    return (lines.withColumn("revenue", (cents.cast("decimal(12,0)") / 100).cast(MONEY))
            .join(dishes.select("dish_id", "dish_name"), "dish_id", "left")
            .join(costs.select("dish_id", "cost"), "dish_id", "left")
            .join(dining_tables.select("table_id", "table_number"), "table_id", "left")
            .join(employees.select(F.col("employee_id").alias("waiter_id"), F.col("full_name").alias("waiter")),
                  "waiter_id", "left")
            .select("order_id", "item_id", "closed_at", "table_id", "table_number", "waiter_id", "waiter", "dish_id",
                    "dish_name", "quantity", "revenue",
                    (F.col("quantity") * F.col("cost")).cast("decimal(20,2)").alias("goods_cost")))
