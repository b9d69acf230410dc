"""What stock, staff and tables can serve: the stop list, hourly staffing and peak occupancy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.columns import EPOCH, MICROS_PER_HOUR, day, ts, wall_micros
from tavola.operators.staff import role_of


def dish_availability(dishes: DataFrame, recipes: DataFrame, ingredients: DataFrame, on: date) -> DataFrame:
    """How many portions of each dish the whole stock allows, and the ingredient that limits it.

    An expired ingredient allows none. One with unknown stock, or of which
    the recipe needs nothing, sets no limit; a dish without any limit has
    NULL in both columns. Of ingredients that allow equally little, the one
    with the lowest id is named.
    """
    need = recipes.groupBy("dish_id", "ingredient_id").agg(F.sum("amount").alias("need"))
    # Both amounts have three decimals, so whole thousandths divide exactly.
    whole = F.expr("cast(stock * 1000 as bigint) div nullif(cast(need * 1000 as bigint), 0)")
    allowed = (F.when(F.col("expires_on") <= day(on), F.lit(0).cast("bigint"))
               .when(F.col("need") > 0, F.when(F.col("stock").isNotNull(), F.greatest(whole, F.lit(0)))))
    limits = (need.join(ingredients.select("ingredient_id", "stock", "expires_on"), "ingredient_id")
              .select("dish_id", F.struct(allowed.alias("portions"), "ingredient_id").alias("limit"))
              .where("limit.portions is not null")
              .groupBy("dish_id").agg(F.min("limit").alias("limit")))
    return dishes.select("dish_id", "dish_name").join(limits, "dish_id", "left").select(
        "dish_id", "dish_name", F.col("limit.portions").alias("portions"),
        F.col("limit.ingredient_id").alias("limiting_ingredient_id"))


def hour_no(micros) -> F.Column:
    """The clock hour that a wall-clock time in microseconds falls into, counted from 1970."""
    return F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("bigint")


def hourly_staffing(shifts: DataFrame, assignments: DataFrame, employees: DataFrame, positions: DataFrame,
                    orders: DataFrame) -> DataFrame:
    """Waiters and cooks on duty in each clock hour, beside the orders created in it.

    A person counts once an hour however many of their shifts touch it.
    Hours with neither staff nor orders have no row.
    """
    hours = shifts.where("ends_at > starts_at").select("shift_id", F.sequence(
        hour_no(wall_micros("starts_at")), hour_no(wall_micros("ends_at") - 1)).alias("hours"))
    roles = (employees.select("employee_id", "position_id")
             .join(positions.select("position_id", role_of(F.col("title")).alias("role")), "position_id")
             .where(F.col("role").isin("waiter", "cook")).select("employee_id", "role"))
    on_duty = (assignments.select("employee_id", "shift_id").distinct().join(roles, "employee_id")
               .join(hours, "shift_id").select("employee_id", "role", F.explode("hours").alias("hour")).distinct()
               .groupBy("hour").agg(F.count_if(F.col("role") == "waiter").alias("waiters"),
                                    F.count_if(F.col("role") == "cook").alias("cooks")))
    created = orders.where("created_at is not null").groupBy(
        hour_no(wall_micros("created_at")).alias("hour")).agg(F.count(F.lit(1)).alias("orders"))
    return on_duty.join(created, "hour", "full").fillna(0, ["waiters", "cooks", "orders"]).select(
        F.timestamp_add("HOUR", F.col("hour"), ts(EPOCH)).alias("hour_start"), "waiters", "cooks", "orders",
        F.when(F.col("waiters") > 0, F.col("orders") / F.col("waiters")).alias("orders_per_waiter"))


def peak_occupancy(orders: DataFrame, dining_tables: DataFrame) -> DataFrame:
    """The most tables in use at one moment of each day, their seats and the first such moment.

    A ready order occupies its table from its creation up to its closing;
    orders that overlap at one table occupy it once. Days on which no such
    order was created have no row. Stays are cut at full hours, so a busy
    table or day is spread over tasks by the hour.
    """
    stays = (orders.where("status = 'ready' and closed_at > created_at")
             .join(dining_tables.select("table_id", "seats"), "table_id")
             .select("table_id", F.coalesce("seats", F.lit(0)).alias("seats"), F.to_date("created_at").alias("day"),
                     wall_micros("created_at").alias("start"), wall_micros("closed_at").alias("end")))
    hour = F.col("hour") * MICROS_PER_HOUR
    pieces = stays.select("*", F.explode(F.sequence(hour_no(F.col("start")), hour_no(F.col("end") - 1))).alias("hour")).select(
        "table_id", "seats", "hour", F.greatest("start", hour).alias("start"),
        F.least("end", hour + MICROS_PER_HOUR).alias("end"))
    # What earlier pieces at the same table already cover is cut off, so that a table counts once.
    earlier = Window.partitionBy("table_id", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    alone = pieces.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("end > start")
    changes = alone.select("hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("tables"), F.col("seats").alias("seats")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("tables"), (-F.col("seats")).alias("seats")))).alias("x"))
    moments = changes.groupBy("hour", "x.at").agg(F.sum("x.tables").alias("tables"), F.sum("x.seats").alias("seats"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = moments.select(
        F.to_date(F.timestamp_add("HOUR", F.col("hour"), ts(EPOCH))).alias("day"),
        F.struct(F.sum("tables").over(so_far).alias("tables"), (-F.col("at")).alias("before"),
                 F.sum("seats").over(so_far).alias("seats")).alias("peak"))
    return (peaks.groupBy("day").agg(F.max("peak").alias("peak")).join(stays.select("day").distinct(), "day", "left_semi")
            .select("day", F.col("peak.tables").alias("tables_in_use"), F.col("peak.seats").alias("seats_in_use"),
                    F.timestamp_add("MICROSECOND", -F.col("peak.before"), ts(EPOCH)).alias("peak_at")))
