"""Stock: bill-of-materials demand, shortages, write-off and stock reports.

Demand of an order for an ingredient is the sum of line quantity x recipe
amount over the order's lines and the recipe rows of each line's dish whose
ingredient exists (an ingredient listed twice in a recipe counts twice).
Products with a NULL factor add nothing. The explosion is an equi-join of
lines to recipe rows followed by a partial aggregation per (order,
ingredient), so no order or ingredient is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import all_of, contains_text, day, half_up, ts
from tavola.schemas import AMOUNT, DEMAND, OPEN_STATUSES
from tavola.session import spread


def ingredient_demand(items: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                      order_ids: DataFrame | None = None, by: Sequence[str] = ("order_id",)) -> DataFrame:
    """Amount of each ingredient each order needs: ``order_id, ingredient_id, required``.

    ``by`` names other columns of ``items`` to add the demand up by, such as a
    day; with none, it is the demand of all orders together. That takes far
    less memory than adding up the demand of single orders.
    """
    if order_ids is not None:
        items = items.join(order_ids.select("order_id"), "order_id", "left_semi")
    lines = items.select(*by, "dish_id", "quantity")
    known = recipes.select("dish_id", "ingredient_id", "amount").join(
        ingredients.select("ingredient_id"), "ingredient_id", "left_semi")
    exploded = lines.join(known, "dish_id")
    return exploded.groupBy(*by, "ingredient_id").agg(
        F.sum(F.col("quantity") * F.col("amount")).cast(DEMAND).alias("required"))


def stock_shortages(orders: DataFrame, items: DataFrame, recipes: DataFrame,
                    ingredients: DataFrame) -> DataFrame:
    """For each open order alone, ingredients whose stock is below its demand.

    NULL stock is never short; stock equal to demand is not short.
    """
    open_ids = orders.filter(F.col("status").isin(*OPEN_STATUSES)).select("order_id")
    demand = ingredient_demand(items, recipes, ingredients, open_ids)
    j = demand.join(ingredients.select("ingredient_id", "ingredient_name", "stock"), "ingredient_id")
    short = j.filter(F.col("stock").isNotNull() & F.col("required").isNotNull()
                     & (F.col("stock") < F.col("required")))
    return short.select("order_id", "ingredient_id", "ingredient_name", "required",
                        F.col("stock").alias("available"))


def write_off_stock(order_ids: DataFrame, items: DataFrame, recipes: DataFrame,
                    ingredients: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Deduct the combined demand of a set of orders from stock.

    An ingredient is blocked when its stock would go negative or it has
    expired by ``as_of``; a blocked ingredient keeps its stock. NULL stock
    stays NULL. Returns ``(report, next_ingredients)``; the report has
    ``ingredient_id, stock_before, used, stock_after, blocked`` for each
    ingredient with a non-NULL demand.
    """
    used = ingredient_demand(items, recipes, ingredients, order_ids, by=()).withColumnRenamed("required", "used")
    used = used.filter(F.col("used").isNotNull())
    j = used.join(ingredients.select("ingredient_id", "stock", "expires_on"), "ingredient_id")
    after = F.col("stock") - F.col("used")
    blocked = ((F.col("stock").isNotNull() & (after < 0))
               | (F.col("expires_on") <= day(as_of)))
    report = j.select(
        "ingredient_id", F.col("stock").alias("stock_before"), "used",
        F.when(blocked, F.col("stock")).otherwise(after).cast(DEMAND).alias("stock_after"),
        blocked.alias("blocked"))
    changes = report.filter(~F.col("blocked")).select(
        "ingredient_id", F.col("stock_after").cast(AMOUNT).alias("_new"))
    nxt = ingredients.join(changes, "ingredient_id", "left").withColumn(
        "stock", F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("stock")))
    return report, nxt.select(*ingredients.columns)


def ingredient_search(ingredients: DataFrame, as_of: date, name: str | None = None,
                      max_stock=None, expires_within_days: int | None = None,
                      delivered_from: date | None = None,
                      delivered_to: date | None = None) -> DataFrame:
    """Stock search; every filter is optional and they combine with AND.

    ``expires_within_days`` keeps products expiring on or before ``as_of`` +
    N days, so expired ones match. The delivery range includes both ends.
    """
    preds = []
    if name is not None and name.strip():
        preds.append(contains_text("ingredient_name", name))
    if max_stock is not None:
        preds.append(F.col("stock") <= F.lit(max_stock).cast("decimal(12,3)"))
    if expires_within_days is not None:
        preds.append(F.col("expires_on") <= day(as_of + timedelta(days=expires_within_days)))
    if delivered_from is not None:
        preds.append(F.col("delivered_on") >= day(delivered_from))
    if delivered_to is not None:
        preds.append(F.col("delivered_on") <= day(delivered_to))
    return ingredients.filter(all_of(preds))


def expiry_waste_value(ingredients: DataFrame, as_of: date) -> DataFrame:
    """Value of expired stock still on hand, per ingredient."""
    expired = ingredients.filter((F.col("expires_on") <= day(as_of)) & (F.col("stock") > 0))
    return expired.select(
        "ingredient_id", "ingredient_name", "stock", "purchase_price",
        half_up(F.col("stock") * F.col("purchase_price"), 2, "decimal(20,2)").alias("value"),
        F.datediff(day(as_of), F.col("expires_on")).cast("int").alias("days_expired"))


def with_daily_use(ingredients: DataFrame, orders: DataFrame, items: DataFrame, recipes: DataFrame,
                   as_of: date, window_days: int = 28) -> DataFrame:
    """Add ``daily_use``: the average a day over ready orders closed in the ``window_days`` days before ``as_of``."""
    window_ids = orders.filter(
        (F.col("status") == "ready") & (F.col("closed_at") >= ts_midnight(as_of - timedelta(days=window_days)))
        & (F.col("closed_at") < ts_midnight(as_of))).select("order_id")
    lines = spread(items.select("order_id", "dish_id", "quantity"), "order_id").join(window_ids.distinct(), "order_id")
    use = ingredient_demand(lines, recipes, ingredients, by=())
    daily = F.coalesce(F.round(F.col("required") / F.lit(window_days), 3), F.lit(0)).cast(DEMAND)
    return ingredients.join(use, "ingredient_id", "left").withColumn("daily_use", daily).drop("required")


def use_up_plan(orders: DataFrame, items: DataFrame, recipes: DataFrame, dishes: DataFrame,
                ingredients: DataFrame, as_of: date) -> DataFrame:
    """Good stock that recent use won't use up before it expires, and the dish that uses most of it.

    ``leftover`` is what stays after a day's average use on each full day
    left. ``portions`` is how many of the dish would use it all. Dishes that
    need something already expired can't be promoted; where no dish is left,
    both columns are NULL.
    """
    days_left = F.datediff("expires_on", day(as_of)) - 1
    left = with_daily_use(ingredients.where(F.col("expires_on") > day(as_of)), orders, items, recipes, as_of).select(
        "ingredient_id", "purchase_price", days_left.alias("days_left"),
        (F.col("stock") - F.col("daily_use") * days_left).cast(DEMAND).alias("leftover")).where("leftover > 0")
    expired = recipes.join(ingredients.where(F.col("expires_on") <= day(as_of)), "ingredient_id", "left_semi")
    offered = dishes.select("dish_id").join(expired, "dish_id", "left_anti")
    uses = (recipes.join(offered, "dish_id", "left_semi").groupBy("ingredient_id", "dish_id")
            .agg(F.sum("amount").alias("use")).where("use > 0"))
    most = uses.groupBy("ingredient_id").agg(F.min(F.struct((-F.col("use")).alias("less"), "dish_id")).alias("best"))
    # Both amounts have three decimals, so whole thousandths divide exactly.
    portions = F.expr("(cast(leftover * 1000 as bigint) - cast(best.less * 1000 as bigint) - 1)"
                      " div cast(-best.less * 1000 as bigint)")
    return left.join(most, "ingredient_id", "left").select(
        "ingredient_id", "days_left", "leftover",
        F.round(F.col("leftover") * F.col("purchase_price"), 2).cast("decimal(28,2)").alias("value"),
        F.col("best.dish_id").alias("dish_id"), portions.alias("portions"))


def reorder_suggestions(orders: DataFrame, items: DataFrame, recipes: DataFrame,
                        ingredients: DataFrame, as_of: date, window_days: int = 28,
                        cover_days: int = 7) -> DataFrame:
    """Ingredients to reorder: expired, or stock covering under ``cover_days``.

    Daily use is the demand of ready orders closed in the ``window_days``
    days before ``as_of`` (midnight to midnight), divided by the window
    length and rounded half up to 3 decimals.
    """
    j = with_daily_use(ingredients.select("ingredient_id", "stock", "expires_on"), orders, items, recipes,
                       as_of, window_days)
    cover = F.when(F.col("stock").isNull() | (F.col("daily_use") == 0), F.lit(None)).otherwise(
        F.col("stock").cast("double") / F.col("daily_use").cast("double"))
    j = j.withColumn("days_of_cover", cover.cast("double"))
    reason = (F.when(F.col("expires_on") <= day(as_of), F.lit("expired"))
              .when(F.col("days_of_cover") < cover_days, F.lit("low_cover")))
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "ingredient_id", "stock", "daily_use", "days_of_cover", "reason")


def ts_midnight(d: date):
    from datetime import datetime
    return ts(datetime(d.year, d.month, d.day))


def add_ingredients(requests: DataFrame, ingredients: DataFrame, as_of: date
                    ) -> tuple[DataFrame, DataFrame]:
    """Record new products delivered on ``as_of`` after validation.

    ``requests`` has ``seq, ingredient_name, unit, stock, purchase_price,
    expires_on``. Rejected, first reason first: ``missing`` (name, unit,
    stock or price NULL or empty), ``negative``, ``expiry`` (not after
    ``as_of``), ``name_taken`` (an existing name or an earlier accepted
    request's, byte for byte). Accepted ones get ids after the last one in
    request order. Returns ``(report[seq, ingredient_id, reason], new_rows)``.
    """
    from tavola.functions.columns import first_reason
    from tavola.operators.inserts import append_rows
    from tavola.session import materialize

    existing = ingredients.select(F.col("ingredient_name").alias("_n")).distinct().withColumn(
        "_taken", F.lit(True))
    r = requests.withColumn("reason", first_reason(
        (F.col("ingredient_name").isNull() | (F.col("ingredient_name") == "") | F.col("unit").isNull()
         | (F.col("unit") == "") | F.col("stock").isNull() | F.col("purchase_price").isNull(), "missing"),
        ((F.col("stock") < 0) | (F.col("purchase_price") < 0), "negative"),
        (~F.coalesce(F.col("expires_on") > day(as_of), F.lit(False)), "expiry")))
    r = r.join(existing, r["ingredient_name"] == existing["_n"], "left").drop("_n")
    first = (r.filter(F.col("reason").isNull() & F.col("_taken").isNull())
             .groupBy("ingredient_name").agg(F.min("seq").alias("_first")))
    r = r.join(first, "ingredient_name", "left").withColumn("reason", F.when(
        F.col("reason").isNull() & (F.col("_taken").isNotNull() | (F.col("seq") != F.col("_first"))),
        F.lit("name_taken")).otherwise(F.col("reason")))
    ok = r.filter(F.col("reason").isNull()).select(
        "seq", "ingredient_name", "unit", "stock", "purchase_price", "expires_on",
        day(as_of).alias("delivered_on"))
    new_rows = materialize(append_rows("ingredients", ingredients, ok, "seq"))
    report = r.select("seq", "reason").join(new_rows.select("seq", "ingredient_id"), "seq", "left")
    return report.select("seq", "ingredient_id", "reason"), new_rows.drop("seq")


def set_stock(counts: DataFrame, ingredients: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stocktake: the last valid count per ingredient (by ``seq``) overwrites stock.

    ``counts`` has ``seq, ingredient_id, value``. A count is ignored when its
    ingredient is unknown (``unknown_ingredient``) or its value is NULL,
    negative or does not fit the stock column (``bad_value``); expired
    products may be counted. Returns ``(new_levels, ignored, next_ingredients)``.
    """
    known = ingredients.select("ingredient_id", F.lit(True).alias("_k"))
    c = counts.withColumn("_v", F.col("value").try_cast(AMOUNT)).join(known, "ingredient_id", "left")
    reason = (F.when(F.col("_k").isNull(), F.lit("unknown_ingredient"))
              .when(F.col("_v").isNull() | (F.col("_v") < 0), F.lit("bad_value")))
    c = c.withColumn("reason", reason)
    ignored = c.filter(F.col("reason").isNotNull()).select("seq", "ingredient_id", "value", "reason")
    levels = (c.filter(F.col("reason").isNull()).groupBy("ingredient_id")
              .agg(F.max_by("_v", "seq").cast(AMOUNT).alias("stock")))
    nxt = ingredients.join(levels.withColumnRenamed("stock", "_s"), "ingredient_id", "left")
    nxt = nxt.withColumn("stock", F.when(F.col("_s").isNotNull(), F.col("_s"))
                         .otherwise(F.col("stock"))).select(*ingredients.columns)
    return levels, ignored, nxt


def stock_valuation(ingredients: DataFrame, as_of: date) -> DataFrame:
    """Value of all stock on hand per ingredient at purchase price, flagging expired stock.

    value = stock x purchase_price, rounded half up to cents; NULL stock has
    no value. For month-end inventory and for sizing write-offs.
    """
    return ingredients.select(
        "ingredient_id", "ingredient_name", "unit", "stock", "purchase_price",
        half_up(F.col("stock") * F.col("purchase_price"), 2, "decimal(20,2)").alias("value"),
        (F.col("expires_on") <= day(as_of)).alias("expired"))


def delete_ingredients(db, ingredient_ids: DataFrame):
    """Delete products; a product still named by a recipe row is refused.

    ``ingredient_ids`` has ``ingredient_id``. Returns ``(report[ingredient_id,
    deleted], next_ingredients)``.
    """
    from tavola.operators.integrity import delete_with_cascade
    report, nxt = delete_with_cascade(db, "ingredients", ingredient_ids.select(F.col("ingredient_id").alias("id")))
    return report.select(F.col("id").alias("ingredient_id"), "deleted"), nxt["ingredients"]
