"""The purchase-price and recipe change feed.

Changes apply one at a time by ``changed_at``, then ``change_id``; a
repeated ``change_id`` is one change. ``price`` sets an ingredient's
purchase price (rejected for an unknown ingredient or a NULL or negative
price); the last valid price per ingredient wins. ``insert`` adds recipe row
``recipe_id`` (rejected if the id exists at that point), ``update`` replaces
an existing row's dish, ingredient and amount (rejected if absent), and
both are rejected for an unknown dish or ingredient or an amount that is
NULL or not above 0; ``delete`` removes a row (rejected if absent).

Whether a recipe row exists at some point follows from the last insert or
delete before it, and its values from the last change that was applied. Both
are found with windows that cut a long history into blocks, so a row with very
many changes is spread over tasks.
Dishes touched by an applied change (both dishes of a moved row) or using a
repriced ingredient in their final recipe are recosted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import first_reason, wall_micros
from tavola.functions.prefix import last_before, sequence_cuts
from tavola.operators.menu import apply_costs, recost_dishes
from tavola.schemas import AMOUNT, MONEY
from tavola.session import materialize

RECIPE_OPS = ("insert", "update", "delete")



def _ordered(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["change_id"])


def price_changes(changes: DataFrame, ingredients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid last price per ingredient and the rejected price changes."""
    p = _ordered(changes).filter(F.col("op") == "price")
    known = ingredients.select("ingredient_id", F.lit(True).alias("_k"))
    p = p.join(known, "ingredient_id", "left").withColumn("reason", F.when(
        F.col("_k").isNull(), F.lit("unknown_ingredient")).when(
        F.col("purchase_price").isNull() | (F.col("purchase_price") < 0), F.lit("bad_price")))
    rejected = p.filter(F.col("reason").isNotNull()).select("change_id", "op", "reason")
    latest = (p.filter(F.col("reason").isNull()).groupBy("ingredient_id")
              .agg(F.max_by("purchase_price", F.struct("changed_at", "change_id")).alias("_price")))
    return latest, rejected


def apply_prices(ingredients: DataFrame, latest: DataFrame) -> DataFrame:
    j = ingredients.join(latest, "ingredient_id", "left")
    return j.withColumn("purchase_price", F.coalesce(F.col("_price"), F.col("purchase_price"))
                        .cast(MONEY)).select(*ingredients.columns)


def recipe_changes(changes: DataFrame, recipes: DataFrame, dishes: DataFrame,
                   ingredients: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay recipe inserts, updates and deletes.

    Returns ``(next_recipes, touched_dish_ids, rejected)``.
    """
    c = _ordered(changes).filter(F.col("op").isin(*RECIPE_OPS))
    dk = dishes.select("dish_id", F.lit(True).alias("_dk"))
    ik = ingredients.select("ingredient_id", F.lit(True).alias("_ik"))
    c = c.join(dk, "dish_id", "left").join(ik, "ingredient_id", "left").withColumn("invalid", F.when(
        F.col("_dk").isNull(), F.lit("unknown_dish")).when(
        F.col("_ik").isNull(), F.lit("unknown_ingredient")).when(
        F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("bad_amount")))
    start = recipes.select("recipe_id", F.lit(True).alias("r_exists"),
                           F.col("dish_id").alias("r_dish_id"),
                           F.col("ingredient_id").alias("r_ingredient_id"),
                           F.col("amount").alias("r_amount"))
    c = c.join(start, "recipe_id", "left").withColumn(
        "r_exists", F.coalesce(F.col("r_exists"), F.lit(False)))
    c = materialize(c.withColumn("seq", wall_micros("changed_at")))
    cuts, order = sequence_cuts(c, "seq"), ["changed_at", "change_id"]
    writes = F.col("op").isin("insert", "update")
    known = F.when(F.col("op") == "delete", F.lit(False)).when(
        (F.col("op") == "insert") & F.col("invalid").isNull(), F.lit(True))
    c = last_before(c, "recipe_id", "seq", order, {"exists": known}, cuts).withColumn(
        "exists", F.coalesce("exists", "r_exists"))
    c = materialize(c.withColumn("reason", first_reason(
        ((F.col("op") == "insert") & F.col("exists"), "exists"), ((F.col("op") != "insert") & ~F.col("exists"), "absent"),
        (writes & F.col("invalid").isNotNull(), "invalid"))).withColumn(
        "reason", F.when(F.col("reason") == "invalid", F.col("invalid")).otherwise(F.col("reason"))))
    rejected = c.filter(F.col("reason").isNotNull()).select("change_id", F.lit("recipe").alias("op"), "reason")
    applied = last_before(c.filter(F.col("reason").isNull()), "recipe_id", "seq", order,
                          {"old_dish_id": F.when(writes, F.col("dish_id"))}, cuts)
    touched = (applied.filter("exists").select(F.coalesce("old_dish_id", "r_dish_id").alias("dish_id"))
               .unionByName(applied.filter(writes).select("dish_id")).distinct())
    ends = c.filter(F.col("reason").isNull()).groupBy("recipe_id").agg(
        F.max_by(F.struct("op", "dish_id", "ingredient_id", "amount"), F.struct(*order)).alias("last"))
    changed_ids = ends.select("recipe_id")
    rows = ends.filter(F.col("last.op") != "delete").select(
        "recipe_id", "last.dish_id", "last.ingredient_id", F.col("last.amount").cast(AMOUNT).alias("amount"))
    nxt = recipes.join(changed_ids, "recipe_id", "left_anti").unionByName(rows)
    return nxt, touched, rejected


def recost_touched(dishes: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                   touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recost only ``touched`` dishes; returns ``(report, next_dishes)``."""
    costs = materialize(recost_dishes(dishes, recipes, ingredients, touched))
    return costs, apply_costs(dishes, costs)


def apply_price_changes(changes: DataFrame, ingredients: DataFrame, recipes: DataFrame,
                        dishes: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply only the price changes; recost the dishes using a repriced ingredient."""
    latest, rejected = price_changes(changes, ingredients)
    nxt_ing = apply_prices(ingredients, latest)
    touched = recipes.join(latest.select("ingredient_id"), "ingredient_id", "left_semi").select(
        "dish_id").distinct()
    report, nxt_dishes = recost_touched(dishes, recipes, nxt_ing, touched)
    return report, {"ingredients": nxt_ing, "dishes": nxt_dishes, "rejected_changes": rejected}


def apply_recipe_changes(changes: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                         dishes: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply only the recipe changes; recost every dish whose recipe changed."""
    nxt_rec, touched, rejected = recipe_changes(changes, recipes, dishes, ingredients)
    report, nxt_dishes = recost_touched(dishes, nxt_rec, ingredients, touched)
    return report, {"recipes": nxt_rec, "dishes": nxt_dishes, "rejected_changes": rejected}


def apply_menu_changes(changes: DataFrame, ingredients: DataFrame, recipes: DataFrame,
                       dishes: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply the whole feed, then recost every touched dish.

    Price and recipe changes touch different tables, so applying each kind
    in feed order gives the same final tables as one interleaved replay.
    """
    latest, rej_p = price_changes(changes, ingredients)
    nxt_ing = apply_prices(ingredients, latest)
    nxt_rec, touched_r, rej_r = recipe_changes(changes, recipes, dishes, ingredients)
    touched_p = nxt_rec.join(latest.select("ingredient_id"), "ingredient_id", "left_semi").select("dish_id")
    touched = touched_r.unionByName(touched_p).distinct()
    report, nxt_dishes = recost_touched(dishes, nxt_rec, nxt_ing, touched)
    return report, {"ingredients": nxt_ing, "recipes": nxt_rec, "dishes": nxt_dishes,
                    "rejected_changes": rej_p.unionByName(rej_r)}
