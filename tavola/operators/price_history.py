"""The purchase-price path of each ingredient and the dishes that each step moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.columns import half_up
from tavola.functions.ids import rank_rows
from tavola.functions.prefix import exclusive_running_sums, sequence_cuts
from tavola.operators.menu import recipe_costs
from tavola.schemas import MONEY


def price_steps(changes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """The valid price changes, numbered in the order they apply, with the price before and the next change's time."""
    path = Window.partitionBy("ingredient_id").orderBy("step_no")
    valid = (changes.where((F.col("op") == "price") & (F.col("purchase_price") >= 0)).dropDuplicates(["change_id"])
             .select("ingredient_id", "change_id", "changed_at", F.col("purchase_price").alias("new_price"))
             .join(ingredients.select("ingredient_id", F.col("purchase_price").alias("stored_price")),
                   "ingredient_id"))
    return rank_rows(valid, [F.col("changed_at"), F.col("change_id")], "step_no").select(
        "ingredient_id", "change_id", "changed_at", "step_no", "new_price",
        F.lead("changed_at").over(path).alias("valid_until"),
        F.coalesce(F.lag("new_price").over(path), "stored_price").alias("old_price"))


def ingredient_price_history(changes: DataFrame, ingredients: DataFrame, recipes: DataFrame,
                             dishes: DataFrame) -> DataFrame:
    """One row for each price step and each priced dish that uses its ingredient.

    A dish's cost at a step is its stored cost plus what all earlier steps of
    its ingredients added, so no step recosts a whole recipe. ``move_rank``
    puts the dishes whose price moved most first. A step that moves no dish
    keeps one row with NULL dish columns.
    """
    steps = price_steps(changes, ingredients)
    needs = recipes.groupBy("dish_id", "ingredient_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(14,3)").alias("need"))
    priced = dishes.where("markup is not null").select("dish_id", "markup")
    moved = steps.join(needs, "ingredient_id").join(priced, "dish_id").select(
        "change_id", "step_no", "dish_id", "markup",
        ((F.col("new_price") - F.col("old_price")) * F.col("need")).cast("decimal(26,5)").alias("added"))
    moved = exclusive_running_sums(moved, "dish_id", "step_no", {"added_before": "added"},
                                   sequence_cuts(steps, "step_no"))
    moved = moved.join(recipe_costs(recipes, ingredients), "dish_id", "left")
    before = F.coalesce("_raw_cost", F.lit(0)) + F.col("added_before")

    def price(raw_cost):
        return half_up(half_up(raw_cost, 2, MONEY) * (F.lit(1) + F.col("markup")), 2, MONEY)

    moved = moved.select("change_id", "dish_id", price(before).alias("dish_price_before"),
                         price(before + F.col("added")).alias("dish_price_after"))
    most = Window.partitionBy("change_id").orderBy(
        F.abs(F.col("dish_price_after") - F.col("dish_price_before")).desc(), "dish_id")
    return steps.join(moved.withColumn("move_rank", F.row_number().over(most)), "change_id", "left").select(
        "ingredient_id", "change_id", "changed_at", "valid_until", "old_price", "new_price", "dish_id",
        "dish_price_before", "dish_price_after", "move_rank")
