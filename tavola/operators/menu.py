"""Menu, recipe costing and the read-only menu reports.

Costing rule: a dish's cost is the sum of recipe amount x purchase price
over its recipe rows whose ingredient exists, rounded half up to cents
(0.00 without such rows); its price is that cost x (1 + markup), rounded
half up. A markup of 2.50 therefore means the price is 3.5 times the cost.
A dish whose markup is NULL cannot be priced: it is reported as rejected
and keeps its stored cost and price.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import contains_text, day, half_up
from tavola.functions.ids import rank_rows
from tavola.schemas import MONEY

NO_INGREDIENTS = "—"


def recipe_costs(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Exact (unrounded) recipe cost per dish that has priced recipe rows."""
    priced = recipes.select("dish_id", "ingredient_id", "amount").join(
        ingredients.select("ingredient_id", "purchase_price"), "ingredient_id")
    return priced.groupBy("dish_id").agg(
        F.sum(F.col("amount") * F.col("purchase_price")).alias("_raw_cost"))


def costed_dishes(dishes: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Every dish with today's computed cost and price.

    Adds ``computed_cost`` (always set) and ``computed_price`` (NULL when
    the markup is NULL) to the dish columns.
    """
    raw = recipe_costs(recipes, ingredients)
    joined = dishes.join(raw, "dish_id", "left")
    cost = F.coalesce(half_up(F.col("_raw_cost"), 2, MONEY), F.lit(0).cast(MONEY))
    out = joined.withColumn("computed_cost", cost)
    price = half_up(F.col("computed_cost") * (F.lit(1) + F.col("markup")), 2, MONEY)
    return out.withColumn("computed_price", price).drop("_raw_cost")


def recost_dishes(dishes: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                  dish_ids: DataFrame | None = None) -> DataFrame:
    """Recompute cost and price of dishes from recipes and purchase prices.

    Returns ``dish_id, cost, price, rejected`` for every dish (or for those
    in ``dish_ids``). A NULL markup is rejected and keeps the stored values.
    """
    if dish_ids is not None:
        dishes = dishes.join(dish_ids.select("dish_id").distinct(), "dish_id", "left_semi")
    c = costed_dishes(dishes, recipes, ingredients)
    rejected = F.col("markup").isNull()
    return c.select(
        "dish_id",
        F.when(rejected, F.col("cost")).otherwise(F.col("computed_cost")).cast(MONEY).alias("cost"),
        F.when(rejected, F.col("price")).otherwise(F.col("computed_price")).cast(MONEY).alias("price"),
        rejected.alias("rejected"))


def apply_costs(dishes: DataFrame, costs: DataFrame) -> DataFrame:
    """The next dishes table: ``costs`` (dish_id, cost, price) replace stored values."""
    upd = costs.select("dish_id", F.col("cost").alias("_c"), F.col("price").alias("_p"))
    j = dishes.join(upd, "dish_id", "left")
    return j.select(
        "dish_id", "dish_name", "unit", "markup",
        F.coalesce("_c", "cost").cast(MONEY).alias("cost"),
        F.coalesce("_p", "price").cast(MONEY).alias("price"))


def menu_price_drift(dishes: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Dishes whose stored price differs from today's computed price."""
    c = costed_dishes(dishes.filter(F.col("markup").isNotNull()), recipes, ingredients)
    return c.filter(~F.col("price").eqNullSafe(F.col("computed_price"))).select(
        "dish_id", F.col("price").alias("stored_price"), "computed_price",
        (F.col("computed_price") - F.col("price")).cast("decimal(11,2)").alias("difference"))


def dish_cost_report(dishes: DataFrame) -> DataFrame:
    """The cost card as stored: cost, markup as ratio and x100, price."""
    return dishes.select(
        "dish_id", "dish_name", "cost", "markup",
        (F.col("markup") * F.lit(100)).cast("decimal(8,2)").alias("markup_pct"), "price")


def average_dish_price(dishes: DataFrame) -> DataFrame:
    """Unweighted mean menu price, half up to six decimals; NULL for no dishes."""
    agg = dishes.agg(F.sum("price").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.when(F.col("n") > 0, F.round(F.col("s") / F.col("n"), 6))
        .cast("decimal(16,6)").alias("avg_price"))


def dish_names(dish_ids: DataFrame, dishes: DataFrame, strict: bool = False) -> DataFrame:
    """Resolve distinct dish ids to names; unknown ids give NULL and found = false.

    With ``strict`` an unknown id fails the job instead.
    """
    ids = dish_ids.select("dish_id").distinct()
    named = dishes.select("dish_id", "dish_name", F.lit(True).alias("_hit"))
    out = ids.join(named, "dish_id", "left").select(
        "dish_id", "dish_name", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"))
    if strict:
        out = out.withColumn("dish_name", F.when(F.col("found"), F.col("dish_name")).otherwise(
            F.raise_error(F.concat(F.lit("unknown dish id "), F.col("dish_id").cast("string")))
            .cast("string")))
    return out


def ingredient_lists(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Per dish, its recipe ingredient names sorted (binary), joined by ', '."""
    named = recipes.select("dish_id", "recipe_id", "ingredient_id").join(
        ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id")
    lists = named.groupBy("dish_id").agg(
        F.sort_array(F.collect_list(F.struct("ingredient_name", "recipe_id"))).alias("_l"))
    return lists.select("dish_id", F.array_join(
        F.transform("_l", lambda x: x["ingredient_name"]), ", ").alias("ingredients"))


def menu_search(dishes: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                name: str | None = None, min_price=None, max_price=None,
                sort_by: str = "dish_name", descending: bool = False) -> DataFrame:
    """Waiter's menu search with each dish's ingredient list.

    ``name`` matches anywhere in the dish name, ignoring case, with % and _
    as wildcards; the price range includes both bounds. ``rank`` numbers
    the rows by ``sort_by`` (by its own type), then dish id. Dishes without
    priced ingredients list ``—``.
    """
    preds = []
    if name is not None and name.strip():
        preds.append(contains_text("dish_name", name))
    if min_price is not None:
        preds.append(F.col("price") >= F.lit(min_price).cast("decimal(12,2)"))
    if max_price is not None:
        preds.append(F.col("price") <= F.lit(max_price).cast("decimal(12,2)"))
    found = dishes.select("dish_id", "dish_name", "unit", "price")
    for p in preds:
        found = found.filter(p)
    lists = ingredient_lists(recipes.join(found.select("dish_id"), "dish_id", "left_semi"), ingredients)
    out = found.join(lists, "dish_id", "left").withColumn(
        "ingredients", F.coalesce(F.col("ingredients"), F.lit(NO_INGREDIENTS)))
    key = F.col(sort_by).desc_nulls_first() if descending else F.col(sort_by).asc_nulls_last()
    ranked = rank_rows(out, [key, F.col("dish_id").asc()], "rank")
    return ranked.select("rank", "dish_id", "dish_name", "unit", "price", "ingredients")


def recipe_detail(recipes: DataFrame, ingredients: DataFrame,
                  dish_ids: DataFrame | None = None) -> DataFrame:
    """Each recipe row with its ingredient's name, unit, stock and expiry."""
    if dish_ids is not None:
        recipes = recipes.join(dish_ids.select("dish_id"), "dish_id", "left_semi")
    j = recipes.join(ingredients.select("ingredient_id", "ingredient_name", "unit", "stock",
                                        "expires_on"), "ingredient_id")
    return j.select("recipe_id", "dish_id", "ingredient_name", "amount", "unit", "stock",
                    "expires_on")


def recipe_stock_status(recipes: DataFrame, dishes: DataFrame, ingredients: DataFrame,
                        as_of: date) -> DataFrame:
    """Recipe rows whose ingredient is still good, flagged when stock covers a portion."""
    good = ingredients.filter(F.col("expires_on") > day(as_of)).select(
        "ingredient_id", "ingredient_name", "stock", "expires_on")
    j = (recipes.join(dishes.select("dish_id", "dish_name", "price"), "dish_id")
         .join(good, "ingredient_id"))
    return j.select(
        "recipe_id", "dish_name", "price", "ingredient_name",
        F.col("amount").alias("required_amount"), "stock", "expires_on",
        (F.col("stock") >= F.col("amount")).alias("has_sufficient_stock"))


def catalog_list(dishes: DataFrame, ingredients: DataFrame, positions: DataFrame,
                 kind: str | None = None) -> DataFrame:
    """Pick lists: dishes with price text, ingredients with unit, positions.

    ``kind`` (dish, ingredient or position) keeps one list; all three by default.
    """
    d = dishes.select(F.lit("dish").alias("kind"), F.col("dish_id").alias("id"),
                      F.col("dish_name").alias("label"),
                      F.col("price").cast("string").alias("detail"))
    i = ingredients.select(F.lit("ingredient").alias("kind"), F.col("ingredient_id").alias("id"),
                           F.col("ingredient_name").alias("label"), F.col("unit").alias("detail"))
    p = positions.select(F.lit("position").alias("kind"), F.col("position_id").alias("id"),
                         F.col("title").alias("label"), F.lit(None).cast("string").alias("detail"))
    lists = {"dish": d, "ingredient": i, "position": p}
    if kind is not None:
        return lists[kind]
    return d.unionByName(i).unionByName(p)


def expired_dishes(dishes: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                   as_of: date) -> DataFrame:
    """Per dish, whether any recipe ingredient expires on or before ``as_of``."""
    expired = ingredients.filter(F.col("expires_on") <= day(as_of)).select("ingredient_id")
    bad = recipes.join(expired, "ingredient_id", "left_semi").select("dish_id").distinct()
    flagged = bad.withColumn("_bad", F.lit(True))
    return dishes.select("dish_id").join(flagged, "dish_id", "left").select(
        "dish_id", F.coalesce(F.col("_bad"), F.lit(False)).alias("has_expired"))


def create_dishes(requests: DataFrame, lines: DataFrame, dishes: DataFrame, recipes: DataFrame,
                  ingredients: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create dishes with their recipes after validation, priced from the recipe.

    ``requests`` has ``seq, dish_name, unit, markup``; ``lines`` has ``seq,
    line_seq, ingredient_id, amount``. Lines with an unknown ingredient or
    an amount not above 0 are dropped; of the rest, the last line per
    ingredient wins. Rejected, first reason first: ``bad_markup``,
    ``no_ingredients``, ``name_taken`` (an existing name or an earlier
    accepted request's). Returns ``(report, new_dishes, new_recipes)``; the
    report has ``seq, dish_id, cost, price, reason``.
    """
    from tavola.functions.columns import first_reason
    from tavola.operators.inserts import append_rows
    from tavola.session import materialize

    valid = lines.join(ingredients.select("ingredient_id"), "ingredient_id", "left_semi").filter(
        F.col("amount") > 0)
    kept = valid.groupBy("seq", "ingredient_id").agg(F.max_by("amount", "line_seq").alias("amount"),
                                                      F.max("line_seq").alias("line_seq"))
    n_lines = kept.groupBy("seq").agg(F.count(F.lit(1)).alias("_nl"))
    taken = dishes.select(F.col("dish_name").alias("_n")).distinct().withColumn("_taken", F.lit(True))
    r = requests.join(n_lines, "seq", "left")
    r = r.withColumn("reason", first_reason(
        (~F.coalesce(F.col("markup") > 0, F.lit(False)), "bad_markup"),
        (F.col("_nl").isNull(), "no_ingredients")))
    r = r.join(taken, r["dish_name"] == taken["_n"], "left").drop("_n")
    first = (r.filter(F.col("reason").isNull() & F.col("_taken").isNull())
             .groupBy("dish_name").agg(F.min("seq").alias("_first")))
    r = r.join(first, "dish_name", "left").withColumn("reason", F.when(
        F.col("reason").isNull() & (F.col("_taken").isNotNull() | (F.col("seq") != F.col("_first"))),
        F.lit("name_taken")).otherwise(F.col("reason")))
    ok = r.filter(F.col("reason").isNull()).select("seq", "dish_name", "unit", "markup")
    new_dishes = materialize(append_rows("dishes", dishes, ok, "seq"))
    id_map = new_dishes.select("seq", "dish_id")
    rows = kept.join(id_map, "seq").select("seq", "line_seq", "dish_id", "ingredient_id", "amount")
    new_recipes = materialize(append_rows("recipes", recipes, rows, "seq", tie_breakers=["line_seq"]))
    costs = recost_dishes(new_dishes.drop("seq"), new_recipes.drop("seq", "line_seq"), ingredients)
    priced = apply_costs(new_dishes.drop("seq"), costs)
    report = r.select("seq", "reason").join(id_map, "seq", "left").join(
        costs.select("dish_id", "cost", "price"), "dish_id", "left")
    return (report.select("seq", "dish_id", "cost", "price", "reason"), priced,
            new_recipes.drop("seq", "line_seq"))


def menu_engineering(orders: DataFrame, items: DataFrame, dishes: DataFrame, recipes: DataFrame,
                     ingredients: DataFrame, popularity_share: float = 0.7) -> DataFrame:
    """Classify dishes by popularity and unit margin over ready orders.

    A dish is popular when its units sold reach ``popularity_share`` of an
    equal share of all units (units >= 0.7 x total / number of dishes sold),
    and profitable when its unit margin (today's price minus today's recipe
    cost) reaches the units-weighted mean margin. Stars are both, workhorses
    only popular, puzzles only profitable, dogs neither. Dishes with a NULL
    markup have no computed price and are left out.
    """
    ready = orders.filter(F.col("status") == "ready").select("order_id")
    units = (items.join(ready, "order_id", "left_semi").groupBy("dish_id")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")))
    priced = costed_dishes(dishes.filter(F.col("markup").isNotNull()), recipes, ingredients).select(
        "dish_id", "dish_name",
        (F.col("computed_price") - F.col("computed_cost")).cast("decimal(11,2)").alias("unit_margin"))
    j = units.join(priced, "dish_id").filter(F.col("units") > 0)
    totals = j.agg(F.sum("units").alias("u"), F.count(F.lit(1)).alias("n"),
                   F.sum(F.col("units") * F.col("unit_margin")).alias("m")).first()
    if totals is None or not totals["n"]:
        return j.select("dish_id", "dish_name", "units", "unit_margin",
                        F.lit(None).cast("string").alias("category")).limit(0)
    pop_bar = popularity_share * float(totals["u"]) / float(totals["n"])
    margin_bar = F.lit(totals["m"] / totals["u"]).cast("decimal(20,6)")
    popular = F.col("units") >= F.lit(pop_bar)
    profitable = F.col("unit_margin") >= margin_bar
    category = (F.when(popular & profitable, F.lit("star")).when(popular, F.lit("workhorse"))
                .when(profitable, F.lit("puzzle")).otherwise(F.lit("dog")))
    return j.select("dish_id", "dish_name", "units", "unit_margin", category.alias("category"))
