"""Settlement of orders that compete for shared stock.

Orders are completed one at a time in a fixed order, all or nothing: an
order is accepted only if every ingredient it needs still has enough stock
after the orders accepted before it, and a refused order uses nothing. A
single running sum is wrong, because it would charge refused orders to
later ones. The batch is instead settled in rounds. For each open order and
ingredient, in sequence order:

* ``left`` = stock left by the earlier **accepted** orders,
* ``wanted`` = demand of the earlier orders **not yet decided**.

An order is accepted when its own demand fits into ``left - wanted`` for all
its ingredients and refused when it doesn't fit into ``left`` for any; the
rest wait for the next round. The earliest open order always has nothing
wanted before it and is decided, so the loop ends; in practice a few rounds
settle a whole batch. Decided orders leave the table: a refused one at once,
an accepted one after the next round has taken its demand off what is left
for later orders. So each round holds open orders only. It is stored in the
shared checkpoint folder, and nothing is published before the batch is fully
settled. The running sums split hot ingredients into blocks
(``tavola.functions.prefix``).

``apply_status_changes`` generalises this to a feed of status events:
each order's own events are replayed in order by a small per-order state
machine (orders have few events), and the ready attempts of all orders
compete for stock with the same bounds.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.columns import first_reason, ts, wall_micros
from tavola.functions.ids import number_rows
from tavola.functions.prefix import exclusive_running_sums, sequence_cuts
from tavola.operators.orders import default_id, staff_in_role
from tavola.operators.stock import ingredient_demand
from tavola.schemas import AMOUNT, COOKING, CREATED, DEMAND, ORDER_STATUSES, READY
from tavola.session import materialize

log = logging.getLogger(__name__)


ACCEPTED, PENDING, MAYBE = "accepted", "pending", "maybe"


def _settle_round(rows: DataFrame, cuts: list[float]) -> DataFrame:
    """One bounds round over demand rows: ``attempt, seq, ingredient_id, required, left, kind``.

    ``kind`` is ``accepted`` (by the last round), ``pending`` (to decide now)
    or ``maybe`` (may still use stock). Returns the rows of the attempts that
    aren't accepted yet with the next ``left`` and ``decision``: ``consume``,
    ``short`` or NULL (still open).
    """
    taken = F.when(F.col("kind") == ACCEPTED, F.col("required")).otherwise(F.lit(0)).cast(DEMAND)
    wanted = F.when(F.col("kind") == ACCEPTED, F.lit(0)).otherwise(F.col("required")).cast(DEMAND)
    run = exclusive_running_sums(rows.withColumns({"_t": taken, "_w": wanted}), "ingredient_id", "seq",
                                 {"_taken": "_t", "_wanted": "_w"}, cuts)
    still = run.filter(F.col("kind") != ACCEPTED).withColumn("left", (F.col("left") - F.col("_taken")).cast(DEMAND))
    attempt = Window.partitionBy("attempt")
    fits = F.bool_and(F.col("_wanted") + F.col("required") <= F.col("left")).over(attempt)
    short = F.bool_or(F.col("required") > F.col("left")).over(attempt)
    decision = F.when(F.col("kind") == PENDING, F.when(fits, F.lit("consume")).when(short, F.lit("short")))
    return still.select("attempt", "seq", "ingredient_id", "required", "left", "kind", decision.alias("decision"))


def _attempts(rows: DataFrame) -> DataFrame:
    """``attempt, decision`` of the pending attempts in a round's rows, an open one as ``open``."""
    return rows.filter(F.col("kind") == PENDING).select(
        "attempt", F.coalesce("decision", F.lit("open")).alias("decision")).distinct()


def _scarce(contest: DataFrame) -> DataFrame:
    """The demand for ingredients whose stock doesn't cover all attempts together; no other can refuse one."""
    total = contest.groupBy("ingredient_id").agg(F.sum("required").alias("_all"), F.max("stock").alias("_stock"))
    return contest.join(total.filter(F.col("_all") > F.col("_stock")).select("ingredient_id"), "ingredient_id",
                        "left_semi")


def complete_orders(order_ids: DataFrame, orders: DataFrame, items: DataFrame,
                    recipes: DataFrame, ingredients: DataFrame, as_of: datetime
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Complete orders against shared stock in order-id order, all or nothing.

    Refused with ``not_open`` when the order is unknown or neither created nor
    cooking, so that a ready order's stock isn't deducted again, then with
    ``expired`` when a demanded ingredient expires on or before
    ``as_of``'s date, else with ``short_stock`` when a demanded ingredient's
    non-NULL stock, after earlier accepted orders, is below the demand.
    Orders without demand are accepted. Accepted orders become ready with
    ``closed_at = as_of``; their demand is deducted (NULL stock stays NULL).

    Returns ``(report, next_orders, next_ingredients)``; the report has
    ``order_id, outcome, reason, closed_at``.
    """
    asked = order_ids.select("order_id").distinct()
    req = asked.join(orders.filter(F.col("status").isin(CREATED, COOKING)), "order_id", "left_semi")
    demand = ingredient_demand(items, recipes, ingredients, req).filter(F.col("required").isNotNull())
    d = materialize(demand.join(ingredients.select("ingredient_id", "stock", "expires_on"), "ingredient_id"))
    expired = (d.filter(F.col("expires_on") <= F.to_date(ts(as_of))).select("order_id").distinct()
               .withColumn("_expired", F.lit(True)))
    contest = (d.filter(F.col("stock").isNotNull()).join(expired, "order_id", "left_anti")
               .select(F.col("order_id").alias("attempt"), F.col("order_id").alias("seq"),
                       "ingredient_id", "required", "stock"))
    rows = materialize(_scarce(contest).withColumnRenamed("stock", "left").withColumn("kind", F.lit(PENDING)))
    cuts = sequence_cuts(rows, "seq")
    decided = []
    for round_no in count():
        open_n = rows.filter(F.col("kind") == PENDING).count()
        log.info("settlement round %d: %d demands open", round_no, open_n)
        if open_n == 0:
            break
        settled = materialize(_settle_round(rows, cuts))
        decided.append(_attempts(settled).filter(F.col("decision") != "open"))
        rows = settled.filter(F.col("decision").isNull() | (F.col("decision") == "consume")).withColumn(
            "kind", F.when(F.col("decision").isNull(), F.lit(PENDING)).otherwise(F.lit(ACCEPTED))).drop("decision")
    decisions = reduce(DataFrame.unionByName, decided, asked.limit(0).select(
        F.col("order_id").alias("attempt"), F.lit("open").alias("decision"))).withColumnRenamed("attempt", "order_id")
    r = (asked.join(req.withColumn("_open", F.lit(True)), "order_id", "left")
         .join(expired, "order_id", "left").join(decisions, "order_id", "left"))
    reason = (F.when(F.col("_open").isNull(), F.lit("not_open")).when(F.col("_expired").isNotNull(), F.lit("expired"))
              .when(F.col("decision") == "short", F.lit("short_stock")))
    r = r.withColumn("reason", reason)
    report = r.select("order_id",
                      F.when(F.col("reason").isNull(), F.lit(READY)).otherwise(F.lit("refused"))
                      .alias("outcome"), "reason",
                      F.when(F.col("reason").isNull(), ts(as_of)).alias("closed_at"))
    report = materialize(report)
    accepted = report.filter(F.col("reason").isNull()).select("order_id")
    nxt_orders = orders.join(accepted.withColumn("_ok", F.lit(True)), "order_id", "left").withColumns({
        "status": F.when(F.col("_ok"), F.lit(READY)).otherwise(F.col("status")),
        "closed_at": F.when(F.col("_ok"), ts(as_of)).otherwise(F.col("closed_at")),
    }).select(*orders.columns)
    used = d.join(accepted, "order_id", "left_semi").groupBy("ingredient_id").agg(
        F.sum("required").alias("_used"))
    nxt_ing = deduct(ingredients, used)
    return report, nxt_orders, nxt_ing


def deduct(ingredients: DataFrame, used: DataFrame) -> DataFrame:
    """Next ingredients: stock minus ``used`` (ingredient_id, _used); NULL stays NULL."""
    j = ingredients.join(used, "ingredient_id", "left")
    return j.withColumn("stock", F.when(F.col("_used").isNull(), F.col("stock")).otherwise(
        (F.col("stock") - F.col("_used")).cast(AMOUNT))).select(*ingredients.columns)


# ------------------------------------------------------------ status feed

OUTCOMES = T.ArrayType(T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("phase", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("status_after", T.StringType()),
    T.StructField("effect", T.StringType()),
]))

# What an event can do to an order, by its status and the new one: start cooking or complete.
ANY_STEP = {(CREATED, COOKING): "cook", (CREATED, READY): "consume", (COOKING, READY): "consume"}
# Under the strict rule these steps are the only ones.
STRICT_STEPS = {(CREATED, COOKING): "cook", (COOKING, READY): "consume"}


def _replay_step(strict: bool):
    """One event of an order's replay, as a Spark expression over the fold state.

    The state is ``(status, decision, blocked, outs)``; ``decision`` is that
    on the stock of the first event, if it waited for one. An event ends
    ``done`` (with outcome, reason, status after and effect ``cook``,
    ``consume`` or none), ``pending`` (waiting for its stock decision) or
    ``later`` (behind a pending one).
    """
    steps = STRICT_STEPS if strict else ANY_STEP

    def step(acc: Column, e: Column) -> Column:
        status, new, blocked = acc["status"], e["new_status"], acc["blocked"]

        def does(effect: str) -> Column:
            ways = [(status == was) & (new == to) for (was, to), what in steps.items() if what == effect]
            return F.coalesce(reduce(Column.__or__, ways), F.lit(False))

        cooks, consumes = does("cook"), does("consume")
        reason = first_reason(
            (~F.coalesce(new.isin(*ORDER_STATUSES), F.lit(False)), "bad_status"),
            (F.lit(strict) & ~cooks & ~consumes, "not_next"),
            ((cooks & e["cook_expired"]) | (consumes & e["ready_expired"]), "expired"),
            (F.lit(strict) & cooks & e["cook_id"].isNull(), "no_cook"),
            (consumes & (acc["decision"] == "short"), "short_stock"))
        pending = ~blocked & consumes & reason.isNull() & acc["decision"].isNull()
        waits, text = blocked | pending, F.lit(None).cast("string")
        after = F.when(waits | reason.isNotNull(), status).otherwise(new)
        out = F.struct(
            e["event_id"].alias("event_id"),
            F.when(blocked, "later").when(pending, "pending").otherwise("done").alias("phase"),
            F.when(waits, text).when(reason.isNotNull(), "rejected").otherwise("applied").alias("outcome"),
            F.when(~waits, reason).alias("reason"), F.when(~waits, after).alias("status_after"),
            F.when(waits | reason.isNotNull(), text).when(cooks, "cook").when(consumes, "consume").alias("effect"))
        return F.struct(after.alias("status"), F.when(waits, acc["decision"]).alias("decision"), waits.alias("blocked"),
                        F.concat(acc["outs"], F.array(out)).alias("outs"))

    return step


def replay_orders(queue: DataFrame, strict: bool = False) -> DataFrame:
    """Replay each order's waiting events inside the JVM, up to one that needs a stock decision.

    ``queue`` has ``order_id, status, decision`` and ``events``, an array of
    the order's events in order. An order's events are few. Adds ``replay``:
    the fold's state after them.
    """
    init = F.struct(F.col("status"), F.col("decision"), F.lit(False).alias("blocked"),
                    F.array().cast(OUTCOMES).alias("outs"))
    return queue.withColumn("replay", F.aggregate("events", init, _replay_step(strict)))


def settle_events(live: DataFrame, contest: DataFrame, strict: bool) -> DataFrame:
    """What became of each event: ``event_id, outcome, reason, status_after, effect``.

    ``live`` has ``order_id, event_id, ev_seq, new_status, initial_status,
    ready_expired, cook_expired, cook_id``; ``contest`` the demand for scarce
    stock by each event that may complete an order. An order leaves the queue
    with its last event, so each round replays waiting orders only.
    """
    queue = materialize(live.groupBy("order_id").agg(
        F.first("initial_status").alias("status"), F.lit(None).cast("string").alias("decision"),
        F.sort_array(F.collect_list(F.struct("ev_seq", "event_id", "new_status", "ready_expired", "cook_expired",
                                             "cook_id"))).alias("events")))
    rows = materialize(_scarce(contest)).withColumnRenamed("stock", "left")
    cuts = sequence_cuts(rows, "seq")
    finished = []
    for round_no in count():
        replayed = materialize(replay_orders(queue, strict))
        outs = replayed.select(F.explode("replay.outs").alias("o")).select("o.*")
        finished.append(outs.filter(F.col("phase") == "done").drop("phase"))
        waiting = replayed.filter("replay.blocked")
        open_n = waiting.count()
        log.info("status feed round %d: %d orders waiting", round_no, open_n)
        if open_n == 0:
            return reduce(DataFrame.unionByName, finished)
        kinds = outs.select(F.col("event_id").alias("attempt"), F.when(F.col("effect") == "consume", F.lit(ACCEPTED))
                            .when(F.col("phase") == "pending", F.lit(PENDING))
                            .when(F.col("phase") == "later", F.lit(MAYBE)).alias("kind")).filter(F.col("kind").isNotNull())
        rows = materialize(_settle_round(rows.join(kinds, "attempt"), cuts))
        # A pending event that asks for no scarce stock has no rows and succeeds.
        waiting = waiting.withColumn("n", F.size(F.filter("replay.outs", lambda o: o["phase"] != "done")))
        queue = waiting.select("order_id", F.col("replay.status").alias("status"),
                               F.slice("events", F.size("events") - F.col("n") + 1, F.col("n")).alias("events"))
        queue = (queue.withColumn("attempt", F.col("events")[0]["event_id"]).join(_attempts(rows), "attempt", "left")
                 .select("order_id", "status", F.when(F.col("decision").isNull(), F.lit("consume"))
                         .when(F.col("decision") != "open", F.col("decision")).alias("decision"), "events"))
        rows = rows.drop("kind", "decision")


def apply_status_changes(events: DataFrame, orders: DataFrame, items: DataFrame,
                         recipes: DataFrame, ingredients: DataFrame, employees: DataFrame,
                         positions: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a status feed in event order, each event seeing earlier effects.

    A repeated ``event_id`` counts once. Rejected: ``unknown_order``,
    ``bad_status`` (not created, cooking or ready), ``expired`` (created to
    cooking when a line's dish has an ingredient expiring on or before the
    event's date; to ready when a demanded ingredient has), ``short_stock``
    (to ready from created or cooking when a demanded non-NULL stock is below
    the demand). created to cooking sets the cook; to ready from created or
    cooking deducts the demand and sets ``closed_at = event_at``. Other valid
    moves apply with no side effect.

    With ``strict``, an order moves one step at a time, from created to cooking
    to ready; anything else is rejected (``not_next``), and so is a start
    without a cook (``no_cook``). ``events`` may then name the cook in
    ``cook_id``: one who isn't on the active kitchen staff gives ``no_cook``,
    NULL means the default cook.

    Returns ``(report, next_orders, next_ingredients)``; the report has
    ``event_id, order_id, outcome, reason, status_after``.
    """
    cook = F.lit(default_id(employees, positions, "cook")).cast("long")
    ev = events.dropDuplicates(["event_id"])
    if strict and "cook_id" in events.columns:
        known_cooks = staff_in_role(employees, positions, "cook").select(
            F.col("employee_id").alias("cook_id"), F.col("employee_id").alias("_cook"))
        ev = ev.join(known_cooks, "cook_id", "left").withColumn(
            "cook_id", F.when(F.col("cook_id").isNull(), cook).otherwise(F.col("_cook")))
    else:
        ev = ev.withColumn("cook_id", cook)
    ev = ev.select("event_id", "order_id", "new_status", "event_at", "cook_id")
    known = orders.select("order_id", F.col("status").alias("initial_status"))
    ev = ev.join(known.withColumn("_known", F.lit(True)), "order_id", "left")
    # Events of unknown orders are rejected outright; every other event,
    # a bad status included, is replayed in its order's sequence, because
    # its reported status is the order's status at that point.
    static = ev.filter(F.col("_known").isNull())
    live = ev.filter(F.col("_known").isNotNull())
    live = number_rows(live, wall_micros("event_at"), 0, "ev_seq", ["event_id"])
    touched = live.select("order_id").distinct()
    demand = ingredient_demand(items, recipes, ingredients, touched).filter(F.col("required").isNotNull())
    info = ingredients.select("ingredient_id", "stock", "expires_on")
    d = materialize(demand.join(info, "ingredient_id"))
    ready_exp = d.groupBy("order_id").agg(F.min("expires_on").alias("_ready_exp"))
    line_ing = (items.join(touched, "order_id", "left_semi").select("order_id", "dish_id")
                .join(recipes.select("dish_id", "ingredient_id"), "dish_id")
                .join(info.select("ingredient_id", "expires_on"), "ingredient_id"))
    cook_exp = line_ing.groupBy("order_id").agg(F.min("expires_on").alias("_cook_exp"))
    live = (live.join(ready_exp, "order_id", "left").join(cook_exp, "order_id", "left")
            .withColumn("ready_expired", F.coalesce(F.col("_ready_exp") <= F.to_date("event_at"), F.lit(False)))
            .withColumn("cook_expired", F.coalesce(F.col("_cook_exp") <= F.to_date("event_at"), F.lit(False)))
            .drop("_known", "_ready_exp", "_cook_exp"))
    live = materialize(live)
    stock_rows = d.filter(F.col("stock").isNotNull()).select("order_id", "ingredient_id", "required", "stock")
    ready_events = live.filter(F.col("new_status") == READY).select(
        F.col("event_id").alias("attempt"), "order_id", F.col("ev_seq").alias("seq"))
    outcomes = settle_events(live, ready_events.join(stock_rows, "order_id").drop("order_id"), strict)
    final = materialize(outcomes.join(live.select("event_id", "order_id", "event_at", "ev_seq", "cook_id"), "event_id"))
    report = final.select("event_id", "order_id", "outcome", "reason", "status_after").unionByName(
        static.select(
            "event_id", "order_id", F.lit("rejected").alias("outcome"),
            F.lit("unknown_order").alias("reason"), F.lit(None).cast("string").alias("status_after")))
    last = final.groupBy("order_id").agg(
        F.lit(True).alias("_hit"),
        F.max_by("status_after", "ev_seq").alias("_status"),
        F.max(F.when(F.col("effect") == "cook", F.lit(1))).alias("_cooked"),
        F.max_by("cook_id", F.when(F.col("effect") == "cook", F.col("ev_seq"))).alias("_cook"),
        F.max_by(F.when(F.col("effect") == "consume", F.col("event_at")),
                 F.when(F.col("effect") == "consume", F.col("ev_seq"))).alias("_closed"))
    nxt_orders = orders.join(last, "order_id", "left").withColumns({
        "status": F.when(F.col("_hit"), F.col("_status")).otherwise(F.col("status")),
        "cook_id": F.when(F.col("_cooked") == 1, F.col("_cook")).otherwise(F.col("cook_id")),
        "closed_at": F.coalesce(F.col("_closed"), F.col("closed_at")),
    }).select(*orders.columns)
    consumed = final.filter(F.col("effect") == "consume").select("order_id")
    used = (consumed.join(d, "order_id").groupBy("ingredient_id")
            .agg(F.sum("required").alias("_used")))
    nxt_ing = deduct(ingredients, used)
    return materialize(report), nxt_orders, nxt_ing


