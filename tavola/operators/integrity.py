"""Integrity: the table rules checked over whole tables, plus keyed deletes and re-keys.

The extracts enforce nothing, so every rule is a job: NOT NULL, text
length and CHECK rules in one pass per table; repeated key values; foreign
keys without a parent; and deletes and key changes that honour the
restrict and cascade behaviour of each foreign key.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import day, ts
from tavola.schemas import (EMPLOYEE_STATUSES, FOREIGN_KEYS, LENGTH_LIMITS, MIN_AGE_YEARS,
                            NOT_NULL, ORDER_STATUSES, UNIQUE_KEYS, key_column)
from tavola.sources.tables import Restaurant

CHECKED_TABLES = ("positions", "employees", "dining_tables", "ingredients", "dishes", "recipes",
                  "guest_orders", "order_items", "shifts")
KEYED_TABLES = CHECKED_TABLES + ("shift_assignments",)

# Foreign keys whose parent delete removes the children; all others restrict.
CASCADE_ON_DELETE = {
    ("shift_assignments", "employee_id"), ("shift_assignments", "shift_id"),
    ("order_items", "order_id"), ("recipes", "dish_id"),
}


def check_rules(table: str, as_of: datetime) -> list[tuple[str, Column]]:
    """The CHECK rules of a table as (name, condition that must not be false)."""
    c = F.col
    today = day(as_of.date())
    adult_by = F.add_months(today, -12 * MIN_AGE_YEARS)
    rules = {
        "dishes": [("check:markup", c("markup") > 0)],
        "employees": [("check:birth_date", c("birth_date") <= adult_by),
                      ("check:hours", c("hours") >= 0),
                      ("check:status", c("status").isin(*EMPLOYEE_STATUSES))],
        "guest_orders": [("check:status", c("status").isin(*ORDER_STATUSES))],
        "ingredients": [("check:stock", c("stock") >= 0),
                        ("check:delivered_on", c("delivered_on") <= today),
                        ("check:expires_on", (c("expires_on") > c("delivered_on"))
                         & (c("expires_on") > today)),
                        ("check:purchase_price", c("purchase_price") >= 0)],
        "order_items": [("check:quantity", c("quantity") > 0)],
        "positions": [("check:salary", c("salary") >= 0)],
        "recipes": [("check:amount", c("amount") > 0)],
        "shifts": [("check:ends_at", c("ends_at") > c("starts_at"))],
        "dining_tables": [("check:seats", c("seats") > 0),
                          ("check:reserved_for", c("reserved_for") >= ts(as_of))],
    }
    return rules.get(table, [])


def table_rules(table: str, as_of: datetime) -> list[tuple[str, Column]]:
    """All rules of a table as (name, condition that is TRUE when broken)."""
    broken = [(f"not_null:{col}", F.col(col).isNull()) for col in NOT_NULL.get(table, ())]
    broken += [(f"length:{col}", F.char_length(col) > limit)
               for col, limit in LENGTH_LIMITS.get(table, {}).items()]
    broken += [(name, ~cond) for name, cond in check_rules(table, as_of)]
    return broken


def violations_of(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Rows of one table breaking a rule: ``table_name, row_id, rule``.

    One pass: each row builds the array of its broken rule names, which is
    then exploded. A rule that evaluates to NULL is not broken.
    """
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in table_rules(table, as_of)]
    key = key_column(table)
    arr = F.array_compact(F.array(*flags))
    return (df.select(F.col(key).cast("long").alias("row_id"), arr.alias("_r"))
            .filter(F.size("_r") > 0)
            .select(F.lit(table).alias("table_name"), "row_id", F.explode("_r").alias("rule")))


def check_violations(db: Restaurant, as_of: datetime, tables=CHECKED_TABLES) -> DataFrame:
    """Every (table, row, broken NOT NULL / length / CHECK rule)."""
    parts = [violations_of(db.table(t), t, as_of) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def key_violations(db: Restaurant, tables=KEYED_TABLES) -> DataFrame:
    """Values held by two or more rows under a primary or unique key."""
    keys = [(t, f"primary:{key_column(t)}", key_column(t)) for t in tables]
    keys += [(t, f"unique:{col}", col) for t, col in UNIQUE_KEYS if t in tables]
    parts = []
    for table, rule, col in keys:
        counted = (db.table(table).filter(F.col(col).isNotNull())
                   .groupBy(F.col(col).cast("string").alias("value"))
                   .agg(F.count(F.lit(1)).alias("row_count"))
                   .filter(F.col("row_count") > 1))
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                    "value", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(db: Restaurant) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent row."""
    parts = []
    for child, col, parent, pkey in FOREIGN_KEYS:
        kids = db.table(child).filter(F.col(col).isNotNull()).select(
            F.col(key_column(child)).alias("row_id"), F.col(col).alias("missing_key"))
        parents = db.table(parent).select(F.col(pkey).alias("missing_key"))
        lost = kids.join(parents, "missing_key", "left_anti")
        parts.append(lost.select(F.lit(child).alias("table_name"), "row_id",
                                 F.lit(f"fk:{child}.{col}").alias("rule"), "missing_key"))
    return reduce(DataFrame.unionByName, parts)


def children_of(table: str):
    return [(child, col, pkey) for child, col, parent, pkey in FOREIGN_KEYS if parent == table]


def delete_with_cascade(db: Restaurant, table: str, request_ids: DataFrame
                        ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete parent rows, honouring each foreign key's delete rule.

    ``request_ids`` has one column ``id``. A request is refused while a
    child row under a restricting key names it; otherwise the parent row
    goes and so does every child row under a cascading key. Returns
    ``(report, next_tables)``: the report has ``id, deleted, cascaded``
    (child rows removed).
    """
    pk = key_column(table)
    req = request_ids.select(F.col("id").cast("long")).distinct()
    kids = children_of(table)
    blockers = [db.table(child).filter(F.col(col).isNotNull()).select(F.col(col).alias("id"))
                for child, col, _ in kids if (child, col) not in CASCADE_ON_DELETE]
    blocked_ids = (reduce(DataFrame.unionByName, blockers).distinct().withColumn("_blocked", F.lit(True))
                   if blockers else None)
    known = req.join(db.table(table).select(F.col(pk).alias("id")).distinct(), "id", "left_semi")
    status = known
    if blocked_ids is not None:
        status = status.join(blocked_ids, "id", "left")
    else:
        status = status.withColumn("_blocked", F.lit(None).cast("boolean"))
    status = status.withColumn("deleted", ~F.coalesce(F.col("_blocked"), F.lit(False)))
    gone = status.filter("deleted").select("id")
    nxt: dict[str, DataFrame] = {table: db.table(table).join(
        gone.withColumnRenamed("id", pk), pk, "left_anti")}
    cascaded = None
    for child, col, _ in kids:
        if (child, col) not in CASCADE_ON_DELETE:
            continue
        cdf = nxt.get(child, db.table(child))
        nxt[child] = cdf.join(gone.withColumnRenamed("id", col), col, "left_anti")
        counts = cdf.join(gone.withColumnRenamed("id", col), col, "left_semi").groupBy(
            F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("_c"))
        cascaded = counts if cascaded is None else cascaded.unionByName(counts)
    report = status.select("id", "deleted")
    if cascaded is not None:
        per_id = cascaded.groupBy("id").agg(F.sum("_c").alias("_c"))
        report = report.join(per_id, "id", "left")
    else:
        report = report.withColumn("_c", F.lit(None).cast("long"))
    report = report.select("id", "deleted", F.when(F.col("deleted"), F.coalesce(F.col("_c"), F.lit(0)))
                           .otherwise(F.lit(0)).cast("long").alias("cascaded"))
    unknown = req.join(known, "id", "left_anti").select(
        "id", F.lit(False).alias("deleted"), F.lit(0).cast("long").alias("cascaded"))
    return report.unionByName(unknown), nxt


def rekey_with_cascade(db: Restaurant, table: str, requests: DataFrame
                       ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Change primary keys and rewrite every foreign key naming them.

    ``requests`` has ``old_id, new_id``. A request is refused on a collision:
    its new id equals an existing id or another request's new id, or its old
    id is unknown or requested twice. Returns ``(report, next_tables)``; the report has
    ``old_id, new_id, accepted, rewritten`` (child rows rewritten).
    """
    pk = key_column(table)
    parent = db.table(table)
    req = requests.select(F.col("old_id").cast("long"), F.col("new_id").cast("long"))
    existing = parent.select(F.col(pk).alias("new_id")).distinct().withColumn("_taken", F.lit(True))
    dup_new = (req.groupBy("new_id").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1).select("new_id", F.lit(True).alias("_dup")))
    dup_old = (req.groupBy("old_id").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1).select("old_id", F.lit(True).alias("_twice")))
    known = parent.select(F.col(pk).alias("old_id")).distinct().withColumn("_known", F.lit(True))
    r = (req.join(existing, "new_id", "left").join(dup_new, "new_id", "left")
         .join(known, "old_id", "left").join(dup_old, "old_id", "left"))
    accepted = (F.col("_known").isNotNull() & F.col("_taken").isNull() & F.col("_dup").isNull()
                & F.col("_twice").isNull())
    r = r.withColumn("accepted", accepted)
    moves = r.filter("accepted").select("old_id", "new_id")
    nxt: dict[str, DataFrame] = {}

    def rewrite(df: DataFrame, col: str) -> DataFrame:
        m = moves.select(F.col("old_id").alias(col), F.col("new_id").alias("_new"))
        j = df.join(m, col, "left")
        return j.withColumn(col, F.coalesce(F.col("_new"), F.col(col))).select(*df.columns)

    nxt[table] = rewrite(parent, pk)
    rewritten = None
    for child, col, _ in children_of(table):
        cdf = nxt.get(child, db.table(child))
        nxt[child] = rewrite(cdf, col)
        counts = cdf.join(moves.select(F.col("old_id").alias(col)), col, "left_semi").groupBy(
            F.col(col).alias("old_id")).agg(F.count(F.lit(1)).alias("_c"))
        rewritten = counts if rewritten is None else rewritten.unionByName(counts)
    report = r.select("old_id", "new_id", "accepted")
    if rewritten is not None:
        report = report.join(rewritten.groupBy("old_id").agg(F.sum("_c").alias("_c")), "old_id", "left")
    else:
        report = report.withColumn("_c", F.lit(0))
    report = report.select("old_id", "new_id", "accepted",
                           F.when(F.col("accepted"), F.coalesce(F.col("_c"), F.lit(0)))
                           .otherwise(F.lit(0)).cast("long").alias("rewritten"))
    return report, nxt
