"""Scheduled jobs that write their results: audit, reports, receipts, payroll, ingest.

Each job takes ``(spark, data_dir)``, reads the tables and writes its
outputs as one new version under its own folder of the shared output root
(``tavola.session.job_dir`` and ``tavola.sources.snapshots``): the version
becomes current only once all its tables are written, a rerun publishes a
new current version instead of appending to the old one, and a result
returned by an earlier run stays readable. The job returns its summary read
back from what it wrote.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import ts
from tavola.operators import integrity, roster, sales, service, staff
from tavola.plans.feeds import publish, status_feed_result
from tavola.plans.reports import TOP_END, TOP_N, TOP_START
from tavola.schemas import (AS_OF, CORE_TABLES, EMPLOYEE_STATUSES, FEED_TABLES, LENGTH_LIMITS, NOT_NULL,
                            ORDER_STATUSES, SCHEMAS, key_column)
from tavola.session import job_dir, materialize
from tavola.sources.dumps import dump_line, parsed_lines, typed_rows
from tavola.sources.snapshots import SnapshotStore, new_version
from tavola.sources.tables import Restaurant, load_table

PAYROLL_PERIOD_START = datetime(2026, 5, 1)


# -------------------------------------------------------------- integrity

def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a NOT NULL, length or CHECK rule at the business clock."""
    return integrity.check_violations(Restaurant(spark, data_dir), AS_OF)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeated under a primary or unique key."""
    return integrity.key_violations(Restaurant(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose foreign key names no parent."""
    return integrity.orphan_rows(Restaurant(spark, data_dir))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All integrity checks: full violation rows plus one summary row per table and rule."""
    db = Restaurant(spark, data_dir)
    store, v = SnapshotStore(spark, job_dir(spark, "integrity_audit")), new_version()
    checks = store.stage(v, "check_violations", integrity.check_violations(db, AS_OF))
    keys = store.stage(v, "key_violations", integrity.key_violations(db))
    orphans = store.stage(v, "orphan_rows", integrity.orphan_rows(db))
    counted = (checks.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violation_count"))
               .unionByName(orphans.groupBy("table_name", "rule").agg(
                   F.count(F.lit(1)).alias("violation_count")))
               .unionByName(keys.groupBy("table_name", "rule").agg(
                   F.sum("row_count").cast("long").alias("violation_count"))))
    summary = store.stage(v, "summary", counted)
    store.commit(v, ["check_violations", "key_violations", "orphan_rows", "summary"])
    return summary


# -------------------------------------------------------------- sales suite

def sales_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly sales reports by weekday, day part, month and table, plus the year's top dishes."""
    db = Restaurant(spark, data_dir)
    store, v = SnapshotStore(spark, job_dir(spark, "sales_report_suite")), new_version()
    orders = db.guest_orders
    weekday = store.stage(v, "sales_by_weekday", sales.sales_by_weekday(orders))
    daypart = store.stage(v, "sales_by_daypart", sales.sales_by_daypart(orders))
    month = store.stage(v, "sales_by_month", sales.sales_by_month(orders))
    table = store.stage(v, "revenue_by_table", sales.table_sales(orders, db.dining_tables))
    store.stage(v, "top_dishes", sales.top_dishes(orders, db.order_items, db.dishes, TOP_START, TOP_END, TOP_N))
    suite = (weekday.select(F.lit("weekday").alias("report"), F.col("period").alias("bucket"),
                            "order_count", "revenue")
             .unionByName(daypart.select(F.lit("daypart").alias("report"), F.col("period").alias("bucket"),
                                         "order_count", "revenue"))
             .unionByName(month.select(F.lit("month").alias("report"), F.concat(
                 F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("-"),
                 F.lpad(F.col("month").cast("string"), 2, "0")).alias("bucket"), "order_count", "revenue"))
             .unionByName(table.select(F.lit("table").alias("report"),
                                       F.col("table_number").cast("string").alias("bucket"),
                                       "order_count", "revenue")))
    result = store.stage(v, "suite", suite)
    store.commit(v, ["sales_by_weekday", "sales_by_daypart", "sales_by_month", "revenue_by_table",
                     "top_dishes", "suite"])
    return result


# -------------------------------------------------------------- receipts

def receipt_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable text receipt per ready order with lines, written under its file name."""
    from tavola.operators.documents import receipt_documents as build
    db = Restaurant(spark, data_dir)
    docs = build(db.guest_orders, db.order_items, db.dishes, db.dining_tables, db.employees)
    from tavola.operators.documents import file_writer, shared_address
    root = job_dir(spark, "receipt_documents")
    store, v = SnapshotStore(spark, root), new_version()
    table = store.stage(v, "documents", docs)
    # The printable files, one per receipt under its file name; a rerun
    # writes the same names again.
    parts = max(spark.sparkContext.defaultParallelism, table.rdd.getNumPartitions())
    written = (table.select("file_name", "document").repartition(parts, "file_name")
               .mapInPandas(file_writer(shared_address(spark, f"{root}/files")), "file_name string, bytes long"))
    store.stage(v, "files_written", written)
    store.commit(v, ["documents", "files_written"])
    return table


# -------------------------------------------------------------- payroll

def payroll_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accrue the period's closed shifts into hours, then compute pay; write employees."""
    db = Restaurant(spark, data_dir)
    report, nxt = staff.accrue_hours(db.shifts, db.shift_assignments, db.employees, AS_OF,
                                     PAYROLL_PERIOD_START)
    closed = db.shifts.filter((F.col("ends_at") >= ts(PAYROLL_PERIOD_START))
                              & (F.col("ends_at") <= ts(AS_OF))).select("shift_id")
    pay = staff.payroll(nxt, db.positions)
    return publish(spark, "payroll_close", pay, {"employees": nxt, "accrued": report,
                                                 "closed_shifts": closed})


def accrue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add closed shifts' rounded hours to assigned staff; write the next employees and which shifts they hold."""
    db = Restaurant(spark, data_dir)
    credited = spark.createDataFrame([], staff.CREDITED)
    report, nxt, credited = staff.close_shifts(db.shifts, db.shift_assignments, db.employees, credited, AS_OF)
    return publish(spark, "accrue_hours", report, {"employees": nxt, "credited_shifts": credited})


def repair_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the coming shifts of missing or double-booked staff to free colleagues; write the next assignments."""
    db = Restaurant(spark, data_dir)
    repair = roster.repair_roster(db.shift_assignments, db.shifts, db.employees, AS_OF.date())
    return publish(spark, "repair_roster", repair.report, {
        "shift_assignments": repair.assignments, "short_shifts": repair.short})


def service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a day's service from the terminals' requests; publish orders, lines and stock together."""
    db = Restaurant(spark, data_dir)
    requests = load_table(spark, f"{data_dir}/service_requests.parquet", "service_requests")
    day = service.serve(requests, db.guest_orders, db.order_items, db.dishes, db.dining_tables, db.employees,
                        db.positions, db.recipes, db.ingredients)
    return publish(spark, "service_day", day.carts, {
        "guest_orders": db.guest_orders.unionByName(day.orders), "order_items": db.order_items.unionByName(day.items),
        "ingredients": day.ingredients, "refused_requests": day.refused})


# -------------------------------------------------------------- daily sales

def daily_sales(orders: DataFrame) -> DataFrame:
    """Per close date: ready orders and their header revenue."""
    g = sales.ready_closed(orders).groupBy(F.to_date("closed_at").alias("close_date")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("_rev"))
    return g.select("close_date", "order_count",
                    F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def merge_daily(daily: DataFrame, before: DataFrame, after: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Upsert only the close dates that the changed orders left or entered."""
    def dates(o: DataFrame) -> DataFrame:
        return (sales.ready_closed(o).join(changed_ids, "order_id", "left_semi")
                .select(F.to_date("closed_at").alias("close_date")))
    touched = dates(before).unionByName(dates(after)).distinct()
    fresh = daily_sales(after.filter(F.to_date("closed_at").isNotNull()).join(
        F.broadcast(touched.withColumnRenamed("close_date", "_d")),
        F.to_date("closed_at") == F.col("_d"), "left_semi"))
    return daily.join(touched, "close_date", "left_anti").unionByName(fresh)


def daily_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily sales table current by merging in only the dates the status feed changed.

    The table is built from all orders the first time only. Later runs start
    from the last published one; merging the same feed again changes nothing.
    """
    db = Restaurant(spark, data_dir)
    store, v = SnapshotStore(spark, job_dir(spark, "daily_sales_upsert", data_dir)), new_version()
    last = store.latest()
    base = store.read("daily_sales", last) if last else store.stage(v, "daily_base", daily_sales(db.guest_orders))
    _, after, _ = status_feed_result(db)
    after = store.stage(v, "guest_orders", after)
    changed = db.order_events.select("order_id").distinct()
    merged = store.stage(v, "daily_sales", merge_daily(base, db.guest_orders, after, changed))
    store.commit(v, ["guest_orders", "daily_sales"])
    return merged


# -------------------------------------------------------------- ingest

def quarantine_rules(table: str) -> list:
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL.get(table, ())]
    rules += [(f"length:{c}", F.char_length(c) > n) for c, n in LENGTH_LIMITS.get(table, {}).items()]
    if table == "employees":
        rules.append(("check:status", F.col("status").isNotNull() & ~F.col("status").isin(*EMPLOYEE_STATUSES)))
    if table == "guest_orders":
        rules.append(("check:status", F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES)))
    return rules


def ingest_restaurant_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the twelve extracts with declared schemas; drop feed copies; quarantine bad rows."""
    store, v = SnapshotStore(spark, job_dir(spark, "ingest_restaurant_tables")), new_version()
    stats = []
    for table in SCHEMAS:
        raw = load_table(spark, f"{data_dir}/{table}.parquet", table)
        read = raw.count()
        rows = raw.dropDuplicates([key_column(table)]) if table in FEED_TABLES else raw
        repeated = read - raw.select(key_column(table)).distinct().count() if table in FEED_TABLES else 0
        flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in quarantine_rules(table)]
        marked = rows.withColumn("_broken", F.array_compact(F.array(*flags)))
        good = store.stage(v, f"tables/{table}", marked.filter(F.size("_broken") == 0).drop("_broken"))
        bad = store.stage(v, f"quarantine/{table}",
                          marked.filter(F.size("_broken") > 0).withColumnRenamed("_broken", "broken_rules"))
        written, quarantined = good.count(), bad.count()
        if repeated + written + quarantined != read:
            raise RuntimeError(f"{table}: {read} rows read, but {repeated} repeated, {quarantined} quarantined, {written} written")
        stats.append((table, read, repeated, quarantined, written))
    summary = spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_duplicate bigint, "
                                           "rows_quarantined bigint, rows_written bigint")
    result = store.stage(v, "summary", summary)
    store.commit(v, [f"tables/{t}" for t in SCHEMAS] + [f"quarantine/{t}" for t in SCHEMAS] + ["summary"])
    return result


def restore_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the typed tables of a branch's text dump; keep unreadable lines with their reason.

    Returns the outcome of every line with its decoded fields.
    """
    store, v = SnapshotStore(spark, job_dir(spark, "restore_dump")), new_version()
    lines = load_table(spark, f"{data_dir}/dump_lines.parquet", "dump_lines")
    parsed = store.stage(v, "parsed", parsed_lines(lines, CORE_TABLES))
    for table in CORE_TABLES:
        store.stage(v, f"tables/{table}", typed_rows(parsed, table))
    store.stage(v, "quarantine", parsed.where("reason is not null").select("line_no", "table_name", "line", "reason"))
    store.commit(v, [f"tables/{t}" for t in CORE_TABLES] + ["parsed", "quarantine"])
    loaded = F.col("reason").isNull()
    return parsed.select("line_no", "table_name", F.when(loaded, "loaded").otherwise("quarantined").alias("outcome"),
                         "reason", F.when(loaded, F.col("fields")).alias("fields"))


def export_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables as a text dump, with each table's largest id, so that another database can load them.

    Returns the lines as the written files hold them, with each row's id.
    """
    db = Restaurant(spark, data_dir)
    store, v = SnapshotStore(spark, job_dir(spark, "export_dump")), new_version()
    lines = [getattr(db, t).select(F.lit(t).alias("table_name"), dump_line(t).alias("line")) for t in CORE_TABLES]
    reduce(DataFrame.union, lines).write.partitionBy("table_name").text(store.path(v, "lines"))
    store.stage(v, "last_ids", reduce(DataFrame.union, [
        getattr(db, t).agg(F.max(key_column(t)).alias("last_id")).select(F.lit(t).alias("table_name"), "last_id")
        for t in CORE_TABLES]))
    store.commit(v, ["lines", "last_ids"])
    written = spark.read.schema("value string, table_name string").text(store.path(v, "lines"))
    return written.select("table_name", F.split("value", "\t")[0].cast("bigint").alias("row_id"), F.col("value").alias("line"))


# -------------------------------------------------------------- costing

def recost_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recost every dish from its recipe and current prices; write the next dishes table."""
    from tavola.operators import menu
    db = Restaurant(spark, data_dir)
    costs = menu.recost_dishes(db.dishes, db.recipes, db.ingredients)
    return publish(spark, "recost_dishes", costs, {"dishes": menu.apply_costs(db.dishes, costs)})


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one fact table of all ready order lines, in a folder for each month of closing."""
    from tavola.operators import menu
    db = Restaurant(spark, data_dir)
    # Once stored, the costs have a known size, and a small table is joined without shuffling all lines.
    costs = materialize(menu.recost_dishes(db.dishes, db.recipes, db.ingredients).select("dish_id", "cost"))
    facts = sales.sales_facts(db.guest_orders, db.order_items, costs, db.dishes, db.dining_tables, db.employees)
    store, v = SnapshotStore(spark, job_dir(spark, "sales_mart")), new_version()
    by_month = facts.withColumn("closed_month", F.trunc("closed_at", "month")).hint("rebalance", "closed_month")
    by_month.write.partitionBy("closed_month").parquet(store.path(v, "sales"))
    store.commit(v, ["sales"])
    return spark.read.schema(by_month.schema).parquet(store.path(v, "sales")).drop("closed_month")


# -------------------------------------------------------------- SQL statements
# The integrity checks stated table by table in plain SQL, for comparison.

CHECK_VIOLATIONS_SQL = """
SELECT 'positions' AS table_name, position_id AS row_id, 'not_null:position_id' AS rule FROM positions WHERE position_id IS NULL
UNION ALL SELECT 'positions', position_id, 'not_null:salary' FROM positions WHERE salary IS NULL
UNION ALL SELECT 'positions', position_id, 'not_null:title' FROM positions WHERE title IS NULL
UNION ALL SELECT 'positions', position_id, 'length:title' FROM positions WHERE length(title) > 64
UNION ALL SELECT 'positions', position_id, 'check:salary' FROM positions WHERE NOT (salary >= 0)
UNION ALL SELECT 'employees', employee_id, 'not_null:employee_id' FROM employees WHERE employee_id IS NULL
UNION ALL SELECT 'employees', employee_id, 'not_null:full_name' FROM employees WHERE full_name IS NULL
UNION ALL SELECT 'employees', employee_id, 'not_null:login' FROM employees WHERE login IS NULL
UNION ALL SELECT 'employees', employee_id, 'not_null:phone' FROM employees WHERE phone IS NULL
UNION ALL SELECT 'employees', employee_id, 'not_null:position_id' FROM employees WHERE position_id IS NULL
UNION ALL SELECT 'employees', employee_id, 'length:full_name' FROM employees WHERE length(full_name) > 120
UNION ALL SELECT 'employees', employee_id, 'length:phone' FROM employees WHERE length(phone) > 32
UNION ALL SELECT 'employees', employee_id, 'length:status' FROM employees WHERE length(status) > 10
UNION ALL SELECT 'employees', employee_id, 'check:birth_date' FROM employees WHERE NOT (birth_date <= DATE '2008-05-17')
UNION ALL SELECT 'employees', employee_id, 'check:hours' FROM employees WHERE NOT (hours >= 0)
UNION ALL SELECT 'employees', employee_id, 'check:status' FROM employees WHERE NOT (status IN ('active', 'dismissed'))
UNION ALL SELECT 'dining_tables', table_id, 'not_null:table_id' FROM dining_tables WHERE table_id IS NULL
UNION ALL SELECT 'dining_tables', table_id, 'check:seats' FROM dining_tables WHERE NOT (seats > 0)
UNION ALL SELECT 'dining_tables', table_id, 'check:reserved_for' FROM dining_tables
          WHERE NOT (reserved_for >= TIMESTAMP '2026-05-17 22:30:43')
UNION ALL SELECT 'ingredients', ingredient_id, 'not_null:delivered_on' FROM ingredients WHERE delivered_on IS NULL
UNION ALL SELECT 'ingredients', ingredient_id, 'not_null:expires_on' FROM ingredients WHERE expires_on IS NULL
UNION ALL SELECT 'ingredients', ingredient_id, 'not_null:ingredient_id' FROM ingredients WHERE ingredient_id IS NULL
UNION ALL SELECT 'ingredients', ingredient_id, 'not_null:ingredient_name' FROM ingredients WHERE ingredient_name IS NULL
UNION ALL SELECT 'ingredients', ingredient_id, 'not_null:purchase_price' FROM ingredients WHERE purchase_price IS NULL
UNION ALL SELECT 'ingredients', ingredient_id, 'not_null:unit' FROM ingredients WHERE unit IS NULL
UNION ALL SELECT 'ingredients', ingredient_id, 'length:ingredient_name' FROM ingredients WHERE length(ingredient_name) > 64
UNION ALL SELECT 'ingredients', ingredient_id, 'length:unit' FROM ingredients WHERE length(unit) > 16
UNION ALL SELECT 'ingredients', ingredient_id, 'check:stock' FROM ingredients WHERE NOT (stock >= 0)
UNION ALL SELECT 'ingredients', ingredient_id, 'check:delivered_on' FROM ingredients
          WHERE NOT (delivered_on <= DATE '2026-05-17')
UNION ALL SELECT 'ingredients', ingredient_id, 'check:expires_on' FROM ingredients
          WHERE NOT (expires_on > delivered_on AND expires_on > DATE '2026-05-17')
UNION ALL SELECT 'ingredients', ingredient_id, 'check:purchase_price' FROM ingredients WHERE NOT (purchase_price >= 0)
UNION ALL SELECT 'dishes', dish_id, 'not_null:cost' FROM dishes WHERE cost IS NULL
UNION ALL SELECT 'dishes', dish_id, 'not_null:dish_id' FROM dishes WHERE dish_id IS NULL
UNION ALL SELECT 'dishes', dish_id, 'not_null:dish_name' FROM dishes WHERE dish_name IS NULL
UNION ALL SELECT 'dishes', dish_id, 'not_null:price' FROM dishes WHERE price IS NULL
UNION ALL SELECT 'dishes', dish_id, 'not_null:unit' FROM dishes WHERE unit IS NULL
UNION ALL SELECT 'dishes', dish_id, 'length:dish_name' FROM dishes WHERE length(dish_name) > 64
UNION ALL SELECT 'dishes', dish_id, 'length:unit' FROM dishes WHERE length(unit) > 16
UNION ALL SELECT 'dishes', dish_id, 'check:markup' FROM dishes WHERE NOT (markup > 0)
UNION ALL SELECT 'recipes', recipe_id, 'not_null:dish_id' FROM recipes WHERE dish_id IS NULL
UNION ALL SELECT 'recipes', recipe_id, 'not_null:ingredient_id' FROM recipes WHERE ingredient_id IS NULL
UNION ALL SELECT 'recipes', recipe_id, 'not_null:recipe_id' FROM recipes WHERE recipe_id IS NULL
UNION ALL SELECT 'recipes', recipe_id, 'check:amount' FROM recipes WHERE NOT (amount > 0)
UNION ALL SELECT 'guest_orders', order_id, 'not_null:order_id' FROM guest_orders WHERE order_id IS NULL
UNION ALL SELECT 'guest_orders', order_id, 'not_null:table_id' FROM guest_orders WHERE table_id IS NULL
UNION ALL SELECT 'guest_orders', order_id, 'not_null:waiter_id' FROM guest_orders WHERE waiter_id IS NULL
UNION ALL SELECT 'guest_orders', order_id, 'length:status' FROM guest_orders WHERE length(status) > 20
UNION ALL SELECT 'guest_orders', order_id, 'check:status' FROM guest_orders
          WHERE NOT (status IN ('created', 'cooking', 'ready'))
UNION ALL SELECT 'order_items', item_id, 'not_null:dish_id' FROM order_items WHERE dish_id IS NULL
UNION ALL SELECT 'order_items', item_id, 'not_null:item_id' FROM order_items WHERE item_id IS NULL
UNION ALL SELECT 'order_items', item_id, 'not_null:order_id' FROM order_items WHERE order_id IS NULL
UNION ALL SELECT 'order_items', item_id, 'check:quantity' FROM order_items WHERE NOT (quantity > 0)
UNION ALL SELECT 'shifts', shift_id, 'not_null:ends_at' FROM shifts WHERE ends_at IS NULL
UNION ALL SELECT 'shifts', shift_id, 'not_null:shift_date' FROM shifts WHERE shift_date IS NULL
UNION ALL SELECT 'shifts', shift_id, 'not_null:shift_id' FROM shifts WHERE shift_id IS NULL
UNION ALL SELECT 'shifts', shift_id, 'not_null:starts_at' FROM shifts WHERE starts_at IS NULL
UNION ALL SELECT 'shifts', shift_id, 'check:ends_at' FROM shifts WHERE NOT (ends_at > starts_at)
"""

KEY_VIOLATIONS_SQL = """
SELECT 'positions' AS table_name, 'primary:position_id' AS rule, CAST(position_id AS VARCHAR) AS value,
       COUNT(*) AS row_count FROM positions WHERE position_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'employees', 'primary:employee_id', CAST(employee_id AS VARCHAR), COUNT(*) FROM employees
          WHERE employee_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'dining_tables', 'primary:table_id', CAST(table_id AS VARCHAR), COUNT(*) FROM dining_tables
          WHERE table_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'ingredients', 'primary:ingredient_id', CAST(ingredient_id AS VARCHAR), COUNT(*) FROM ingredients
          WHERE ingredient_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'dishes', 'primary:dish_id', CAST(dish_id AS VARCHAR), COUNT(*) FROM dishes
          WHERE dish_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'recipes', 'primary:recipe_id', CAST(recipe_id AS VARCHAR), COUNT(*) FROM recipes
          WHERE recipe_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'guest_orders', 'primary:order_id', CAST(order_id AS VARCHAR), COUNT(*) FROM guest_orders
          WHERE order_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'order_items', 'primary:item_id', CAST(item_id AS VARCHAR), COUNT(*) FROM order_items
          WHERE item_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'shifts', 'primary:shift_id', CAST(shift_id AS VARCHAR), COUNT(*) FROM shifts
          WHERE shift_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'shift_assignments', 'primary:assignment_id', CAST(assignment_id AS VARCHAR), COUNT(*)
          FROM shift_assignments WHERE assignment_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'dishes', 'unique:dish_name', dish_name, COUNT(*) FROM dishes
          WHERE dish_name IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'employees', 'unique:phone', phone, COUNT(*) FROM employees
          WHERE phone IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'employees', 'unique:login', login, COUNT(*) FROM employees
          WHERE login IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'ingredients', 'unique:ingredient_name', ingredient_name, COUNT(*) FROM ingredients
          WHERE ingredient_name IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'positions', 'unique:title', title, COUNT(*) FROM positions
          WHERE title IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT 'employees' AS table_name, c.employee_id AS row_id, 'fk:employees.position_id' AS rule,
       c.position_id AS missing_key
FROM employees c WHERE c.position_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM positions p WHERE p.position_id = c.position_id)
UNION ALL SELECT 'recipes', c.recipe_id, 'fk:recipes.dish_id', c.dish_id FROM recipes c
  WHERE c.dish_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dishes p WHERE p.dish_id = c.dish_id)
UNION ALL SELECT 'recipes', c.recipe_id, 'fk:recipes.ingredient_id', c.ingredient_id FROM recipes c
  WHERE c.ingredient_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ingredients p WHERE p.ingredient_id = c.ingredient_id)
UNION ALL SELECT 'guest_orders', c.order_id, 'fk:guest_orders.table_id', c.table_id FROM guest_orders c
  WHERE c.table_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dining_tables p WHERE p.table_id = c.table_id)
UNION ALL SELECT 'guest_orders', c.order_id, 'fk:guest_orders.waiter_id', c.waiter_id FROM guest_orders c
  WHERE c.waiter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.waiter_id)
UNION ALL SELECT 'guest_orders', c.order_id, 'fk:guest_orders.cook_id', c.cook_id FROM guest_orders c
  WHERE c.cook_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.cook_id)
UNION ALL SELECT 'order_items', c.item_id, 'fk:order_items.order_id', c.order_id FROM order_items c
  WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM guest_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'order_items', c.item_id, 'fk:order_items.dish_id', c.dish_id FROM order_items c
  WHERE c.dish_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dishes p WHERE p.dish_id = c.dish_id)
UNION ALL SELECT 'shift_assignments', c.assignment_id, 'fk:shift_assignments.employee_id', c.employee_id
  FROM shift_assignments c WHERE c.employee_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
UNION ALL SELECT 'shift_assignments', c.assignment_id, 'fk:shift_assignments.shift_id', c.shift_id
  FROM shift_assignments c WHERE c.shift_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shifts p WHERE p.shift_id = c.shift_id)
"""

INTEGRITY_AUDIT_SQL = (
    "WITH cv AS (" + CHECK_VIOLATIONS_SQL + "), kv AS (" + KEY_VIOLATIONS_SQL + "), ov AS ("
    + ORPHAN_ROWS_SQL + ")\n"
    "SELECT table_name, rule, COUNT(*) AS violation_count FROM cv GROUP BY 1, 2\n"
    "UNION ALL SELECT table_name, rule, COUNT(*) FROM ov GROUP BY 1, 2\n"
    "UNION ALL SELECT table_name, rule, CAST(SUM(row_count) AS BIGINT) FROM kv GROUP BY 1, 2\n")

SALES_REPORT_SUITE_SQL = """
WITH r AS (SELECT * FROM guest_orders WHERE status = 'ready' AND closed_at IS NOT NULL),
pt AS (SELECT table_id, COUNT(*) AS n, SUM(total) AS rev FROM guest_orders WHERE status = 'ready'
       GROUP BY table_id)
SELECT 'weekday' AS report, dayname(closed_at) AS bucket, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2)) AS revenue FROM r GROUP BY 2
UNION ALL
SELECT 'daypart', CASE WHEN hour(closed_at) BETWEEN 6 AND 11 THEN 'morning'
                       WHEN hour(closed_at) BETWEEN 12 AND 17 THEN 'day'
                       WHEN hour(closed_at) BETWEEN 18 AND 22 THEN 'evening' ELSE 'night' END,
       COUNT(*), CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2)) FROM r GROUP BY 2
UNION ALL
SELECT 'month', strftime(closed_at, '%Y-%m'), COUNT(*), CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2))
FROM r GROUP BY 2
UNION ALL
SELECT 'table', CAST(t.table_number AS VARCHAR), CAST(COALESCE(SUM(pt.n), 0) AS BIGINT),
       CAST(COALESCE(SUM(pt.rev), 0) AS DECIMAL(18,2))
FROM dining_tables t LEFT JOIN pt ON pt.table_id = t.table_id GROUP BY t.table_number
"""

PAYROLL_CLOSE_SQL = """
WITH pairs AS (SELECT DISTINCT employee_id, shift_id FROM shift_assignments),
h AS (
  SELECT x.employee_id,
         SUM(CAST(floor((epoch_us(s.ends_at) - epoch_us(s.starts_at) + 1800000000) / 3600000000) AS BIGINT))
           AS added
  FROM pairs x JOIN shifts s ON s.shift_id = x.shift_id
  WHERE s.ends_at >= TIMESTAMP '2026-05-01 00:00:00' AND s.ends_at <= TIMESTAMP '2026-05-17 22:30:43'
  GROUP BY 1),
e AS (
  SELECT e.employee_id, e.full_name, e.position_id, e.status,
         CASE WHEN h.added IS NULL THEN e.hours ELSE CAST(COALESCE(e.hours, 0) + h.added AS INTEGER) END AS hours
  FROM employees e LEFT JOIN h ON h.employee_id = e.employee_id)
SELECT e.employee_id, e.full_name, p.salary, e.hours,
       CAST(round_even(p.salary * CAST(e.hours AS DECIMAL(20,0)) * CAST(0.00625 AS DECIMAL(6,5)), 2)
            AS DECIMAL(18,2)) AS pay
FROM e JOIN positions p ON p.position_id = e.position_id
WHERE e.status = 'active' AND e.hours IS NOT NULL
"""

RECOST_DISHES_SQL = """
WITH raw AS (
  SELECT rc.dish_id, SUM(rc.amount * i.purchase_price) AS raw
  FROM recipes rc JOIN ingredients i ON i.ingredient_id = rc.ingredient_id GROUP BY rc.dish_id),
c AS (
  SELECT d.dish_id, d.markup, d.cost AS stored_cost, d.price AS stored_price,
         CAST(COALESCE(ROUND(raw.raw, 2), 0) AS DECIMAL(10,2)) AS cost
  FROM dishes d LEFT JOIN raw ON raw.dish_id = d.dish_id)
SELECT dish_id,
       CASE WHEN markup IS NULL THEN stored_cost ELSE cost END AS cost,
       CASE WHEN markup IS NULL THEN stored_price ELSE CAST(ROUND(cost * (1 + markup), 2) AS DECIMAL(10,2)) END
         AS price,
       markup IS NULL AS rejected
FROM c
"""

RECEIPT_DOCUMENTS_SQL = """
WITH r AS (SELECT * FROM guest_orders WHERE status = 'ready'),
l AS (SELECT i.order_id, i.item_id, d.dish_name, i.line_total,
             COALESCE(d.dish_name, '') || ' x' || COALESCE(CAST(i.quantity AS VARCHAR), '') || ' @ '
             || COALESCE(CAST(d.price AS VARCHAR), '') || ' = ' || COALESCE(CAST(i.line_total AS VARCHAR), '') AS t
      FROM order_items i JOIN r ON r.order_id = i.order_id LEFT JOIN dishes d ON d.dish_id = i.dish_id),
a AS (SELECT order_id, COUNT(*) AS n, CAST(SUM(line_total) AS DECIMAL(18,2)) AS total,
             string_agg(t, chr(10) ORDER BY dish_name COLLATE "binary" NULLS FIRST, item_id) AS body
      FROM l GROUP BY 1)
SELECT r.order_id, 'receipt_' || CAST(r.order_id AS VARCHAR) || '.txt' AS file_name,
       CAST(a.n AS INTEGER) AS line_count, a.total,
       'Receipt for order ' || CAST(r.order_id AS VARCHAR) || chr(10)
       || 'Table: ' || COALESCE(CAST(t.table_number AS VARCHAR), '') || chr(10)
       || 'Waiter: ' || COALESCE(e.full_name, '') || chr(10)
       || 'Created: ' || COALESCE(strftime(r.created_at, '%Y-%m-%d %H:%M:%S'), '') || chr(10)
       || a.body || chr(10) || 'Total: ' || COALESCE(CAST(a.total AS VARCHAR), '0.00') || chr(10) AS document
FROM r JOIN a ON a.order_id = r.order_id
LEFT JOIN dining_tables t ON t.table_id = r.table_id
LEFT JOIN employees e ON e.employee_id = r.waiter_id
"""

# Per table: rows read, repeated feed rows, rows breaking a NOT NULL, length
# or status rule, and rows written, stated table by table.
INGEST_RESTAURANT_TABLES_SQL = """
SELECT 'positions' AS table_name, COUNT(*) AS rows_read, CAST(0 AS BIGINT) AS rows_duplicate,
       COUNT(*) FILTER (WHERE position_id IS NULL OR salary IS NULL OR title IS NULL OR length(title) > 64)
         AS rows_quarantined,
       COUNT(*) FILTER (WHERE NOT COALESCE(position_id IS NULL OR salary IS NULL OR title IS NULL
                                           OR length(title) > 64, false)) AS rows_written
FROM positions
UNION ALL
SELECT 'employees', COUNT(*), 0,
       COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT COALESCE(employee_id IS NULL OR full_name IS NULL OR login IS NULL OR phone IS NULL
                      OR position_id IS NULL OR length(full_name) > 120 OR length(phone) > 32
                      OR length(status) > 10
                      OR (status IS NOT NULL AND status NOT IN ('active', 'dismissed')), false) AS q
      FROM employees)
UNION ALL
SELECT 'dining_tables', COUNT(*), 0, COUNT(*) FILTER (WHERE table_id IS NULL),
       COUNT(*) FILTER (WHERE table_id IS NOT NULL) FROM dining_tables
UNION ALL
SELECT 'ingredients', COUNT(*), 0, COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT COALESCE(delivered_on IS NULL OR expires_on IS NULL OR ingredient_id IS NULL
                      OR ingredient_name IS NULL OR purchase_price IS NULL OR unit IS NULL
                      OR length(ingredient_name) > 64 OR length(unit) > 16, false) AS q FROM ingredients)
UNION ALL
SELECT 'dishes', COUNT(*), 0, COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT COALESCE(cost IS NULL OR dish_id IS NULL OR dish_name IS NULL OR price IS NULL OR unit IS NULL
                      OR length(dish_name) > 64 OR length(unit) > 16, false) AS q FROM dishes)
UNION ALL
SELECT 'recipes', COUNT(*), 0, COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT (dish_id IS NULL OR ingredient_id IS NULL OR recipe_id IS NULL) AS q FROM recipes)
UNION ALL
SELECT 'guest_orders', COUNT(*), 0, COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT COALESCE(order_id IS NULL OR table_id IS NULL OR waiter_id IS NULL OR length(status) > 20
                      OR (status IS NOT NULL AND status NOT IN ('created', 'cooking', 'ready')), false) AS q
      FROM guest_orders)
UNION ALL
SELECT 'order_items', COUNT(*), 0, COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT (dish_id IS NULL OR item_id IS NULL OR order_id IS NULL) AS q FROM order_items)
UNION ALL
SELECT 'shifts', COUNT(*), 0, COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT (ends_at IS NULL OR shift_date IS NULL OR shift_id IS NULL OR starts_at IS NULL) AS q FROM shifts)
UNION ALL
SELECT 'shift_assignments', COUNT(*), 0, COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT (assignment_id IS NULL OR employee_id IS NULL OR shift_id IS NULL) AS q FROM shift_assignments)
UNION ALL
SELECT 'order_events', (SELECT COUNT(*) FROM order_events),
       (SELECT COUNT(*) FROM order_events) - COUNT(*),
       COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT (event_at IS NULL OR event_id IS NULL OR order_id IS NULL) AS q
      FROM (SELECT DISTINCT * FROM order_events))
UNION ALL
SELECT 'menu_changes', (SELECT COUNT(*) FROM menu_changes),
       (SELECT COUNT(*) FROM menu_changes) - COUNT(*),
       COUNT(*) FILTER (WHERE q), COUNT(*) FILTER (WHERE NOT q)
FROM (SELECT (change_id IS NULL OR changed_at IS NULL OR op IS NULL) AS q
      FROM (SELECT DISTINCT * FROM menu_changes))
"""

SALES_MART_SQL = f"""
WITH costs AS ({RECOST_DISHES_SQL}),
l AS (
  SELECT o.order_id, i.item_id, o.closed_at, o.table_id, o.waiter_id, i.dish_id, i.quantity,
         CAST(o.total * 100 AS HUGEINT) AS cents, GREATEST(COALESCE(CAST(i.line_total * 100 AS HUGEINT), 0), 0) AS paid
  FROM guest_orders o LEFT JOIN order_items i ON i.order_id = o.order_id WHERE o.status = 'ready'),
w AS (SELECT *, CASE WHEN MAX(paid) OVER (PARTITION BY order_id) > 0 THEN paid ELSE 1 END AS weight FROM l),
s AS (SELECT *, CAST(SUM(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS weights FROM w),
f AS (SELECT *, ((cents * weight) % weights + weights) % weights AS lost FROM s),
r AS (
  SELECT *, (cents * weight - lost) // weights AS low,
         cents - SUM((cents * weight - lost) // weights) OVER (PARTITION BY order_id) AS spare,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY lost DESC, item_id) AS place
  FROM f)
SELECT r.order_id, r.item_id, r.closed_at, r.table_id, t.table_number, r.waiter_id, e.full_name AS waiter, r.dish_id,
       d.dish_name, r.quantity,
       CAST(CAST(r.low + CASE WHEN place <= spare THEN 1 ELSE 0 END AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
            AS DECIMAL(10,2)) AS revenue,
       CAST(r.quantity * c.cost AS DECIMAL(20,2)) AS goods_cost
FROM r LEFT JOIN dining_tables t ON t.table_id = r.table_id LEFT JOIN employees e ON e.employee_id = r.waiter_id
  LEFT JOIN dishes d ON d.dish_id = r.dish_id LEFT JOIN costs c ON c.dish_id = r.dish_id
"""
