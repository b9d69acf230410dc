"""Ready-to-run reports over a folder of restaurant tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs with
their declared schemas and returns the report as a DataFrame. The
``*_SQL`` constants state the same reports in plain SQL over the tables
(one view per table name); the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import capacity, insights, menu, orders, price_history, reservations, sales, staff, stock
from tavola.schemas import AS_OF, AS_OF_DATE
from tavola.sources.tables import Restaurant

# Report parameters: the 2025 close-time period of the yearly top list,
# the first quarter of 2026 for the order history, the waiter's menu search
# and the staff search by name fragment, the weekly stock search.
TOP_START, TOP_END, TOP_N = datetime(2025, 1, 1), datetime(2025, 12, 31), 5
HISTORY_FROM, HISTORY_TO = datetime(2026, 1, 1), datetime(2026, 4, 1)
MENU_TEXT, MENU_MIN, MENU_MAX = "суп", "100.00", "500.00"
STAFF_TEXT = "ова"
EXPIRES_WITHIN_DAYS, DELIVERED_FROM, DELIVERED_TO = 7, date(2026, 5, 10), date(2026, 5, 17)
ROSTER_DAY = date(2026, 5, 17)


def _db(spark: SparkSession, data_dir: str) -> Restaurant:
    return Restaurant(spark, data_dir)


# ---------------------------------------------------------------- sales

def top_dishes_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling dishes by line revenue over orders closed in 2025."""
    db = _db(spark, data_dir)
    return sales.top_dishes(db.guest_orders, db.order_items, db.dishes, TOP_START, TOP_END, TOP_N)


TOP_DISHES_2025_SQL = """
WITH per_dish AS (
  SELECT i.dish_id, d.dish_name, CAST(SUM(i.quantity) AS BIGINT) AS units_sold,
         CAST(SUM(i.line_total) AS DECIMAL(18,2)) AS revenue
  FROM order_items i JOIN guest_orders o ON o.order_id = i.order_id
  JOIN dishes d ON d.dish_id = i.dish_id
  WHERE o.status = 'ready'
    AND o.closed_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
  GROUP BY i.dish_id, d.dish_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, dish_id) AS INTEGER) AS rank,
       dish_id, dish_name, units_sold, revenue
FROM per_dish ORDER BY revenue DESC NULLS LAST, dish_id LIMIT 5
"""


def revenue_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready-order revenue per table number, idle numbers at zero."""
    db = _db(spark, data_dir)
    return sales.revenue_by_table(db.guest_orders, db.dining_tables)


REVENUE_BY_TABLE_SQL = """
WITH per_table AS (
  SELECT table_id, SUM(total) AS rev FROM guest_orders WHERE status = 'ready' GROUP BY table_id)
SELECT t.table_number, CAST(COALESCE(SUM(p.rev), 0) AS DECIMAL(18,2)) AS revenue
FROM dining_tables t LEFT JOIN per_table p ON p.table_id = t.table_id
GROUP BY t.table_number
"""


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready orders and revenue per weekday of closing, Sunday first."""
    return sales.sales_by_weekday(_db(spark, data_dir).guest_orders)


SALES_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(closed_at) AS INTEGER) AS weekday_no,
       dayname(closed_at) AS period,
       COUNT(*) AS order_count, CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2)) AS revenue
FROM guest_orders WHERE status = 'ready' AND closed_at IS NOT NULL
GROUP BY 1, 2
"""


def sales_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready orders and revenue per part of the day of closing."""
    return sales.sales_by_daypart(_db(spark, data_dir).guest_orders)


SALES_BY_DAYPART_SQL = """
WITH b AS (
  SELECT CASE WHEN hour(closed_at) BETWEEN 6 AND 11 THEN 0
              WHEN hour(closed_at) BETWEEN 12 AND 17 THEN 1
              WHEN hour(closed_at) BETWEEN 18 AND 22 THEN 2 ELSE 3 END AS daypart_no, total
  FROM guest_orders WHERE status = 'ready' AND closed_at IS NOT NULL)
SELECT CAST(daypart_no AS INTEGER) AS daypart_no,
       CASE daypart_no WHEN 0 THEN 'morning' WHEN 1 THEN 'day' WHEN 2 THEN 'evening'
            ELSE 'night' END AS period,
       COUNT(*) AS order_count, CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2)) AS revenue
FROM b GROUP BY daypart_no
"""


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready orders and revenue per calendar month of closing."""
    return sales.sales_by_month(_db(spark, data_dir).guest_orders)


SALES_BY_MONTH_SQL = """
SELECT CAST(year(closed_at) AS INTEGER) AS year, CAST(month(closed_at) AS INTEGER) AS month,
       rpad(monthname(closed_at), 9, ' ') || ' ' || CAST(year(closed_at) AS VARCHAR) AS period,
       COUNT(*) AS order_count, CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2)) AS revenue
FROM guest_orders WHERE status = 'ready' AND closed_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def waiter_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready orders, header revenue and line count per waiter and close month."""
    db = _db(spark, data_dir)
    return sales.waiter_performance(db.guest_orders, db.order_items)


WAITER_PERFORMANCE_SQL = """
WITH lc AS (SELECT order_id, COUNT(*) AS n FROM order_items GROUP BY order_id)
SELECT o.waiter_id, CAST(year(o.closed_at) AS INTEGER) AS year,
       CAST(month(o.closed_at) AS INTEGER) AS month, COUNT(*) AS orders,
       CAST(COALESCE(SUM(o.total), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(SUM(lc.n), 0) AS BIGINT) AS lines
FROM guest_orders o LEFT JOIN lc ON lc.order_id = o.order_id
WHERE o.status = 'ready' AND o.closed_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def table_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders taken and orders made ready per dining table and day."""
    db = _db(spark, data_dir)
    return sales.table_turnover(db.guest_orders, db.dining_tables)


TABLE_TURNOVER_SQL = """
WITH d AS (
  SELECT table_id, CAST(created_at AS DATE) AS day, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE status = 'ready') AS ready_orders
  FROM guest_orders WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT d.table_id, d.day, t.seats, d.orders, d.ready_orders
FROM d LEFT JOIN dining_tables t ON t.table_id = d.table_id
"""


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ready orders whose header total disagrees with their line totals."""
    db = _db(spark, data_dir)
    return sales.order_total_reconciliation(db.guest_orders, db.order_items)


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH s AS (SELECT order_id, CAST(SUM(line_total) AS DECIMAL(18,2)) AS lines_total
           FROM order_items GROUP BY order_id)
SELECT o.order_id, o.total AS header_total, s.lines_total,
       CAST(o.total - s.lines_total AS DECIMAL(19,2)) AS difference
FROM guest_orders o LEFT JOIN s ON s.order_id = o.order_id
WHERE o.status = 'ready' AND o.total IS DISTINCT FROM s.lines_total
"""


def dish_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, today's cost of goods and margin per dish over ready orders."""
    db = _db(spark, data_dir)
    costs = menu.costed_dishes(db.dishes, db.recipes, db.ingredients).select(
        "dish_id", F.col("computed_cost").alias("cost"))
    return sales.dish_profitability(db.guest_orders, db.order_items, costs)


# Today's recipe cost of every dish, in SQL: shared by several reports.
DISH_COST_CTE = """
dish_cost AS (
  SELECT d.dish_id, d.markup, d.cost AS stored_cost, d.price AS stored_price,
         CAST(COALESCE(ROUND(r.raw, 2), 0) AS DECIMAL(10,2)) AS cost
  FROM dishes d LEFT JOIN (
    SELECT rc.dish_id, SUM(rc.amount * i.purchase_price) AS raw
    FROM recipes rc JOIN ingredients i ON i.ingredient_id = rc.ingredient_id
    GROUP BY rc.dish_id) r ON r.dish_id = d.dish_id),
dish_price AS (
  SELECT *, CAST(ROUND(cost * (1 + markup), 2) AS DECIMAL(10,2)) AS price FROM dish_cost)
"""

DISH_PROFITABILITY_SQL = "WITH " + DISH_COST_CTE + """,
lines AS (
  SELECT i.dish_id, SUM(i.quantity) AS units, SUM(i.line_total) AS rev
  FROM order_items i JOIN guest_orders o ON o.order_id = i.order_id
  WHERE o.status = 'ready' GROUP BY i.dish_id)
SELECT l.dish_id, CAST(COALESCE(l.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(l.rev, 0) AS DECIMAL(18,2)) AS revenue, c.cost AS unit_cost,
       CAST(COALESCE(l.units * c.cost, 0) AS DECIMAL(22,2)) AS cogs,
       CAST(COALESCE(l.rev, 0) - COALESCE(l.units * c.cost, 0) AS DECIMAL(22,2)) AS margin
FROM lines l JOIN dish_cost c ON c.dish_id = l.dish_id
"""


def labour_cost_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours and labour cost of closed shifts beside ready-order revenue."""
    db = _db(spark, data_dir)
    return staff.labour_cost_vs_revenue(db.shifts, db.shift_assignments, db.employees,
                                        db.positions, sales.monthly_revenue(db.guest_orders), AS_OF)


LABOUR_COST_VS_REVENUE_SQL = """
WITH pairs AS (
  SELECT DISTINCT a.employee_id, a.shift_id FROM shift_assignments a),
lab AS (
  SELECT year(s.starts_at) AS year, month(s.starts_at) AS month,
         CAST(floor((epoch_us(s.ends_at) - epoch_us(s.starts_at) + 1800000000) / 3600000000)
              AS BIGINT) AS h, p.salary
  FROM pairs x JOIN shifts s ON s.shift_id = x.shift_id
  JOIN employees e ON e.employee_id = x.employee_id
  JOIN positions p ON p.position_id = e.position_id
  WHERE s.ends_at <= TIMESTAMP '2026-05-17 22:30:43'),
lm AS (SELECT year, month, SUM(h) AS labour_hours,
              SUM(CAST(h AS DECIMAL(20,0)) * salary * CAST(0.00625 AS DECIMAL(6,5))) AS cost
       FROM lab GROUP BY 1, 2),
rm AS (SELECT year(closed_at) AS year, month(closed_at) AS month, SUM(total) AS revenue
       FROM guest_orders WHERE status = 'ready' AND closed_at IS NOT NULL GROUP BY 1, 2)
SELECT CAST(COALESCE(lm.year, rm.year) AS INTEGER) AS year,
       CAST(COALESCE(lm.month, rm.month) AS INTEGER) AS month,
       CAST(COALESCE(lm.labour_hours, 0) AS BIGINT) AS labour_hours,
       CAST(COALESCE(round_even(lm.cost, 2), 0) AS DECIMAL(22,2)) AS labour_cost,
       CAST(COALESCE(rm.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM lm FULL JOIN rm ON lm.year = rm.year AND lm.month = rm.month
"""


# ------------------------------------------------------- orders, kitchen

def order_history_q1_2026(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders created in the first quarter of 2026 with their contents summary."""
    db = _db(spark, data_dir)
    return orders.order_history(db.guest_orders, db.order_items, db.dishes, db.dining_tables,
                                db.employees, HISTORY_FROM, HISTORY_TO)


ORDER_HISTORY_Q1_2026_SQL = """
WITH o AS (
  SELECT * FROM guest_orders
  WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' AND created_at < TIMESTAMP '2026-04-01 00:00:00'),
c AS (
  SELECT i.order_id,
         string_agg(CASE WHEN i.quantity IS NOT NULL THEN d.dish_name || ' x' || CAST(i.quantity AS VARCHAR) END,
                    ', ' ORDER BY d.dish_name COLLATE "binary", i.item_id) AS contents
  FROM order_items i JOIN dishes d ON d.dish_id = i.dish_id
  WHERE i.order_id IN (SELECT order_id FROM o)
  GROUP BY i.order_id)
SELECT o.order_id, t.table_number, w.full_name AS waiter, COALESCE(k.full_name, '—') AS cook,
       c.contents, o.status, o.total, o.created_at, o.closed_at
FROM o JOIN dining_tables t ON t.table_id = o.table_id
JOIN employees w ON w.employee_id = o.waiter_id
LEFT JOIN employees k ON k.employee_id = o.cook_id
JOIN c ON c.order_id = o.order_id
"""


def kitchen_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every created or cooking order, in queue order."""
    db = _db(spark, data_dir)
    return orders.kitchen_queue(db.guest_orders, db.order_items, db.dishes, db.dining_tables)


KITCHEN_QUEUE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY o.created_at ASC NULLS LAST, o.order_id,
                          d.dish_name COLLATE "binary", i.item_id) AS queue_pos,
       i.item_id, o.order_id, t.table_number, d.dish_name, i.quantity, o.total AS order_total,
       o.status, o.created_at
FROM order_items i JOIN guest_orders o ON o.order_id = i.order_id
JOIN dining_tables t ON t.table_id = o.table_id
JOIN dishes d ON d.dish_id = i.dish_id
WHERE o.status IN ('created', 'cooking')
"""


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with today's menu price beside its stored line total."""
    db = _db(spark, data_dir)
    return orders.receipt_lines(db.order_items, db.dishes)


RECEIPT_LINES_SQL = """
SELECT i.item_id, i.order_id, d.dish_name, i.quantity, d.price AS unit_price, i.line_total
FROM order_items i JOIN dishes d ON d.dish_id = i.dish_id
"""


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt header and summed lines per order, or why there is no receipt."""
    db = _db(spark, data_dir)
    return orders.receipt_totals(db.guest_orders, db.order_items, db.dining_tables, db.employees)


RECEIPT_TOTALS_SQL = """
WITH s AS (SELECT order_id, COUNT(*) AS n, CAST(SUM(line_total) AS DECIMAL(18,2)) AS total
           FROM order_items GROUP BY order_id)
SELECT o.order_id, o.created_at, t.table_number, e.full_name AS waiter, s.total,
       CASE WHEN o.status IS DISTINCT FROM 'ready' THEN 'not_ready'
            WHEN s.n IS NULL THEN 'no_lines' END AS error
FROM guest_orders o LEFT JOIN dining_tables t ON t.table_id = o.table_id
LEFT JOIN employees e ON e.employee_id = o.waiter_id
LEFT JOIN s ON s.order_id = o.order_id
"""


def default_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default waiter and cook."""
    db = _db(spark, data_dir)
    return orders.default_staff(db.employees, db.positions)


DEFAULT_STAFF_SQL = """
SELECT CASE WHEN p.title = 'waiter' THEN 'waiter' ELSE 'cook' END AS role,
       MIN(e.employee_id) AS employee_id
FROM employees e JOIN positions p ON p.position_id = e.position_id
WHERE e.status = 'active'
  AND p.title IN ('waiter', 'cook', 'chef', 'sous-chef', 'cook''s assistant')
GROUP BY 1
"""


# ----------------------------------------------------------- menu, stock

def recost_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dish recosted from its recipe and current purchase prices."""
    db = _db(spark, data_dir)
    return menu.recost_dishes(db.dishes, db.recipes, db.ingredients)


RECOST_DISHES_SQL = "WITH " + DISH_COST_CTE + """
SELECT dish_id,
       CASE WHEN markup IS NULL THEN stored_cost ELSE cost END AS cost,
       CASE WHEN markup IS NULL THEN stored_price ELSE price END AS price,
       markup IS NULL AS rejected
FROM dish_price
"""


def menu_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes whose stored price differs from today's computed price."""
    db = _db(spark, data_dir)
    return menu.menu_price_drift(db.dishes, db.recipes, db.ingredients)


MENU_PRICE_DRIFT_SQL = "WITH " + DISH_COST_CTE + """
SELECT dish_id, stored_price, price AS computed_price,
       CAST(price - stored_price AS DECIMAL(11,2)) AS difference
FROM dish_price WHERE markup IS NOT NULL AND stored_price IS DISTINCT FROM price
"""


def dish_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cost card of every dish."""
    return menu.dish_cost_report(_db(spark, data_dir).dishes)


DISH_COST_REPORT_SQL = """
SELECT dish_id, dish_name, cost, markup, CAST(markup * 100 AS DECIMAL(8,2)) AS markup_pct, price
FROM dishes
"""


def average_dish_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean menu price."""
    return menu.average_dish_price(_db(spark, data_dir).dishes)


AVERAGE_DISH_PRICE_SQL = """
SELECT CAST(ROUND(CAST(SUM(price) AS DECIMAL(38,10)) / COUNT(*), 6) AS DECIMAL(16,6)) AS avg_price
FROM dishes
"""


def dish_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dish id of the order lines resolved to its name."""
    db = _db(spark, data_dir)
    return menu.dish_names(db.order_items, db.dishes)


DISH_NAMES_SQL = """
SELECT i.dish_id, d.dish_name, d.dish_id IS NOT NULL AS found
FROM (SELECT DISTINCT dish_id FROM order_items) i LEFT JOIN dishes d ON d.dish_id = i.dish_id
"""


def menu_search_soups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waiter's search for soups priced 100 to 500, most expensive first."""
    db = _db(spark, data_dir)
    return menu.menu_search(db.dishes, db.recipes, db.ingredients, name=MENU_TEXT,
                            min_price=MENU_MIN, max_price=MENU_MAX, sort_by="price",
                            descending=True)


MENU_SEARCH_SOUPS_SQL = """
WITH f AS (
  SELECT dish_id, dish_name, unit, price FROM dishes
  WHERE lower(dish_name) LIKE '%суп%' AND price BETWEEN 100.00 AND 500.00),
l AS (
  SELECT r.dish_id, string_agg(i.ingredient_name, ', ' ORDER BY i.ingredient_name COLLATE "binary")
         AS ingredients
  FROM recipes r JOIN ingredients i ON i.ingredient_id = r.ingredient_id GROUP BY r.dish_id)
SELECT ROW_NUMBER() OVER (ORDER BY f.price DESC NULLS FIRST, f.dish_id) AS rank,
       f.dish_id, f.dish_name, f.unit, f.price, COALESCE(l.ingredients, '—') AS ingredients
FROM f LEFT JOIN l ON l.dish_id = f.dish_id
"""


def recipe_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recipe row with its ingredient's unit, stock and expiry."""
    db = _db(spark, data_dir)
    return menu.recipe_detail(db.recipes, db.ingredients)


RECIPE_DETAIL_SQL = """
SELECT r.recipe_id, r.dish_id, i.ingredient_name, r.amount, i.unit, i.stock, i.expires_on
FROM recipes r JOIN ingredients i ON i.ingredient_id = r.ingredient_id
"""


def recipe_stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe rows of unexpired ingredients, flagged when stock covers one portion."""
    db = _db(spark, data_dir)
    return menu.recipe_stock_status(db.recipes, db.dishes, db.ingredients, AS_OF_DATE)


RECIPE_STOCK_STATUS_SQL = """
SELECT r.recipe_id, d.dish_name, d.price, i.ingredient_name, r.amount AS required_amount,
       i.stock, i.expires_on, i.stock >= r.amount AS has_sufficient_stock
FROM recipes r JOIN dishes d ON d.dish_id = r.dish_id
JOIN ingredients i ON i.ingredient_id = r.ingredient_id
WHERE i.expires_on > DATE '2026-05-17'
"""


def catalog_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick lists of dishes, ingredients and positions."""
    db = _db(spark, data_dir)
    return menu.catalog_list(db.dishes, db.ingredients, db.positions)


CATALOG_LIST_SQL = """
SELECT 'dish' AS kind, dish_id AS id, dish_name AS label, CAST(price AS VARCHAR) AS detail FROM dishes
UNION ALL
SELECT 'ingredient', ingredient_id, ingredient_name, unit FROM ingredients
UNION ALL
SELECT 'position', position_id, title, CAST(NULL AS VARCHAR) FROM positions
"""


def expired_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dish, whether an ingredient of its recipe has expired."""
    db = _db(spark, data_dir)
    return menu.expired_dishes(db.dishes, db.recipes, db.ingredients, AS_OF_DATE)


EXPIRED_DISHES_SQL = """
SELECT d.dish_id, EXISTS (
  SELECT 1 FROM recipes r JOIN ingredients i ON i.ingredient_id = r.ingredient_id
  WHERE r.dish_id = d.dish_id AND i.expires_on <= DATE '2026-05-17') AS has_expired
FROM dishes d
"""


def ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount of each ingredient each order needs."""
    db = _db(spark, data_dir)
    return stock.ingredient_demand(db.order_items, db.recipes, db.ingredients)


INGREDIENT_DEMAND_SQL = """
SELECT i.order_id, r.ingredient_id, CAST(SUM(i.quantity * r.amount) AS DECIMAL(28,3)) AS required
FROM order_items i JOIN recipes r ON r.dish_id = i.dish_id
WHERE r.ingredient_id IN (SELECT ingredient_id FROM ingredients)
GROUP BY 1, 2
"""


def stock_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per open order alone, the ingredients whose stock is below its demand."""
    db = _db(spark, data_dir)
    return stock.stock_shortages(db.guest_orders, db.order_items, db.recipes, db.ingredients)


STOCK_SHORTAGES_SQL = """
WITH dem AS (
  SELECT i.order_id, r.ingredient_id, CAST(SUM(i.quantity * r.amount) AS DECIMAL(28,3)) AS required
  FROM order_items i JOIN recipes r ON r.dish_id = i.dish_id
  JOIN guest_orders o ON o.order_id = i.order_id
  WHERE o.status IN ('created', 'cooking')
  GROUP BY 1, 2)
SELECT d.order_id, d.ingredient_id, g.ingredient_name, d.required, g.stock AS available
FROM dem d JOIN ingredients g ON g.ingredient_id = d.ingredient_id
WHERE g.stock < d.required
"""


def ingredient_search_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products expiring within a week that were delivered in the last week."""
    db = _db(spark, data_dir)
    return stock.ingredient_search(db.ingredients, AS_OF_DATE,
                                   expires_within_days=EXPIRES_WITHIN_DAYS,
                                   delivered_from=DELIVERED_FROM, delivered_to=DELIVERED_TO)


INGREDIENT_SEARCH_WEEK_SQL = """
SELECT * FROM ingredients
WHERE expires_on <= DATE '2026-05-24' AND delivered_on BETWEEN DATE '2026-05-10' AND DATE '2026-05-17'
"""


def expiry_waste_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of expired stock still on hand."""
    return stock.expiry_waste_value(_db(spark, data_dir).ingredients, AS_OF_DATE)


EXPIRY_WASTE_VALUE_SQL = """
SELECT ingredient_id, ingredient_name, stock, purchase_price,
       CAST(ROUND(stock * purchase_price, 2) AS DECIMAL(20,2)) AS value,
       CAST(DATE '2026-05-17' - expires_on AS INTEGER) AS days_expired
FROM ingredients WHERE expires_on <= DATE '2026-05-17' AND stock > 0
"""


def reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredients to reorder: expired, or under a week of cover at recent use."""
    db = _db(spark, data_dir)
    return stock.reorder_suggestions(db.guest_orders, db.order_items, db.recipes, db.ingredients,
                                     AS_OF_DATE)


REORDER_SUGGESTIONS_SQL = """
WITH w AS (
  SELECT order_id FROM guest_orders WHERE status = 'ready'
    AND closed_at >= TIMESTAMP '2026-04-19 00:00:00' AND closed_at < TIMESTAMP '2026-05-17 00:00:00'),
dem AS (
  SELECT r.ingredient_id, SUM(i.quantity * r.amount) AS total
  FROM order_items i JOIN recipes r ON r.dish_id = i.dish_id
  WHERE i.order_id IN (SELECT order_id FROM w) GROUP BY 1),
u AS (
  SELECT g.ingredient_id, g.stock, g.expires_on,
         CAST(COALESCE(ROUND(CAST(d.total AS DECIMAL(38,10)) / 28, 3), 0) AS DECIMAL(28,3)) AS daily_use
  FROM ingredients g LEFT JOIN dem d ON d.ingredient_id = g.ingredient_id),
c AS (
  SELECT *, CASE WHEN stock IS NULL OR daily_use = 0 THEN NULL
                 ELSE CAST(stock AS DOUBLE) / CAST(daily_use AS DOUBLE) END AS days_of_cover
  FROM u)
SELECT ingredient_id, stock, daily_use, days_of_cover,
       CASE WHEN expires_on <= DATE '2026-05-17' THEN 'expired' ELSE 'low_cover' END AS reason
FROM c WHERE expires_on <= DATE '2026-05-17' OR days_of_cover < 7
"""


def use_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock that would expire unsold, its value, and the dish to promote so that it's used."""
    db = _db(spark, data_dir)
    return stock.use_up_plan(db.guest_orders, db.order_items, db.recipes, db.dishes, db.ingredients, AS_OF_DATE)


USE_UP_PLAN_SQL = """
WITH w AS (
  SELECT order_id FROM guest_orders WHERE status = 'ready'
    AND closed_at >= TIMESTAMP '2026-04-19 00:00:00' AND closed_at < TIMESTAMP '2026-05-17 00:00:00'),
dem AS (
  SELECT r.ingredient_id, SUM(i.quantity * r.amount) AS total
  FROM order_items i JOIN recipes r ON r.dish_id = i.dish_id
  WHERE i.order_id IN (SELECT order_id FROM w) GROUP BY 1),
l AS (
  SELECT g.ingredient_id, g.purchase_price, CAST(g.expires_on - DATE '2026-05-18' AS INT) AS days_left,
         CAST(g.stock - (g.expires_on - DATE '2026-05-18')
              * CAST(COALESCE(ROUND(CAST(d.total AS DECIMAL(38,10)) / 28, 3), 0) AS DECIMAL(18,3)) AS DECIMAL(28,3)) AS leftover
  FROM ingredients g LEFT JOIN dem d ON d.ingredient_id = g.ingredient_id WHERE g.expires_on > DATE '2026-05-17'),
u AS (
  SELECT ingredient_id, dish_id, SUM(amount) AS use FROM recipes
  WHERE dish_id IN (SELECT dish_id FROM dishes) AND dish_id NOT IN (
    SELECT r.dish_id FROM recipes r JOIN ingredients g ON g.ingredient_id = r.ingredient_id
    WHERE g.expires_on <= DATE '2026-05-17')
  GROUP BY ingredient_id, dish_id HAVING SUM(amount) > 0
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ingredient_id ORDER BY SUM(amount) DESC, dish_id) = 1)
SELECT l.ingredient_id, l.days_left, l.leftover,
       CAST(ROUND(CAST(l.leftover AS DECIMAL(18,3)) * l.purchase_price, 2) AS DECIMAL(28,2)) AS value, u.dish_id,
       CAST((CAST(l.leftover * 1000 AS HUGEINT) + CAST(u.use * 1000 AS HUGEINT) - 1) // CAST(u.use * 1000 AS HUGEINT) AS BIGINT) AS portions
FROM l LEFT JOIN u ON u.ingredient_id = l.ingredient_id WHERE l.leftover > 0
"""


# ------------------------------------------------------------ staff

def payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay for the period for active staff."""
    db = _db(spark, data_dir)
    return staff.payroll(db.employees, db.positions)


PAYROLL_SQL = """
SELECT e.employee_id, e.full_name, p.salary, e.hours,
       CAST(round_even(p.salary * CAST(e.hours AS DECIMAL(20,0)) * CAST(0.00625 AS DECIMAL(6,5)), 2)
            AS DECIMAL(18,2)) AS pay
FROM employees e JOIN positions p ON p.position_id = e.position_id
WHERE e.status = 'active' AND e.hours IS NOT NULL
"""


def staff_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application role of each active employee."""
    db = _db(spark, data_dir)
    return staff.staff_roles(db.employees, db.positions)


STAFF_ROLES_SQL = """
SELECT e.employee_id, e.full_name, e.login, p.title,
       CASE WHEN p.title IN ('hall manager', 'administrator') THEN 'admin'
            WHEN p.title IN ('chef', 'sous-chef', 'cook', 'cook''s assistant') THEN 'cook'
            WHEN p.title = 'waiter' THEN 'waiter' ELSE 'guest' END AS role
FROM employees e JOIN positions p ON p.position_id = e.position_id
WHERE e.status = 'active'
"""


def employee_search_ova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff whose name contains 'ова', dismissed first, then by name."""
    db = _db(spark, data_dir)
    return staff.employee_search(db.employees, db.positions, name=STAFF_TEXT)


EMPLOYEE_SEARCH_OVA_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY e.status DESC NULLS FIRST, e.full_name COLLATE "binary",
                          e.employee_id) AS rank,
       e.employee_id, e.full_name, p.title, e.phone, e.hours, e.status
FROM employees e JOIN positions p ON p.position_id = e.position_id
WHERE lower(e.full_name) LIKE '%ова%'
"""


def shift_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shifts with a readable label."""
    return staff.shift_list(_db(spark, data_dir).shifts)


SHIFT_LIST_SQL = """
SELECT shift_id, shift_date, starts_at, ends_at,
       strftime(shift_date, '%Y-%m-%d') || ' ' || strftime(starts_at, '%H:%M') || '–'
       || strftime(ends_at, '%H:%M') AS label
FROM shifts
"""


def shift_roster_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster of every shift on the business day."""
    db = _db(spark, data_dir)
    return staff.shift_roster(db.shifts, db.shift_assignments, db.employees, db.positions,
                              ROSTER_DAY)


SHIFT_ROSTER_DAY_SQL = """
SELECT s.shift_id, e.employee_id, e.full_name, p.title, e.hours, e.status,
       EXISTS (SELECT 1 FROM shift_assignments a
               WHERE a.shift_id = s.shift_id AND a.employee_id = e.employee_id) AS assigned
FROM shifts s, employees e JOIN positions p ON p.position_id = e.position_id
WHERE s.shift_date = DATE '2026-05-17' AND e.status = 'active'
"""


def accrue_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each employee gains from shifts closed by the business clock."""
    db = _db(spark, data_dir)
    report, _ = staff.accrue_hours(db.shifts, db.shift_assignments, db.employees, AS_OF)
    return report


ACCRUE_HOURS_SQL = """
WITH pairs AS (SELECT DISTINCT employee_id, shift_id FROM shift_assignments),
h AS (
  SELECT x.employee_id,
         SUM(CAST(floor((epoch_us(s.ends_at) - epoch_us(s.starts_at) + 1800000000) / 3600000000)
                  AS BIGINT)) AS added
  FROM pairs x JOIN shifts s ON s.shift_id = x.shift_id
  WHERE s.ends_at <= TIMESTAMP '2026-05-17 22:30:43' GROUP BY 1)
SELECT e.employee_id, e.hours AS hours_before, CAST(h.added AS BIGINT) AS added,
       CAST(COALESCE(e.hours, 0) + h.added AS BIGINT) AS hours_after
FROM employees e JOIN h ON h.employee_id = e.employee_id
"""


# ------------------------------------------------------------ tables

def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dining table with its reserved or free state."""
    return reservations.table_status(_db(spark, data_dir).dining_tables)


TABLE_STATUS_SQL = """
SELECT table_id, table_number, seats,
       CASE WHEN reserved THEN 'reserved' ELSE 'free' END AS state, reserved_for
FROM dining_tables
"""


def free_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that can take a new order now."""
    return reservations.free_tables(_db(spark, data_dir).dining_tables)


FREE_TABLES_SQL = "SELECT table_id, table_number FROM dining_tables WHERE reserved = false"


# ------------------------------------------------------------ insights

def dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dish pairs frequently ordered together."""
    db = _db(spark, data_dir)
    return insights.dish_pairs(db.guest_orders, db.order_items)


DISH_PAIRS_SQL = """
WITH n AS (SELECT COUNT(*) AS n FROM guest_orders WHERE status = 'ready'),
b AS (SELECT DISTINCT i.order_id, i.dish_id FROM order_items i
      JOIN guest_orders o ON o.order_id = i.order_id WHERE o.status = 'ready'),
c AS (SELECT dish_id, COUNT(*) AS cnt FROM b GROUP BY dish_id),
p AS (SELECT x.dish_id AS dish_a, y.dish_id AS dish_b, COUNT(*) AS support
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.dish_id < y.dish_id GROUP BY 1, 2)
SELECT p.dish_a, p.dish_b, p.support,
       CAST(p.support AS DOUBLE) / ca.cnt AS confidence_ab,
       CAST(p.support AS DOUBLE) / cb.cnt AS confidence_ba
FROM p JOIN c ca ON ca.dish_id = p.dish_a JOIN c cb ON cb.dish_id = p.dish_b, n
WHERE p.support >= 0.001 * n.n
"""


def prep_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of preparation time per month."""
    return insights.prep_time_quantiles(_db(spark, data_dir).guest_orders)


def dish_order_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct orders per dish."""
    return insights.dish_order_reach(_db(spark, data_dir).order_items)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of ready order totals per weekday."""
    return insights.order_value_quantiles(_db(spark, data_dir).guest_orders)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of all stock on hand at purchase price, with expired stock flagged."""
    return stock.stock_valuation(_db(spark, data_dir).ingredients, AS_OF_DATE)


STOCK_VALUATION_SQL = """
SELECT ingredient_id, ingredient_name, unit, stock, purchase_price,
       CAST(ROUND(stock * purchase_price, 2) AS DECIMAL(20,2)) AS value,
       expires_on <= DATE '2026-05-17' AS expired
FROM ingredients
"""


def menu_engineering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars, workhorses, puzzles and dogs of the menu over ready orders."""
    db = _db(spark, data_dir)
    return menu.menu_engineering(db.guest_orders, db.order_items, db.dishes, db.recipes, db.ingredients)


# ------------------------------------------------------------ capacity, incentives and price paths

def dish_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kitchen's stop list: portions that today's stock allows, and what limits them."""
    db = _db(spark, data_dir)
    return capacity.dish_availability(db.dishes, db.recipes, db.ingredients, AS_OF_DATE)


DISH_AVAILABILITY_SQL = """
WITH need AS (SELECT dish_id, ingredient_id, SUM(amount) AS need FROM recipes GROUP BY 1, 2),
allowed AS (
  SELECT n.dish_id, n.ingredient_id,
         CASE WHEN i.expires_on <= DATE '2026-05-17' THEN 0
              WHEN n.need > 0 THEN greatest(CAST(i.stock * 1000 AS BIGINT) // CAST(n.need * 1000 AS BIGINT),
                                            CASE WHEN i.stock IS NOT NULL THEN 0 END) END AS portions
  FROM need n JOIN ingredients i ON i.ingredient_id = n.ingredient_id),
least AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dish_id ORDER BY portions, ingredient_id) AS n
  FROM allowed WHERE portions IS NOT NULL)
SELECT d.dish_id, d.dish_name, l.portions, l.ingredient_id AS limiting_ingredient_id
FROM dishes d LEFT JOIN least l ON l.dish_id = d.dish_id AND l.n = 1
"""


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiters and cooks on duty each hour beside the orders that came in."""
    db = _db(spark, data_dir)
    return capacity.hourly_staffing(db.shifts, db.shift_assignments, db.employees, db.positions, db.guest_orders)


HOURLY_STAFFING_SQL = """
WITH hours AS (
  SELECT shift_id, UNNEST(generate_series(date_trunc('hour', starts_at),
                                          date_trunc('hour', ends_at - INTERVAL 1 MICROSECOND),
                                          INTERVAL 1 HOUR)) AS hour_start
  FROM shifts WHERE ends_at > starts_at),
duty AS (
  SELECT h.hour_start, COUNT(DISTINCT CASE WHEN p.title = 'waiter' THEN e.employee_id END) AS waiters,
         COUNT(DISTINCT CASE WHEN p.title <> 'waiter' THEN e.employee_id END) AS cooks
  FROM hours h JOIN shift_assignments a ON a.shift_id = h.shift_id
  JOIN employees e ON e.employee_id = a.employee_id JOIN positions p ON p.position_id = e.position_id
  WHERE p.title IN ('waiter', 'cook', 'chef', 'sous-chef', 'cook''s assistant') GROUP BY 1),
made AS (SELECT date_trunc('hour', created_at) AS hour_start, COUNT(*) AS orders
         FROM guest_orders WHERE created_at IS NOT NULL GROUP BY 1)
SELECT hour_start, COALESCE(waiters, 0) AS waiters, COALESCE(cooks, 0) AS cooks, COALESCE(orders, 0) AS orders,
       CASE WHEN waiters > 0 THEN CAST(COALESCE(orders, 0) AS DOUBLE) / waiters END AS orders_per_waiter
FROM duty FULL JOIN made USING (hour_start)
"""


def waiter_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each waiter's share of the monthly ready-order revenue."""
    return sales.waiter_revenue_share(_db(spark, data_dir).guest_orders)


WAITER_REVENUE_SHARE_SQL = """
WITH own AS (
  SELECT waiter_id, CAST(year(closed_at) AS INTEGER) AS year, CAST(month(closed_at) AS INTEGER) AS month,
         CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2)) AS revenue
  FROM guest_orders WHERE status = 'ready' AND closed_at IS NOT NULL GROUP BY 1, 2, 3),
both_sums AS (SELECT *, CAST(SUM(revenue) OVER (PARTITION BY year, month) AS DECIMAL(18,2)) AS month_revenue FROM own)
SELECT *, CASE WHEN month_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(month_revenue AS DOUBLE) END AS share
FROM both_sums
"""


def ingredient_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase-price change of the feed with the dishes it moved, the most moved first."""
    db = _db(spark, data_dir)
    return price_history.ingredient_price_history(db.menu_changes, db.ingredients, db.recipes, db.dishes)


INGREDIENT_PRICE_HISTORY_SQL = """
WITH valid AS (
  SELECT DISTINCT c.ingredient_id, c.change_id, c.changed_at, c.purchase_price AS new_price,
         i.purchase_price AS stored_price
  FROM menu_changes c JOIN ingredients i ON i.ingredient_id = c.ingredient_id
  WHERE c.op = 'price' AND c.purchase_price >= 0),
steps AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY changed_at, change_id) AS no,
         LEAD(changed_at) OVER (PARTITION BY ingredient_id ORDER BY changed_at, change_id) AS valid_until,
         COALESCE(LAG(new_price) OVER (PARTITION BY ingredient_id ORDER BY changed_at, change_id),
                  stored_price) AS old_price FROM valid),
used AS (SELECT DISTINCT dish_id, ingredient_id FROM recipes),
known AS (
  SELECT s.no, d.dish_id, d.markup, r.recipe_id, r.amount, r.ingredient_id = s.ingredient_id AS own, s.old_price,
         s.new_price, COALESCE(arg_max(x.new_price, x.no), any_value(i.purchase_price)) AS price
  FROM steps s JOIN used u ON u.ingredient_id = s.ingredient_id
  JOIN dishes d ON d.dish_id = u.dish_id AND d.markup IS NOT NULL
  JOIN recipes r ON r.dish_id = d.dish_id JOIN ingredients i ON i.ingredient_id = r.ingredient_id
  LEFT JOIN steps x ON x.ingredient_id = r.ingredient_id AND x.no < s.no
  GROUP BY ALL),
costs AS (
  SELECT no, dish_id, markup,
         ROUND(COALESCE(SUM(amount * CASE WHEN own THEN old_price ELSE price END), 0), 2) AS cost_before,
         ROUND(COALESCE(SUM(amount * CASE WHEN own THEN new_price ELSE price END), 0), 2) AS cost_after
  FROM known GROUP BY ALL),
prices AS (
  SELECT no, dish_id, CAST(ROUND(cost_before * (1 + markup), 2) AS DECIMAL(10,2)) AS dish_price_before,
         CAST(ROUND(cost_after * (1 + markup), 2) AS DECIMAL(10,2)) AS dish_price_after FROM costs)
SELECT s.ingredient_id, s.change_id, s.changed_at, s.valid_until, s.old_price, s.new_price, p.dish_id,
       p.dish_price_before, p.dish_price_after,
       CASE WHEN p.dish_id IS NOT NULL THEN CAST(ROW_NUMBER() OVER (
         PARTITION BY s.no ORDER BY abs(p.dish_price_after - p.dish_price_before) DESC, p.dish_id) AS INTEGER)
       END AS move_rank
FROM steps s LEFT JOIN prices p ON p.no = s.no
"""


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most tables in use at one moment of each day."""
    db = _db(spark, data_dir)
    return capacity.peak_occupancy(db.guest_orders, db.dining_tables)


PEAK_OCCUPANCY_SQL = """
WITH o AS (
  SELECT g.table_id, g.created_at, g.closed_at, d.seats FROM guest_orders g JOIN dining_tables d ON d.table_id = g.table_id
  WHERE g.status = 'ready' AND g.closed_at > g.created_at),
m AS (
  SELECT CAST(created_at AS DATE) AS day, created_at AS moment FROM o
  UNION SELECT CAST(created_at AS DATE), date_trunc('day', created_at) FROM o),
busy AS (
  SELECT DISTINCT m.day, m.moment, o.table_id, o.seats FROM m JOIN o ON o.created_at <= m.moment AND o.closed_at > m.moment)
SELECT day, COUNT(*) AS tables_in_use, CAST(COALESCE(SUM(seats), 0) AS BIGINT) AS seats_in_use, moment AS peak_at
FROM busy GROUP BY day, moment
QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY COUNT(*) DESC, moment) = 1
"""
