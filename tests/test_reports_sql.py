"""Each read report equals its SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tavola.operators.capacity import peak_occupancy
from tavola.operators.sales import sales_facts
from tavola.plans import feeds, jobs, reports, streams
from tavola.schemas import SCHEMAS
from comparing import duck, same_rows

CASES = [
    ("top_dishes_2025", "TOP_DISHES_2025_SQL"),
    ("revenue_by_table", "REVENUE_BY_TABLE_SQL"),
    ("sales_by_weekday", "SALES_BY_WEEKDAY_SQL"),
    ("sales_by_daypart", "SALES_BY_DAYPART_SQL"),
    ("sales_by_month", "SALES_BY_MONTH_SQL"),
    ("waiter_performance", "WAITER_PERFORMANCE_SQL"),
    ("table_turnover", "TABLE_TURNOVER_SQL"),
    ("order_total_reconciliation", "ORDER_TOTAL_RECONCILIATION_SQL"),
    ("dish_profitability", "DISH_PROFITABILITY_SQL"),
    ("labour_cost_vs_revenue", "LABOUR_COST_VS_REVENUE_SQL"),
    ("order_history_q1_2026", "ORDER_HISTORY_Q1_2026_SQL"),
    ("kitchen_queue", "KITCHEN_QUEUE_SQL"),
    ("receipt_lines", "RECEIPT_LINES_SQL"),
    ("receipt_totals", "RECEIPT_TOTALS_SQL"),
    ("default_staff", "DEFAULT_STAFF_SQL"),
    ("recost_dishes", "RECOST_DISHES_SQL"),
    ("menu_price_drift", "MENU_PRICE_DRIFT_SQL"),
    ("dish_cost_report", "DISH_COST_REPORT_SQL"),
    ("average_dish_price", "AVERAGE_DISH_PRICE_SQL"),
    ("dish_names", "DISH_NAMES_SQL"),
    ("menu_search_soups", "MENU_SEARCH_SOUPS_SQL"),
    ("recipe_detail", "RECIPE_DETAIL_SQL"),
    ("recipe_stock_status", "RECIPE_STOCK_STATUS_SQL"),
    ("catalog_list", "CATALOG_LIST_SQL"),
    ("expired_dishes", "EXPIRED_DISHES_SQL"),
    ("ingredient_demand", "INGREDIENT_DEMAND_SQL"),
    ("stock_shortages", "STOCK_SHORTAGES_SQL"),
    ("ingredient_search_week", "INGREDIENT_SEARCH_WEEK_SQL"),
    ("expiry_waste_value", "EXPIRY_WASTE_VALUE_SQL"),
    ("reorder_suggestions", "REORDER_SUGGESTIONS_SQL"),
    ("payroll", "PAYROLL_SQL"),
    ("staff_roles", "STAFF_ROLES_SQL"),
    ("employee_search_ova", "EMPLOYEE_SEARCH_OVA_SQL"),
    ("shift_list", "SHIFT_LIST_SQL"),
    ("shift_roster_day", "SHIFT_ROSTER_DAY_SQL"),
    ("accrue_hours_report", "ACCRUE_HOURS_SQL"),
    ("table_status", "TABLE_STATUS_SQL"),
    ("free_tables", "FREE_TABLES_SQL"),
    ("dish_pairs", "DISH_PAIRS_SQL"),
    ("stock_valuation", "STOCK_VALUATION_SQL"),
    ("dish_availability", "DISH_AVAILABILITY_SQL"),
    ("hourly_staffing", "HOURLY_STAFFING_SQL"),
    ("waiter_revenue_share", "WAITER_REVENUE_SHARE_SQL"),
    ("ingredient_price_history", "INGREDIENT_PRICE_HISTORY_SQL"),
    ("use_up_plan", "USE_UP_PLAN_SQL"),
    ("peak_occupancy", "PEAK_OCCUPANCY_SQL"),
]


JOB_CASES = [  # jobs with an SQL statement of their result
    ("check_violations", "CHECK_VIOLATIONS_SQL"),
    ("key_violations", "KEY_VIOLATIONS_SQL"),
    ("orphan_rows", "ORPHAN_ROWS_SQL"),
    ("integrity_audit", "INTEGRITY_AUDIT_SQL"),
    ("sales_report_suite", "SALES_REPORT_SUITE_SQL"),
    ("payroll_close", "PAYROLL_CLOSE_SQL"),
    ("recost_dishes", "RECOST_DISHES_SQL"),
    ("sales_mart", "SALES_MART_SQL"),
    ("receipt_documents", "RECEIPT_DOCUMENTS_SQL"),
    ("ingest_restaurant_tables", "INGEST_RESTAURANT_TABLES_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_report_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(reports, fn)(spark, data_dir)
    same_rows(df, duck(data_dir), getattr(reports, sql))


@pytest.mark.parametrize("fn,sql", JOB_CASES, ids=[c[0] for c in JOB_CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_job_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, fn)(spark, data_dir)
    same_rows(df, duck(data_dir), getattr(jobs, sql))


OTHER_CASES = [
    (streams, "land_order_events", "LAND_ORDER_EVENTS_SQL"),
    (streams, "kitchen_load_windows", "KITCHEN_LOAD_WINDOWS_SQL"),
    (feeds, "apply_price_changes", "APPLY_PRICE_CHANGES_SQL"),
]


@pytest.mark.parametrize("module,fn,sql", OTHER_CASES, ids=[c[1] for c in OTHER_CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_feed_job_matches_sql(spark, request, which, module, fn, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(module, fn)(spark, data_dir)
    same_rows(df, duck(data_dir), getattr(module, sql))


def test_revenue_adds_up_to_the_order_total(spark):
    """Odd totals: uneven cents, nothing paid, a negative total, no total and no lines."""
    schema = {t: SCHEMAS[t] for t in ("guest_orders", "order_items", "dishes", "dining_tables", "employees")}
    totals = {1: "10.00", 2: "0.05", 3: "-10.00", 4: None, 5: "7.00"}
    orders = [(i, 1, 1, None, "ready", t and Decimal(t), None, None) for i, t in totals.items()]
    paid = {1: ["1.00", "1.00", "1.00"], 2: [None, "-3.00"], 3: ["2.00", "1.00"], 4: ["1.00"]}
    items = [(10 * o + k, o, 1, 2, p and Decimal(p)) for o, lines in paid.items() for k, p in enumerate(lines)]
    empty = {t: spark.createDataFrame([], s) for t, s in schema.items()}
    got = sales_facts(spark.createDataFrame(orders, schema["guest_orders"]), spark.createDataFrame(items, schema["order_items"]),
                      empty["dishes"], empty["dishes"], empty["dining_tables"], empty["employees"]).collect()
    revenue = {r["item_id"] or r["order_id"]: r["revenue"] and str(r["revenue"]) for r in got}
    assert revenue == {10: "3.34", 11: "3.33", 12: "3.33", 20: "0.03", 21: "0.02", 30: "-6.67", 31: "-3.33", 40: None, 5: "7.00"}


def test_overlapping_orders_at_a_table_count_once(spark):
    def at(text):
        return datetime.fromisoformat(f"2026-05-{text}")

    stays = [(1, "01 10:30", "01 12:10"), (1, "01 11:00", "01 11:20"), (2, "01 12:10", "01 13:00"), (2, "01 23:50", "02 01:00"),
             (3, "01 23:55", "02 00:30"), (1, "02 00:30", "02 00:45"), (9, "03 10:00", "03 11:00"), (1, "03 10:00", "03 10:00")]
    orders = [(i, t, 1, None, "ready", None, at(end), at(start)) for i, (t, start, end) in enumerate(stays)]
    tables = [(1, 1, 4, None, None), (2, 2, None, None, None), (3, 3, 2, None, None)]
    got = peak_occupancy(spark.createDataFrame(orders, SCHEMAS["guest_orders"]),
                         spark.createDataFrame(tables, SCHEMAS["dining_tables"])).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 2, at("01 23:55")), (2, 2, at("02 00:00"))]
