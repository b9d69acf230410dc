"""Large tables are dealt out to more tasks, not to larger ones."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tavola import session
from tavola.operators import  sales, stock
from tavola.plans import jobs
from tavola.sources.tables import Restaurant


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def db(spark, monkeypatch):
    """Two hundred ready orders with ten lines each, and 100 rows at most for a task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    tables = {
        "guest_orders": (200, "id as order_id", "1L as table_id", "1L as waiter_id", "'ready' as status",
                         "50.00bd as total", "timestamp_ntz '2026-05-01 12:00:00' as closed_at"),
        "order_items": (2000, "id as item_id", "id div 10 as order_id", "id % 7 as dish_id", "2 as quantity",
                        "5.00bd as line_total"),
        "dishes": (7, "id as dish_id", "'soup' as dish_name", "'g' as unit", "2.000bd as markup", "1.00bd as cost",
                   "2.00bd as price"),
        "recipes": (7, "id as recipe_id", "id as dish_id", "id % 3 as ingredient_id", "0.100bd as amount"),
        "ingredients": (3, "id as ingredient_id", "9.000bd as stock", "3.00bd as purchase_price",
                        "date '2026-06-01' as expires_on"),
        "dining_tables": (1, "1L as table_id", "1 as table_number"),
        "employees": (1, "1L as employee_id", "'waiter' as full_name"),
    }
    return Restaurant(spark, tables={name: spark.range(n).selectExpr(*columns)
                                     for name, (n, *columns) in tables.items()})


def _tasks(df) -> int:
    tasks = -(-df.count() // 100)
    assert tasks > 8
    return tasks


@pytest.mark.parametrize("report", [stock.use_up_plan, stock.reorder_suggestions])
def test_recent_use_is_not_added_up_by_order(db, report):
    menu = [db.dishes] if report is stock.use_up_plan else []
    plan = _plan(report(db.guest_orders, db.order_items, db.recipes, *menu, db.ingredients, date(2026, 5, 17)))
    assert f", {_tasks(db.order_items)})" in plan
    assert "keys=[order_id#" in plan and not re.search(r"keys=\[order_id#\w+, ingredient_id", plan)


def test_sales_facts_join_stored_costs(spark, db, monkeypatch):
    """Only a stored table has a known size, which lets a small one be joined without shuffling all lines."""
    given, facts = [], sales.sales_facts
    monkeypatch.setattr(jobs, "Restaurant", lambda *_: db)
    monkeypatch.setattr(sales, "sales_facts", lambda *tables: given.extend(tables) or facts(*tables))
    assert jobs.sales_mart(spark, "made-up").count() == 2000
    assert _plan(given[2]).lstrip("*(1) ").startswith(("ColumnarToRow", "FileScan parquet"))
