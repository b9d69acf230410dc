"""Integrity rules on a small set of deliberately broken rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from tavola.operators import integrity
from tavola.schemas import SCHEMAS
from tavola.sources.tables import Restaurant

CLOCK = datetime(2026, 5, 17, 22, 30, 43)


def _db(spark):
    rows = {
        "positions": [(1, "waiter", D("10.00")), (2, None, D("-1.00")), (2, "x" * 65, D("1.00"))],
        "employees": [(1, "A", 1, date(2009, 1, 1), "+1", -3, "on leave", "+1"),
                      (2, None, 9, None, "+1", None, None, None)],
        "dining_tables": [(1, 1, 0, True, datetime(2026, 5, 17, 22, 30, 42)), (2, 2, None, None, None)],
        "ingredients": [(1, "salt", "kg", D("-1.000"), date(2026, 5, 18), date(2026, 5, 17), D("-0.01")),
                        (2, "salt", "kg", None, None, date(2026, 6, 1), D("1.00"))],
        "dishes": [(1, "soup", "portion", D("0.00"), D("1.00"), D("2.00")),
                   (2, "soup", "portion", None, None, None)],
        "recipes": [(1, 1, 1, D("0.000")), (2, 3, 7, None)],
        "guest_orders": [(1, 1, 1, 5, "lost", D("1.00"), None, CLOCK), (2, 9, None, None, None, None, None, None)],
        "order_items": [(1, 1, 1, 0, D("1.00")), (2, 7, 4, None, None)],
        "shifts": [(1, date(2026, 5, 1), CLOCK, CLOCK)],
        "shift_assignments": [(1, 1, 1), (2, 8, 9)],
    }
    return Restaurant(spark, None, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()})


def test_check_rules_report_each_broken_rule_once(spark):
    got = {tuple(r) for r in integrity.check_violations(_db(spark), CLOCK).collect()}
    want = {
        ("positions", 2, "not_null:title"), ("positions", 2, "check:salary"), ("positions", 2, "length:title"),
        ("employees", 1, "check:birth_date"), ("employees", 1, "check:hours"), ("employees", 1, "check:status"),
        ("employees", 2, "not_null:full_name"), ("employees", 2, "not_null:login"),
        ("dining_tables", 1, "check:seats"), ("dining_tables", 1, "check:reserved_for"),
        ("ingredients", 1, "check:stock"), ("ingredients", 1, "check:delivered_on"),
        ("ingredients", 1, "check:expires_on"), ("ingredients", 1, "check:purchase_price"),
        ("ingredients", 2, "not_null:delivered_on"),
        ("dishes", 1, "check:markup"), ("dishes", 2, "not_null:cost"), ("dishes", 2, "not_null:price"),
        ("recipes", 1, "check:amount"),
        ("guest_orders", 1, "check:status"), ("guest_orders", 2, "not_null:waiter_id"),
        ("order_items", 1, "check:quantity"),
        ("shifts", 1, "check:ends_at"),
    }
    assert got == want


def test_keys_and_orphans(spark):
    db = _db(spark)
    keys = {tuple(r) for r in integrity.key_violations(db).collect()}
    assert keys == {("positions", "primary:position_id", "2", 2), ("ingredients", "unique:ingredient_name", "salt", 2),
                    ("dishes", "unique:dish_name", "soup", 2), ("employees", "unique:phone", "+1", 2)}
    orphans = {tuple(r) for r in integrity.orphan_rows(db).collect()}
    assert orphans == {
        ("employees", 2, "fk:employees.position_id", 9), ("recipes", 2, "fk:recipes.dish_id", 3),
        ("recipes", 2, "fk:recipes.ingredient_id", 7), ("guest_orders", 2, "fk:guest_orders.table_id", 9),
        ("guest_orders", 1, "fk:guest_orders.cook_id", 5), ("order_items", 2, "fk:order_items.order_id", 7),
        ("order_items", 2, "fk:order_items.dish_id", 4), ("shift_assignments", 2, "fk:shift_assignments.employee_id", 8),
        ("shift_assignments", 2, "fk:shift_assignments.shift_id", 9)}
