"""A day's service equals serving the requests one at a time."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from sequential import serve_requests
from tavola.operators import settlement, staff
from tavola.operators.orders import start_cooking
from tavola.operators.service import serve
from tavola.schemas import SCHEMAS, SIDE_SCHEMAS
from tavola.sources.tables import Restaurant, load_table


def at(minute):
    return datetime(2026, 5, 18, 10, minute)


@pytest.fixture
def kitchen(spark):
    """Two dishes from one scarce ingredient, two tables, a waiter, two cooks and one who left."""
    def make(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return {
        "orders": make("guest_orders", [(40, 1, 1, None, "ready", Decimal("1.00"), at(0), at(0))]),
        "items": make("order_items", [(70, 40, 1, 1, Decimal("1.00"))]),
        "dishes": make("dishes", [(1, "bread", "pcs", None, Decimal("1.00"), Decimal("2.50")),
                                  (2, "pie", "pcs", None, Decimal("1.00"), Decimal("4.00"))]),
        "tables": make("dining_tables", [(1, 1, 4, False, None), (2, 2, 4, True, None)]),
        "employees": make("employees", [(1, "W", 1, None, "a", 0, "active", "a"), (2, "C", 2, None, "b", 0, "active", "b"),
                                        (3, "D", 2, None, "c", 0, "active", "c"), (4, "L", 2, None, "d", 0, "dismissed", "d")]),
        "positions": make("positions", [(1, "waiter", Decimal("1.00")), (2, "cook", Decimal("1.00"))]),
        "recipes": make("recipes", [(1, 1, 1, Decimal("1.000")), (2, 2, 1, Decimal("3.000"))]),
        "ingredients": make("ingredients", [(1, "flour", "kg", Decimal("4.000"), date(2026, 5, 1), date(2026, 6, 1),
                                             Decimal("1.00"))]),
    }


@pytest.mark.parametrize("folder", ["sf_odd", "sf_small"])
def test_service_equals_one_request_at_a_time(spark, request, folder):
    folder = request.getfixturevalue(folder)
    db = Restaurant(spark, folder)
    day = serve(load_table(spark, f"{folder}/service_requests.parquet", "service_requests"), db.guest_orders,
                db.order_items, db.dishes, db.dining_tables, db.employees, db.positions, db.recipes, db.ingredients)
    want, stock = serve_requests(folder)
    carts = day.carts.collect()
    assert {c.cart_id: (c.waiter_id, c.cook_id, c.status, c.total, c.closed_at, c.reason, c.refused) for c in carts} == want
    assert {r.ingredient_id: r.stock for r in day.ingredients.collect()} == stock
    accepted = [c.order_id for c in sorted(carts, key=lambda c: c.cart_id) if c.reason is None]
    last = max(r.order_id for r in db.guest_orders.select("order_id").collect())
    assert accepted == list(range(last + 1, last + 1 + len(accepted)))


def test_requests_take_effect_in_order(spark, kitchen):
    rows = [(1, 1, "open", 1, None, None, None, at(1)), (2, 1, "add", None, None, 1, 2, at(2)),
            (3, 1, "start", None, 4, None, None, at(3)),  # the named cook has left
            (4, 1, "finish", None, None, None, None, at(4)), (5, 1, "start", None, 3, None, None, at(5)),
            (6, 1, "finish", None, None, None, None, at(9)), (6, 1, "finish", None, None, None, None, at(9)),
            (7, 2, "open", 1, 1, None, None, at(2)), (8, 2, "add", None, None, 2, 1, at(2)),
            (9, 2, "start", None, None, None, None, at(6)), (10, 2, "finish", None, None, None, None, at(7)),
            (11, 3, "open", 1, 2, None, None, at(2)), (12, 3, "start", None, None, None, None, at(6)),
            (13, 4, "finish", None, None, None, None, at(6)), (14, 2, "open", 2, None, None, None, at(8))]
    day = serve(spark.createDataFrame(rows, SIDE_SCHEMAS["service_requests"]), **kitchen)
    assert {c.cart_id: tuple(c)[1:] for c in day.carts.collect()} == {
        1: (41, 1, 3, "cooking", Decimal("5.00"), None, None, 3), 2: (42, 1, 2, "ready", Decimal("4.00"), at(7), None, 1),
        3: (None, None, None, None, None, None, "no_waiter", 1)}
    assert day.ingredients.first().stock == Decimal("1.000")
    assert {r.request_id: r.reason for r in day.refused.collect()} == {
        3: "no_cook", 4: "not_next", 6: "short_stock", 12: "cart_rejected", 13: "not_opened", 14: "already_open"}
    assert sorted((i.item_id, i.order_id, i.line_total) for i in day.items.collect()) == [
        (71, 41, Decimal("5.00")), (72, 42, Decimal("4.00"))]


def test_strict_feed_allows_one_step_forward_only(spark, kitchen):
    orders = spark.createDataFrame([(n, 1, 1, None, s, Decimal("1.00"), None, at(0)) for n, s in
                                    ((1, "created"), (2, "created"), (3, "cooking"), (4, "ready"), (5, None))],
                                   SCHEMAS["guest_orders"])
    events = spark.createDataFrame(
        [(1, 1, "ready", at(1)), (2, 1, "cooking", at(2)), (3, 1, "cooking", at(3)), (4, 1, "ready", at(4)),
         (5, 2, "created", at(1)), (6, 3, "created", at(1)), (7, 3, "ready", at(2)), (8, 4, "ready", at(2)),
         (9, 5, "cooking", at(2)), (10, 2, "served", at(3))], SCHEMAS["order_events"])
    report, after, _ = settlement.apply_status_changes(
        events, orders, kitchen["items"], kitchen["recipes"], kitchen["ingredients"], kitchen["employees"],
        kitchen["positions"], strict=True)
    assert {r.event_id: r.reason for r in report.collect()} == {
        1: "not_next", 2: None, 3: "not_next", 4: None, 5: "not_next", 6: "not_next", 7: None, 8: "not_next",
        9: "not_next", 10: "bad_status"}
    assert {r.order_id: (r.status, r.cook_id) for r in after.collect()} == {
        1: ("ready", 2), 2: ("created", None), 3: ("ready", None), 4: ("ready", None), 5: (None, None)}


def test_cooking_starts_with_the_named_cook(spark, kitchen):
    orders = spark.createDataFrame([(n, 1, 1, None, "created", Decimal("1.00"), None, at(0)) for n in (1, 2, 3, 4)],
                                   SCHEMAS["guest_orders"])
    asked = spark.createDataFrame([(1, 3), (2, None), (3, 1), (9, None)], "order_id bigint, cook_id bigint")
    report, after = start_cooking(asked, orders, kitchen["items"], kitchen["recipes"], kitchen["ingredients"],
                                  kitchen["employees"], kitchen["positions"], date(2026, 5, 18))
    assert {r.order_id: (r.reason, r.cook_id) for r in report.collect()} == {
        1: (None, 3), 2: (None, 2), 3: ("no_cook", None), 9: ("not_created", None)}
    assert {r.order_id: (r.status, r.cook_id) for r in after.collect()} == {
        1: ("cooking", 3), 2: ("cooking", 2), 3: ("created", None), 4: ("created", None)}


def test_closing_shifts_twice_adds_each_once(spark, kitchen):
    shifts = spark.createDataFrame([(1, date(2026, 5, 1), at(0), at(50)), (2, date(2026, 5, 1), at(0), at(55))],
                                   SCHEMAS["shifts"])
    given = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 2, 2), (4, 1, 2)], SCHEMAS["shift_assignments"])
    employees, credited = kitchen["employees"], spark.createDataFrame([], staff.CREDITED)
    for closed_by, hours in ((at(50), {1: 1}), (at(50), {}), (at(59), {1: 1, 2: 1}), (at(59), {})):
        report, employees, credited = staff.close_shifts(shifts, given, employees, credited, closed_by)
        assert {r.employee_id: r.added for r in report.collect()} == hours
    assert {r.employee_id: r.hours for r in employees.collect()} == {1: 2, 2: 1, 3: 0, 4: 0}
