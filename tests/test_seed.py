"""A ten-dish demo restaurant whose costs, prices and sales are known by hand.

The markups, recipes and purchase prices, with the dish costs and prices that
follow from them, are taken over from an existing demo menu whose results are
on record. Orders, staff and stock are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tavola.operators import menu, sales, staff
from tavola.schemas import SCHEMAS
from tavola.sources.tables import Restaurant

MARKUP = ["2.5", "2.8", "3.0", "2.6", "2.4", "2.3", "2.7", "2.9", "3.5", "3.2"]
RECIPES = {1: [(2, "0.3"), (3, "0.2"), (6, "0.1"), (7, "0.05")], 2: [(10, "2"), (5, "0.15")],
           3: [(2, "0.35")], 4: [(6, "0.12"), (5, "0.08")], 5: [(1, "0.25")],
           6: [(3, "0.15"), (10, "1")], 7: [(1, "0.2")], 8: [(9, "0.3")], 9: [(4, "0.2")],
           10: [(5, "0.1"), (4, "0.05")]}
PRICE = ["350", "600", "40", "70", "800", "120", "30", "100", "50", "0.8"]
ORDERS = [  # id, table, waiter, status, total, closed, lines (dish, quantity, line total)
    (101, 4, 3, "ready", "75", datetime(2025, 2, 3, 9, 40), [(3, 2, "50"), (6, 1, "25")]),
    (102, 4, 3, "ready", "90", datetime(2025, 2, 8, 13, 5), [(3, 1, "30"), (8, 3, "60")]),
    (103, 1, 5, "ready", "200", datetime(2025, 2, 9, 19, 30), [(5, 4, "200")]),
    (104, 2, 5, "cooking", "999", None, [(5, 9, "999")]),
    (105, 2, 3, "ready", "45", datetime(2025, 7, 14, 23, 50), [(6, 2, "45")]),
    (106, 2, 5, "created", "0", None, [(1, 1, "80")]),
    (107, 1, 5, "ready", "10", datetime(2026, 1, 2, 2, 15), [(8, 1, "10")]),
]
STAFF = [  # position, hours, status
    (1, 160, "active"), (2, 80, "active"), (1, 100, "active"), (3, None, "active"), (1, 7, "active"),
    (2, 160, "dismissed"), (3, 33, "active")]


@pytest.fixture(scope="module")
def seed(spark):
    dishes = [(i + 1, f"dish {i + 1}", "portion", D(m), D("0"), D("0")) for i, m in enumerate(MARKUP)]
    ingredients = [(i + 1, f"product {i + 1}", "kg", D(5 + i), date(2026, 4, 2), date(2026, 9, 1), D(PRICE[i]))
                   for i in range(10)]
    recipes, rid = [], 0
    for dish, rows in RECIPES.items():
        for ing, amount in rows:
            rid += 1
            recipes.append((rid, dish, ing, D(amount)))
    orders, items, iid = [], [], 0
    for oid, table, waiter, status, total, closed, lines in ORDERS:
        orders.append((oid, table, waiter, 2, status, D(total), closed, datetime(2025, 1, 15, 12, 0)))
        for dish, qty, line in lines:
            iid += 1
            items.append((iid, oid, dish, qty, D(line)))
    tables = [(i, 10 * i, 2 + i, False, None) for i in range(1, 5)]
    positions = [(1, "waiter", D("32000")), (2, "cook", D("40000")), (3, "host", D("20000"))]
    employees = [(i, f"person {i}", position, date(1988, 3, i), f"+{i}", hours, status, f"+{i}")
                 for i, (position, hours, status) in enumerate(STAFF, 1)]
    data = {"dishes": dishes, "ingredients": ingredients, "recipes": recipes, "guest_orders": orders,
            "order_items": items, "dining_tables": tables, "positions": positions, "employees": employees}
    return Restaurant(spark, None, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in data.items()})


def test_recost_reproduces_stored_costs_and_prices(seed):
    got = {r["dish_id"]: (r["cost"], r["price"]) for r in
           menu.recost_dishes(seed.dishes, seed.recipes, seed.ingredients).collect()}
    want = {1: ("201.50", "705.25"), 2: ("121.60", "462.08"), 3: ("210.00", "840.00"), 4: ("78.40", "282.24"),
            5: ("87.50", "297.50"), 6: ("6.80", "22.44"), 7: ("70.00", "259.00"), 8: ("15.00", "58.50"),
            9: ("14.00", "63.00"), 10: ("83.50", "350.70")}
    assert got == {k: (D(c), D(p)) for k, (c, p) in want.items()}


def test_average_price_of_recosted_menu(seed):
    costs = menu.recost_dishes(seed.dishes, seed.recipes, seed.ingredients)
    avg = menu.average_dish_price(menu.apply_costs(seed.dishes, costs)).first()["avg_price"]
    assert avg == D("334.071000")


def test_top_dishes(seed):
    top = sales.top_dishes(seed.guest_orders, seed.order_items, seed.dishes,
                           datetime(2024, 1, 1), datetime(2025, 12, 31), 3)
    assert [(r["dish_id"], r["units_sold"], r["revenue"]) for r in top.orderBy("rank").collect()] == [
        (5, 4, D("200")), (3, 3, D("80")), (6, 3, D("70"))]


def test_revenue_by_table(seed):
    got = {r["table_number"]: r["revenue"] for r in
           sales.revenue_by_table(seed.guest_orders, seed.dining_tables).collect()}
    assert got == {10: D("210"), 20: D("45"), 30: D("0"), 40: D("165")}


def test_calendar_reports(seed):
    wd = {r["period"]: (r["order_count"], r["revenue"]) for r in sales.sales_by_weekday(seed.guest_orders).collect()}
    assert wd == {"Sunday": (1, D("200")), "Monday": (2, D("120")), "Friday": (1, D("10")), "Saturday": (1, D("90"))}
    dp = {r["period"]: (r["order_count"], r["revenue"]) for r in sales.sales_by_daypart(seed.guest_orders).collect()}
    assert dp == {"morning": (1, D("75")), "day": (1, D("90")), "evening": (1, D("200")), "night": (2, D("55"))}
    mo = {r["period"]: (r["order_count"], r["revenue"]) for r in sales.sales_by_month(seed.guest_orders).collect()}
    assert mo == {"February  2025": (3, D("365")), "July      2025": (1, D("45")), "January   2026": (1, D("10"))}


def test_payroll(seed):
    got = {r["employee_id"]: r["pay"] for r in staff.payroll(seed.employees, seed.positions).collect()}
    assert got == {1: D("32000.00"), 2: D("20000.00"), 3: D("20000.00"), 5: D("1400.00"), 7: D("4125.00")}


def test_menu_engineering_against_plain_python(seed):
    got = {r["dish_id"]: (r["units"], r["unit_margin"], r["category"]) for r in
           menu.menu_engineering(seed.guest_orders, seed.order_items, seed.dishes, seed.recipes,
                                 seed.ingredients).collect()}
    costs = {r["dish_id"]: (r["cost"], r["price"]) for r in
             menu.recost_dishes(seed.dishes, seed.recipes, seed.ingredients).collect()}
    units = {}
    for _, _, _, status, _, _, lines in ORDERS:
        if status == "ready":
            for dish, qty, _ in lines:
                units[dish] = units.get(dish, 0) + qty
    margin = {d: costs[d][1] - costs[d][0] for d in units}
    total = sum(units.values())
    pop_bar = 0.7 * total / len(units)
    margin_bar = sum(units[d] * margin[d] for d in units) / total
    want = {}
    for d in units:
        popular, profitable = units[d] >= pop_bar, margin[d] >= margin_bar
        cat = "star" if popular and profitable else "workhorse" if popular else "puzzle" if profitable else "dog"
        want[d] = (units[d], margin[d], cat)
    assert got == want
