"""Write operators on small tables built here, with odd rows on purpose."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from tavola.functions.ids import number_rows, rank_rows
from tavola.operators import menu, orders, reservations, staff, stock
from tavola.operators.inserts import append_rows
from tavola.operators.integrity import delete_with_cascade, rekey_with_cascade
from tavola.schemas import SCHEMAS
from tavola.sources.tables import Restaurant

CLOCK = datetime(2026, 5, 17, 22, 30, 43)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_number_rows_dense_in_order_with_nulls_and_ties(spark):
    df = spark.createDataFrame([(5, "a"), (1, "b"), (None, "c"), (5, "d"), (3, "e")], "s long, k string")
    out = {r["k"]: r["n"] for r in number_rows(df, "s", 100, "n", ["k"]).collect()}
    assert out == {"b": 101, "e": 102, "a": 103, "d": 104, "c": 105}


def test_rank_rows_matches_sorted_positions(spark):
    df = spark.range(0, 500).withColumn("v", (F.col("id") * 7919) % 101)
    ranked = rank_rows(df, [F.col("v").desc(), F.col("id").asc()], "pos").collect()
    want = sorted(((r["v"], r["id"]) for r in ranked), key=lambda t: (-t[0], t[1]))
    assert [(r["v"], r["id"]) for r in sorted(ranked, key=lambda r: r["pos"])] == want
    assert sorted(r["pos"] for r in ranked) == list(range(1, 501))


def test_append_rows_fills_defaults(spark):
    existing = table(spark, "guest_orders", [(7, 1, 2, None, "ready", D("1.00"), None, CLOCK)])
    inserts = spark.createDataFrame([(9, 3), (8, 4)], "table_id long, waiter_id long")
    new = append_rows("guest_orders", existing, inserts, "table_id", CLOCK).collect()
    assert [(r["order_id"], r["table_id"], r["status"], r["total"], r["created_at"]) for r in
            sorted(new, key=lambda r: r["order_id"])] == [
        (8, 8, "created", D("0.00"), CLOCK), (9, 9, "created", D("0.00"), CLOCK)]


def test_place_orders_reasons_and_totals(spark):
    positions = table(spark, "positions", [(1, "waiter", D("100.00"))])
    employees = table(spark, "employees", [(5, "W", 1, date(1990, 1, 1), "p", 0, "active", "l")])
    tables = table(spark, "dining_tables", [(1, 1, 4, False, None), (2, 2, 4, True, CLOCK), (3, 3, 4, None, None)])
    dishes = table(spark, "dishes", [(1, "Soup", "portion", D("1.00"), D("1.00"), D("2.50"))])
    existing = table(spark, "guest_orders", [(10, 1, 5, None, "ready", D("5.00"), CLOCK, CLOCK)])
    items = table(spark, "order_items", [(20, 10, 1, 2, D("5.00"))])
    carts = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 1), (5, 1), (6, 1)], "cart_id long, table_id long")
    lines = spark.createDataFrame(
        [(1, 1, 1, 2), (1, 2, 1, 1), (2, 1, 1, 1), (3, 1, 1, 1), (5, 1, 99, 1), (6, 1, 1, None)],
        "cart_id long, line_seq long, dish_id long, quantity int")
    report, new_orders, new_items = orders.place_orders(carts, lines, existing, items, dishes, tables,
                                                        employees, positions, CLOCK)
    got = {r["cart_id"]: (r["order_id"], r["line_count"], r["total"], r["reason"]) for r in report.collect()}
    assert got == {1: (11, 2, D("7.50"), None), 2: (None, None, None, "table_not_free"),
                   3: (None, None, None, "table_not_free"), 4: (None, None, None, "empty"),
                   5: (None, None, None, "unknown_dish"), 6: (None, None, None, "bad_quantity")}
    assert sorted((r["item_id"], r["line_total"]) for r in new_items.collect()) == [(21, D("5.00")), (22, D("2.50"))]
    assert [r["waiter_id"] for r in new_orders.collect()] == [5]


def test_recost_rounds_cost_before_markup_and_keeps_null_markup(spark):
    dishes = table(spark, "dishes", [(1, "A", "p", D("2.50"), D("0.00"), D("0.00")),
                                     (2, "B", "p", None, D("3.00"), D("9.00")),
                                     (3, "C", "p", D("1.00"), D("1.00"), D("1.00"))])
    ingredients = table(spark, "ingredients", [(1, "x", "kg", D("1.000"), date(2026, 5, 1), date(2026, 6, 1), D("3.33"))])
    recipes = table(spark, "recipes", [(1, 1, 1, D("0.125")), (2, 1, 1, D("0.125")), (3, 2, 1, D("1.000")),
                                       (4, 1, 99, D("5.000")), (5, 1, 1, None)])
    got = {r["dish_id"]: (r["cost"], r["price"], r["rejected"]) for r in
           menu.recost_dishes(dishes, recipes, ingredients).collect()}
    # 0.25 x 3.33 = 0.8325 -> 0.83; 0.83 x 3.5 = 2.905 -> 2.91
    assert got == {1: (D("0.83"), D("2.91"), False), 2: (D("3.00"), D("9.00"), True),
                   3: (D("0.00"), D("0.00"), False)}


def test_hire_employees_reasons(spark):
    positions = table(spark, "positions", [(1, "cook", D("100.00"))])
    employees = table(spark, "employees", [(3, "Old", 1, date(1980, 1, 1), "+1", 0, "active", "+2")])
    req = spark.createDataFrame([
        (1, "Ann", date(1990, 1, 1), "+5", "cook"),
        (2, "  ", date(1990, 1, 1), "+6", "cook"),
        (3, "Bob", date(1990, 1, 1), "+7", "pilot"),
        (4, "Kid", date(2008, 5, 18), "+8", "cook"),
        (5, "Adult", date(2008, 5, 17), "+2", "cook"),
        (6, "Twin", date(1990, 1, 1), "+5", "cook"),
    ], "seq long, full_name string, birth_date date, phone string, title string")
    report, new = staff.hire_employees(req, employees, positions, date(2026, 5, 17))
    got = {r["seq"]: (r["employee_id"], r["reason"]) for r in report.collect()}
    assert got == {1: (4, None), 2: (None, "missing"), 3: (None, "unknown_title"), 4: (None, "underage"),
                   5: (None, "phone_taken"), 6: (None, "phone_taken")}
    assert [(r["login"], r["hours"], r["status"]) for r in new.collect()] == [("+5", 0, "active")]


def test_shift_hours_round_half_up_from_microseconds(spark):
    shifts = table(spark, "shifts", [
        (1, date(2026, 5, 1), datetime(2026, 5, 1, 8, 0, 0), datetime(2026, 5, 1, 15, 59, 59)),
        (2, date(2026, 5, 1), datetime(2026, 5, 1, 8, 0, 0), datetime(2026, 5, 1, 14, 30, 0)),
        (3, date(2026, 5, 1), datetime(2026, 5, 1, 8, 0, 0), datetime(2026, 5, 1, 15, 30, 1)),
        (4, date(2026, 6, 1), datetime(2026, 6, 1, 8, 0, 0), datetime(2026, 6, 1, 9, 0, 0))])
    employees = table(spark, "employees", [(1, "A", 1, None, "p", None, "dismissed", "l")])
    assignments = table(spark, "shift_assignments", [(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 1, 3), (5, 1, 4), (6, 9, 1)])
    report, _ = staff.accrue_hours(shifts, assignments, employees, CLOCK)
    assert [tuple(r) for r in report.collect()] == [(1, None, 23, 23)]


def test_create_shifts_rejects_end_not_after_start(spark):
    shifts = table(spark, "shifts", [(4, date(2026, 5, 1), CLOCK, CLOCK)])
    req = spark.createDataFrame([(1, date(2026, 5, 2), "9:00", "17:30"), (2, date(2026, 5, 2), "18:00", "18:00"),
                                 (3, date(2026, 5, 2), "25:00", "26:00")],
                                "seq long, shift_date date, start string, end string")
    report, _ = staff.create_shifts(req, shifts)
    got = {r["seq"]: (r["shift_id"], r["starts_at"], r["reason"]) for r in report.collect()}
    assert got == {1: (5, datetime(2026, 5, 2, 9, 0), None), 2: (None, None, "not_after"),
                   3: (None, None, "bad_time")}


def test_toggles_use_parity(spark):
    employees = table(spark, "employees", [(1, "A", 1, None, "p", 1, "active", "l"),
                                           (2, "B", 1, None, "q", 1, None, "m")])
    req = spark.createDataFrame([(1,), (1,), (2,), (7,)], "employee_id long")
    report, nxt = staff.toggle_employee_status(req, employees)
    assert {r["employee_id"]: (r["status_after"], r["requests"]) for r in report.collect()} == {
        1: ("active", 2), 2: ("active", 1)}


def test_reserve_first_valid_request_wins(spark):
    tables = table(spark, "dining_tables", [(1, 1, 2, False, None), (2, 2, 2, True, CLOCK)])
    req = spark.createDataFrame([(3, 1, datetime(2027, 1, 1)), (1, 1, datetime(2020, 1, 1)),
                                 (5, 1, datetime(2027, 2, 1)), (2, 2, datetime(2027, 1, 1))],
                                "seq long, table_id long, reserved_for timestamp_ntz")
    winners, rejected, nxt = reservations.reserve_tables(tables, req, CLOCK)
    assert [tuple(r) for r in winners.collect()] == [(1, datetime(2027, 1, 1), 3)]
    assert {r["seq"]: r["reason"] for r in rejected.collect()} == {
        1: "not_future", 2: "table_not_free", 5: "later_request"}


def test_set_stock_last_valid_count_wins(spark):
    ingredients = table(spark, "ingredients", [(1, "x", "kg", D("1.000"), date(2026, 5, 1), date(2026, 5, 2), D("1.00"))])
    counts = spark.createDataFrame([(1, 1, D("5.000")), (2, 1, D("-1.000")), (3, 2, D("1.000")), (0, 1, D("9.000"))],
                                   "seq long, ingredient_id long, value decimal(12,3)")
    levels, ignored, _ = stock.set_stock(counts, ingredients)
    assert [tuple(r) for r in levels.collect()] == [(1, D("5.000"))]
    assert {r["seq"]: r["reason"] for r in ignored.collect()} == {2: "bad_value", 3: "unknown_ingredient"}


def test_dish_names_strict_fails_on_unknown_id(spark):
    import pytest
    dishes = table(spark, "dishes", [(1, "Soup", "portion", D("1.00"), D("1.00"), D("2.00"))])
    ids = spark.createDataFrame([(1,), (2,)], "dish_id long")
    loose = {r["dish_id"]: (r["dish_name"], r["found"]) for r in menu.dish_names(ids, dishes).collect()}
    assert loose == {1: ("Soup", True), 2: (None, False)}
    with pytest.raises(Exception):
        menu.dish_names(ids, dishes, strict=True).collect()


def test_payroll_with_another_norm(spark):
    positions = table(spark, "positions", [(1, "cook", D("1000.00"))])
    employees = table(spark, "employees", [(1, "A", 1, None, "p", 50, "active", "l")])
    got = staff.payroll(employees, positions, norm_hours=200).first()["pay"]
    assert got == D("250.00")


def test_catalog_list_by_kind(spark):
    dishes = table(spark, "dishes", [(1, "Soup", "portion", D("1.00"), D("1.00"), D("350.00"))])
    ingredients = table(spark, "ingredients", [(1, "salt", "kg", None, None, None, D("1.00"))])
    positions = table(spark, "positions", [(1, "cook", D("1.00"))])
    assert [tuple(r) for r in menu.catalog_list(dishes, ingredients, positions, "dish").collect()] == [
        ("dish", 1, "Soup", "350.00")]
    assert menu.catalog_list(dishes, ingredients, positions).count() == 3


def test_photo_uploads_from_files_replace_older_photos(spark):
    import os
    import tempfile
    import time

    from tavola.schemas import PHOTO_SCHEMA
    from tavola.sources.photos import read_photo_uploads

    folder = tempfile.mkdtemp(prefix="tavola-photos-")
    # Made-up bytes standing in for image files.
    for name, data in [("employee_1.jpg", b"old"), ("employee_2.jpg", b"two"), ("notes.txt", b"x")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    time.sleep(1.1)
    with open(os.path.join(folder, "second_upload_employee_1.jpg"), "wb") as fh:
        fh.write(b"new")
    uploads = read_photo_uploads(spark, folder, "*.jpg")
    start = spark.createDataFrame([(1, b"first"), (3, b"three")], PHOTO_SCHEMA)
    got = {r["employee_id"]: bytes(r["photo"]) for r in
           staff.upsert_photos(start, uploads.select("seq", "employee_id", "photo")).collect()}
    assert got == {1: b"new", 2: b"two", 3: b"three"}


def test_time_arithmetic_ignores_the_session_time_zone(spark):
    from tavola.functions.columns import rounded_hours, ts, wall_micros
    from tavola.streaming.feeds import window_start

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # A shift across the spring-forward night, written in wall-clock time.
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 01:30:00' AS s, timestamp_ntz'2026-03-08 09:29:59' AS e")
        row = df.select(rounded_hours("s", "e").alias("h"), wall_micros("s").alias("w"),
                        window_start("e").alias("ws"), ts(CLOCK).alias("lit")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["h"] == 8
    assert row["w"] == int((datetime(2026, 3, 8, 1, 30) - datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert row["ws"] == datetime(2026, 3, 8, 9, 15)
    assert row["lit"] == CLOCK


# ---------------------------------------------------------------- the tables that the operators write

def by_id(df, *cols):
    """The written rows by their first column."""
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[cols[0]] if len(cols) == 1 else tuple(r[c] for c in cols) for r in rows}


def test_next_employees_after_toggles_and_hours(spark):
    employees = table(spark, "employees", [(1, "A", 1, None, "p", 2, "active", "l"), (2, "B", 1, None, "q", None, None, "m"),
                                           (3, "C", 1, None, "r", 4, "dismissed", "n")])
    _, nxt = staff.toggle_employee_status(
        spark.createDataFrame([(1,), (1,), (1,), (2,), (9,)], "employee_id long"), employees)
    assert nxt.columns == employees.columns
    assert by_id(nxt, "status", "hours") == {1: ("dismissed", 2), 2: ("active", None), 3: ("dismissed", 4)}
    entries = spark.createDataFrame([(3, 1, 7), (1, 1, 5), (4, 1, -1), (5, 9, 3)], "seq long, employee_id long, hours int")
    assert by_id(staff.set_hours(entries, employees)[2], "hours") == {1: 7, 2: None, 3: 4}


def test_next_shifts_and_assignments(spark):
    shifts = table(spark, "shifts", [(1, date(2026, 5, 1), CLOCK, CLOCK), (2, date(2026, 5, 1), CLOCK, CLOCK)])
    req = spark.createDataFrame([(1, date(2026, 5, 2), "9:00", "17:30"), (2, date(2026, 5, 2), "18:00", "18:00")],
                                "seq long, shift_date date, start string, end string")
    assert by_id(staff.create_shifts(req, shifts)[1], "shift_date", "starts_at", "ends_at") == {
        3: (date(2026, 5, 2), datetime(2026, 5, 2, 9), datetime(2026, 5, 2, 17, 30))}
    employees = table(spark, "employees", [(i, "A", 1, None, "p", 1, "active", "l") for i in (1, 2)])
    assignments = table(spark, "shift_assignments", [(1, 1, 1), (2, 1, 1), (3, 2, 1)])
    req = spark.createDataFrame([(1, 1), (2, 2), (2, 1), (2, 1), (9, 1)], "employee_id long, shift_id long")
    assert by_id(staff.toggle_assignments(req, assignments, employees, shifts)[1], "employee_id", "shift_id") == {
        3: (2, 1), 4: (2, 2)}


def test_next_tables_after_reserving_and_cancelling(spark):
    tables = table(spark, "dining_tables", [(1, 1, 2, False, None), (2, 2, 2, True, CLOCK)])
    later = datetime(2027, 1, 1)
    req = spark.createDataFrame([(1, 1, later), (2, 2, later)], "seq long, table_id long, reserved_for timestamp_ntz")
    assert by_id(reservations.reserve_tables(tables, req, CLOCK)[2], "reserved", "reserved_for") == {
        1: (True, later), 2: (True, CLOCK)}
    named = spark.createDataFrame([(2,), (2,), (9,)], "table_id long")
    assert by_id(reservations.cancel_reservations(tables, named)[1], "reserved", "reserved_for") == {
        1: (False, None), 2: (False, None)}


def test_next_stock_after_counts_orders_deliveries_and_deletes(spark):
    today, later = date(2026, 5, 17), date(2026, 6, 1)
    ingredients = table(spark, "ingredients", [
        (i, name, "kg", amount, today, later, D("1.00"))
        for i, name, amount in [(1, "flour", D("1.000")), (2, "milk", D("1.000")), (3, "salt", None)]])
    counts = spark.createDataFrame([(1, 1, D("5.000")), (2, 1, D("-1.000"))], "seq long, ingredient_id long, value decimal(12,3)")
    assert by_id(stock.set_stock(counts, ingredients)[2], "stock") == {1: D("5.000"), 2: D("1.000"), 3: None}

    recipes = table(spark, "recipes", [(1, 1, 1, D("0.250")), (2, 1, 2, D("1.000")), (3, 1, 3, D("1.000"))])
    items = table(spark, "order_items", [(1, 10, 1, 2, D("1.00")), (2, 11, 1, 9, D("1.00"))])
    cooked = spark.createDataFrame([(10,)], "order_id long")
    # Two dishes need 0.5 of the flour and more milk than there is.
    assert by_id(stock.write_off_stock(cooked, items, recipes, ingredients, today)[1], "stock") == {
        1: D("0.500"), 2: D("1.000"), 3: None}

    req = spark.createDataFrame([(1, "rice", "kg", D("2.000"), D("3.00"), later), (2, "milk", "l", D("2.000"), D("3.00"), later)],
                                "seq long, ingredient_name string, unit string, stock decimal(10,3), "
                                "purchase_price decimal(10,2), expires_on date")
    assert by_id(stock.add_ingredients(req, ingredients, today)[1], "ingredient_name", "stock", "delivered_on") == {
        4: ("rice", D("2.000"), today)}

    db = Restaurant(spark, tables={"ingredients": ingredients, "recipes": recipes.where("ingredient_id = 1")})
    named = spark.createDataFrame([(1,), (2,), (9,)], "ingredient_id long")
    assert set(by_id(stock.delete_ingredients(db, named)[1], "stock")) == {1, 3}


def test_next_tables_after_deletes_and_new_keys(spark):
    employees = table(spark, "employees", [(i, "A", 1, None, "p", 1, "dismissed", "l") for i in (1, 2, 3)])
    served = table(spark, "guest_orders", [(10, 1, 1, None, "ready", D("5.00"), CLOCK, CLOCK),
                                           (11, 2, 1, None, "ready", D("5.00"), CLOCK, CLOCK)])
    assignments = table(spark, "shift_assignments", [(1, 1, 1), (2, 2, 1), (3, 3, 1)])
    tables = table(spark, "dining_tables", [(1, 1, 2, False, None), (2, 2, 2, False, None)])
    db = Restaurant(spark, tables={"employees": employees, "guest_orders": served, "shift_assignments": assignments,
                                   "dining_tables": tables})
    _, nxt = delete_with_cascade(db, "employees", spark.createDataFrame([(1,), (2,), (9,)], "id long"))
    assert set(by_id(nxt["employees"], "status")) == {1, 3}
    assert by_id(nxt["shift_assignments"], "employee_id") == {1: 1, 3: 3}

    # Table 2 is asked to become both 6 and 7, so it stays what it is.
    moves = spark.createDataFrame([(1, 5), (2, 6), (2, 7)], "old_id long, new_id long")
    report, nxt = rekey_with_cascade(db, "dining_tables", moves)
    assert {r["new_id"]: r["accepted"] for r in report.collect()} == {5: True, 6: False, 7: False}
    assert by_id(nxt["dining_tables"], "table_number") == {5: 1, 2: 2}
    assert by_id(nxt["guest_orders"], "table_id") == {10: 5, 11: 2}


def test_next_dishes_and_recipes_after_new_dishes(spark):
    ingredients = table(spark, "ingredients", [
        (1, "beet", "kg", D("5"), date(2026, 5, 1), date(2026, 6, 1), D("40.00")),
        (2, "cream", "l", D("2"), date(2026, 5, 1), date(2026, 6, 1), D("150.00"))])
    dishes = table(spark, "dishes", [(7, "tea", "cup", D("1.00"), D("5.00"), D("10.00"))])
    recipes = table(spark, "recipes", [(30, 7, 1, D("0.010"))])
    requests = spark.createDataFrame(
        [(1, "beet soup", "bowl", D("0.50")), (2, "tea", "cup", D("1.00")), (3, "beet soup", "pot", D("1.00")),
         (4, "air", "cup", D("1.00")), (5, "cream", "cup", D("2.00")), (6, "free soup", "bowl", None)],
        "seq long, dish_name string, unit string, markup decimal(6,2)")
    # Of the two amounts of beet the later one counts; ingredient 9 doesn't exist.
    lines = spark.createDataFrame(
        [(1, 1, 1, D("9.000")), (1, 2, 2, D("0.100")), (1, 3, 1, D("0.250")), (2, 1, 1, D("1.000")), (3, 1, 1, D("1.000")),
         (4, 1, 9, D("1.000")), (5, 1, 2, D("0.333")), (5, 2, 1, D("0.000")), (6, 1, 1, D("1.000"))],
        "seq long, line_seq long, ingredient_id long, amount decimal(10,3)")
    report, new_dishes, new_recipes = menu.create_dishes(requests, lines, dishes, recipes, ingredients)
    assert {r["seq"]: (r["dish_id"], r["reason"]) for r in report.collect()} == {
        1: (8, None), 2: (None, "name_taken"), 3: (None, "name_taken"), 4: (None, "no_ingredients"), 5: (9, None),
        6: (None, "bad_markup")}
    assert new_dishes.columns == dishes.columns and new_recipes.columns == recipes.columns
    assert sorted(tuple(r) for r in new_dishes.collect()) == [
        (8, "beet soup", "bowl", D("0.50"), D("25.00"), D("37.50")), (9, "cream", "cup", D("2.00"), D("49.95"), D("149.85"))]
    assert sorted(tuple(r) for r in new_recipes.collect()) == [
        (31, 8, 2, D("0.100")), (32, 8, 1, D("0.250")), (33, 9, 2, D("0.333"))]
