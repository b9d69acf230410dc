"""The repaired roster keeps its promises, whether a position is one team or several."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tavola.operators.roster import repair_roster
from tavola.schemas import SCHEMAS
from tavola.sources.tables import Restaurant

TODAY = date(2026, 5, 17)


def overlaps(a, b):
    return a.starts_at < b.ends_at and b.starts_at < a.ends_at


def check(repair, assignments, shifts, employees):
    """Replay what is kept one pair at a time, then look for conflicts and for free colleagues that were passed over."""
    coming = {s.shift_id: s for s in shifts.collect() if s.shift_date > TODAY and s.ends_at > s.starts_at}
    staff = {e.employee_id: e for e in employees.collect()}
    before = assignments.collect()
    pairs = {(a.shift_id, a.employee_id) for a in before if a.shift_id in coming and a.employee_id is not None}
    report = {(r.shift_id, r.old_employee_id): r for r in repair.report.collect()}
    assert report.keys() == pairs and repair.report.count() == len(pairs)

    held: dict = {}
    for shift, who in sorted(pairs, key=lambda p: (coming[p[0]].starts_at, p[0])):
        fits = who in staff and staff[who].status == "active" and not any(
            overlaps(coming[shift], coming[other]) for other in held.get(who, []))
        assert report[shift, who].kept == fits
        if fits:
            held.setdefault(who, []).append(shift)
            assert report[shift, who].new_employee_id == who

    final: dict = {}
    for (shift, _), r in report.items():
        if r.new_employee_id is not None:
            final.setdefault(r.new_employee_id, []).append(shift)
    for mine in final.values():
        mine.sort(key=lambda s: coming[s].starts_at)
        assert not any(overlaps(coming[a], coming[b]) for a, b in zip(mine, mine[1:]))
    for (shift, who), r in report.items():
        if r.new_employee_id is not None:
            assert staff[r.new_employee_id].status == "active"
            assert staff[r.new_employee_id].position_id == staff[who].position_id
        elif who in staff:
            for e in staff.values():
                if e.status == "active" and e.position_id == staff[who].position_id:
                    assert any(overlaps(coming[shift], coming[s]) for s in final.get(e.employee_id, []))

    after = repair.assignments.collect()
    untouched = [a for a in before if a.shift_id not in coming]
    assert sorted(map(str, untouched)) == sorted(str(a) for a in after if a.shift_id not in coming)
    assert sorted((a.shift_id, a.employee_id) for a in after if a.shift_id in coming) == sorted(
        (s, who) for who, mine in final.items() for s in mine)
    missing = sum(r.new_employee_id is None for r in report.values())
    assert sum(r.missing for r in repair.short.collect()) == missing
    return report


@pytest.mark.parametrize("team_size", [1000, 3])
def test_crowded_roster(spark, team_size):
    start = datetime(2026, 5, 18, 8)
    shifts = [(i, (start + timedelta(hours=3 * i)).date(), start + timedelta(hours=3 * i),
               start + timedelta(hours=3 * i + 3 + i % 4)) for i in range(40)]
    shifts += [(90, TODAY, start - timedelta(days=1), start), (91, start.date(), start, start)]  # past, and without length
    people = [(i, f"Person {i}", f"p{i}", f"p{i}", 1 + i % 2, "dismissed" if i % 5 == 0 else "active") for i in range(1, 17)]
    # Three rows for each shift and more for some; 77 isn't on the staff, and every tenth row comes twice.
    given = [(s, 1 + (s * 7 + k * k) % 16) for s in range(40) for k in range(3 + 5 * (s % 9 == 0))]
    given += given[::10] + [(5, 77), (90, 5), (90, 5), (91, 5), (1234, 2), (6, None)]
    fields = SCHEMAS["employees"].fieldNames()
    named = ("employee_id", "full_name", "login", "phone", "position_id", "status")
    employees = spark.createDataFrame([tuple(dict(zip(named, p)).get(f) for f in fields) for p in people], SCHEMAS["employees"])
    assignments = spark.createDataFrame([(i, who, s) for i, (s, who) in enumerate(given)], SCHEMAS["shift_assignments"])
    shifts = spark.createDataFrame(shifts, SCHEMAS["shifts"])
    report = check(repair_roster(assignments, shifts, employees, TODAY, team_size), assignments, shifts, employees)
    assert any(r.new_employee_id is None for r in report.values())
    assert any(not r.kept and r.new_employee_id is not None for r in report.values())


def test_restaurant_tables(spark, sf_small):
    db = Restaurant(spark, sf_small)
    check(repair_roster(db.shift_assignments, db.shifts, db.employees, TODAY), db.shift_assignments, db.shifts, db.employees)


def test_nobody_is_assigned(spark, sf_small):
    db = Restaurant(spark, sf_small)
    repair = repair_roster(db.shift_assignments.limit(0), db.shifts, db.employees, TODAY)
    assert repair.report.isEmpty() and repair.assignments.isEmpty() and repair.short.isEmpty()
