"""Repair of the coming roster: shifts of missing or double-booked staff go to free colleagues.

Both steps read shifts in the order of their start and remember little. To find
double bookings, the end of an employee's last kept shift is enough. To find a free
colleague, each one's last end and next start are, so a task's memory depends on the
staff of a position and not on the length of the roster.

A position with very many employees is cut into teams. Each open shift is first
offered to one team and, while nobody there is free, to the next one.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.columns import day, wall_micros
from tavola.schemas import ACTIVE
from tavola.session import materialize

#: Employees of a position that one task looks through for a free one.
TEAM_SIZE = 20_000
#: Before the first and after the last shift.
NEVER, ALWAYS = -(1 << 62), 1 << 62


class Repair(NamedTuple):
    """A row for each assignment checked, the next assignments, and the shifts that stay short of staff."""

    report: DataFrame
    assignments: DataFrame
    short: DataFrame


def _first_come(pairs: DataFrame) -> DataFrame:
    """Add ``kept``: whether the employee is active and no earlier kept shift overlaps this one."""

    def check(batches):
        employee, busy_until = None, NEVER
        for batch in batches:
            kept = []
            for who, active, start, end in zip(*(batch.column(c).to_pylist() for c in (
                    "old_employee_id", "active", "start", "end"))):
                if who != employee:
                    employee, busy_until = who, NEVER
                kept.append(active and start >= busy_until)
                if kept[-1]:
                    busy_until = end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kept, pa.bool_())], names=[*batch.schema.names, "kept"])

    return (pairs.repartition("old_employee_id").sortWithinPartitions("old_employee_id", "start", "shift_id")
            .mapInArrow(check, pairs.withColumn("kept", F.lit(True)).schema))


def _offer(vacant: DataFrame, staff: DataFrame, busy: DataFrame, teams: int) -> DataFrame:
    """``vacant`` with the ``employee_id`` of a free member of the team that it names, or NULL.

    Of several, the one who has rested longest takes the shift. ``staff`` has
    ``employee_id, position_id``, and ``busy`` their shifts: ``employee_id, start, end``.
    """
    shifts = busy.unionByName(staff.select("employee_id", F.lit(NEVER).alias("start"), F.lit(NEVER).alias("end")))
    later = F.lead("start", 1, ALWAYS).over(Window.partitionBy("employee_id").orderBy("start"))
    members = shifts.withColumn("next", later).join(staff, "employee_id").withColumn(
        "team", F.pmod(F.xxhash64("employee_id"), F.lit(teams)).cast("int"))

    def fill(batches):
        group = None
        for batch in batches:
            taken = []
            columns = (batch.column(c).to_pylist() for c in ("position_id", "team", "shift_id", "employee_id", "start", "end", "next"))
            for position, team, shift, employee, start, end, following in zip(*columns):
                if (position, team) != group:
                    group, place, starts = (position, team), {}, []
                if start == NEVER:  # all members come first, each with the start of their first shift
                    place[employee] = len(place)
                    starts.append(following)
                    until = None
                elif place:
                    if until is None:
                        names, until, then = [*place], np.full(len(place), NEVER), np.array(starts)
                    if shift is None:
                        until[place[employee]], then[place[employee]] = end, following
                    else:
                        rested = np.where((until <= start) & (then >= end), until, ALWAYS)
                        at = rested.argmin()
                        if rested[at] < ALWAYS:
                            employee, until[at] = names[at], end
                taken.append(employee)
            at = batch.schema.get_field_index("employee_id")
            filled = batch.set_column(at, batch.schema.field(at), pa.array(taken, pa.int64()))
            yield filled.filter(filled.column("shift_id").is_valid())

    rows = vacant.withColumn("employee_id", F.lit(None).cast("long")).unionByName(members, allowMissingColumns=True)
    return (rows.repartition("position_id", "team")
            .sortWithinPartitions("position_id", "team", "start", F.col("shift_id").asc_nulls_first(), "employee_id", "old_employee_id")
            .mapInArrow(fill, rows.schema).drop("next"))


def repair_roster(assignments: DataFrame, shifts: DataFrame, employees: DataFrame, after: date,
                  team_size: int = TEAM_SIZE) -> Repair:
    """Check who is assigned to the shifts after the day ``after`` and replace those who can't work.

    An employee's shifts are kept in the order of their start, then id, unless
    the employee isn't active or an earlier kept shift overlaps. Shifts that only touch
    don't overlap. Any other shift goes to an active colleague in the same position who is free. It
    stays open only if there is none, or if the employee isn't known.

    ``report`` has ``shift_id, old_employee_id, kept, new_employee_id`` for each
    distinct pair. ``assignments`` are the next ones: each pair has one row, with its smallest
    ``assignment_id``, and rows of past, unknown or invalid shifts stay as they are. Rows of
    coming shifts without an employee are left out. ``short`` has ``shift_id, position_id,
    missing``, with a NULL position for unknown employees.
    """
    coming = shifts.filter((F.col("shift_date") > day(after)) & (F.col("ends_at") > F.col("starts_at"))).select(
        "shift_id", wall_micros("starts_at").alias("start"), wall_micros("ends_at").alias("end"))
    known = employees.select(F.col("employee_id").alias("old_employee_id"), "position_id",
                             F.col("status").eqNullSafe(ACTIVE).alias("is_active"))
    pairs = (assignments.filter(F.col("employee_id").isNotNull())
             .groupBy("shift_id", F.col("employee_id").alias("old_employee_id"))
             .agg(F.min("assignment_id").alias("assignment_id"))
             .join(coming, "shift_id").join(known, "old_employee_id", "left")
             .withColumn("active", F.coalesce("is_active", F.lit(False))).drop("is_active"))
    checked = materialize(_first_come(pairs))

    staff = employees.filter(F.col("status") == ACTIVE).select("employee_id", "position_id")
    largest = staff.groupBy("position_id").count().agg(F.max("count")).first()[0] or 0
    teams = -(-largest // team_size) or 1
    busy = checked.filter("kept").select(F.col("old_employee_id").alias("employee_id"), "start", "end")
    vacant = checked.filter(~F.col("kept") & F.col("position_id").isNotNull()).select(
        "shift_id", "old_employee_id", "position_id", "start", "end",
        F.pmod(F.xxhash64("shift_id", "old_employee_id"), F.lit(teams)).cast("int").alias("team"))
    found = []
    for turn in range(teams):
        if turn and vacant.isEmpty():
            break
        offered = materialize(_offer(vacant, staff, busy, teams))
        found.append(offered.filter(F.col("employee_id").isNotNull()))
        busy = busy.unionByName(found[-1].select("employee_id", "start", "end"))
        vacant = offered.filter(F.col("employee_id").isNull()).drop("employee_id").withColumn(
            "team", (F.col("team") + 1) % F.lit(teams))
    taken_over = reduce(DataFrame.unionByName, found).select("shift_id", "old_employee_id", "employee_id")

    repaired = materialize(checked.join(taken_over, ["shift_id", "old_employee_id"], "left").withColumn(
        "new_employee_id", F.when(F.col("kept"), F.col("old_employee_id")).otherwise(F.col("employee_id"))))
    others = assignments.join(coming.select("shift_id"), "shift_id", "left_anti").select(assignments.columns)
    staffed = repaired.filter(F.col("new_employee_id").isNotNull()).select(
        "assignment_id", F.col("new_employee_id").alias("employee_id"), "shift_id")
    short = repaired.filter(F.col("new_employee_id").isNull()).groupBy("shift_id", "position_id").agg(
        F.count("*").alias("missing"))
    return Repair(repaired.select("shift_id", "old_employee_id", "kept", "new_employee_id"), others.unionByName(staffed), short)
