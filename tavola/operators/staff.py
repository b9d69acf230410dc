"""Staff, shifts and payroll.

Pay is the position's salary (quoted for a 160-hour norm) scaled by hours
worked, exact, then rounded half to even to cents; there is no overtime
rate or cap. A shift's hours are its length rounded half up to whole hours
from exact microseconds.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import contains_text, day, half_even, rounded_hours, ts
from tavola.functions.ids import rank_rows
from tavola.schemas import ACTIVE, ADMIN_TITLES, KITCHEN_TITLES, NORM_HOURS, WAITER_TITLE
from tavola.session import materialize


def hourly_share(norm_hours: int = NORM_HOURS) -> F.Column:
    """One hour's share of the salary norm (1/160 = 0.00625), as an exact decimal."""
    share = Decimal(1) / Decimal(norm_hours)
    scale = max(-share.as_tuple().exponent, 0)
    return F.lit(share).cast(f"decimal({scale + 1},{scale})")


def pay_for(salary, hours, norm_hours: int = NORM_HOURS) -> F.Column:
    """salary x hours / norm, exact, rounded half to even to cents.

    The norm must make 1/norm a finite decimal (160, 168, 200, ...), so the
    product stays exact.
    """
    exact = salary * hours.cast("decimal(20,0)") * hourly_share(norm_hours)
    return half_even(exact, 2, "decimal(18,2)")


def payroll(employees: DataFrame, positions: DataFrame, norm_hours: int = NORM_HOURS) -> DataFrame:
    """Pay for active staff with known hours and a known position."""
    staff = employees.filter((F.col("status") == ACTIVE) & F.col("hours").isNotNull())
    j = staff.select("employee_id", "full_name", "position_id", "hours").join(
        positions.select("position_id", "salary"), "position_id")
    return j.select("employee_id", "full_name", "salary", "hours",
                    pay_for(F.col("salary"), F.col("hours"), norm_hours).alias("pay"))


def role_of(title) -> F.Column:
    return (F.when(title.isin(*ADMIN_TITLES), F.lit("admin"))
            .when(title.isin(*KITCHEN_TITLES), F.lit("cook"))
            .when(title == WAITER_TITLE, F.lit("waiter"))
            .otherwise(F.lit("guest")))


def staff_roles(employees: DataFrame, positions: DataFrame) -> DataFrame:
    """Application role of each active employee with a known position."""
    j = employees.filter(F.col("status") == ACTIVE).join(
        positions.select("position_id", "title"), "position_id")
    return j.select("employee_id", "full_name", "login", "title",
                    role_of(F.col("title")).alias("role"))


def employee_search(employees: DataFrame, positions: DataFrame, name: str | None = None,
                    title: str | None = None, phone: str | None = None,
                    status: str | None = None) -> DataFrame:
    """Staff search; dismissed first (status descending, NULL first), then by name.

    Name and title match anywhere ignoring case; phone is a plain
    case-sensitive pattern; % and _ are wildcards throughout.
    """
    j = employees.join(positions.select("position_id", "title"), "position_id")
    if name is not None and name.strip():
        j = j.filter(contains_text("full_name", name))
    if title is not None and title.strip():
        j = j.filter(contains_text("title", title))
    if phone is not None and phone.strip():
        j = j.filter(F.col("phone").like("%" + phone.strip() + "%"))
    if status is not None:
        j = j.filter(F.col("status") == status)
    order = [F.col("status").desc_nulls_first(), F.col("full_name").asc(),
             F.col("employee_id").asc()]
    ranked = rank_rows(j, order, "rank")
    return ranked.select("rank", "employee_id", "full_name", "title", "phone", "hours", "status")


def shift_list(shifts: DataFrame) -> DataFrame:
    """Shifts with a 'YYYY-MM-DD HH:MM–HH:MM' label (24-hour clock)."""
    label = F.concat(F.date_format("shift_date", "yyyy-MM-dd"), F.lit(" "),
                     F.date_format("starts_at", "HH:mm"), F.lit("–"),
                     F.date_format("ends_at", "HH:mm"))
    return shifts.select("shift_id", "shift_date", "starts_at", "ends_at", label.alias("label"))


def shift_roster(shifts: DataFrame, assignments: DataFrame, employees: DataFrame,
                 positions: DataFrame, shift_date: date) -> DataFrame:
    """For each shift of ``shift_date``, every active employee, flagged if assigned.

    The roster is by definition every (shift of the day, active employee)
    pair. The two tables have no key in common but the day itself; its few
    shifts are small enough for Spark to broadcast.
    """
    on_day = shifts.filter(F.col("shift_date") == day(shift_date)).select("shift_date", "shift_id").distinct()
    staff = employees.filter(F.col("status") == ACTIVE).join(
        positions.select("position_id", "title"), "position_id").select(
        "employee_id", "full_name", "title", "hours", "status", day(shift_date).alias("shift_date"))
    pairs = staff.join(on_day, "shift_date")
    flag = (assignments.join(on_day, "shift_id", "left_semi")
            .select("shift_id", "employee_id").distinct().withColumn("_a", F.lit(True)))
    out = pairs.join(flag, ["shift_id", "employee_id"], "left")
    return out.select("shift_id", "employee_id", "full_name", "title", "hours", "status",
                      F.coalesce(F.col("_a"), F.lit(False)).alias("assigned"))


def closed_shift_pairs(shifts: DataFrame, assignments: DataFrame, employees: DataFrame,
                       ends_from: datetime | None, ends_to: datetime) -> DataFrame:
    """Distinct (employee, shift) pairs of known staff on shifts ending in the period.

    The period includes both ends; each pair carries the shift's rounded hours.
    """
    closed = shifts.filter(F.col("ends_at") <= ts(ends_to))
    if ends_from is not None:
        closed = closed.filter(F.col("ends_at") >= ts(ends_from))
    closed = closed.select("shift_id", "starts_at",
                           rounded_hours("starts_at", "ends_at").alias("shift_hours"))
    pairs = assignments.select("employee_id", "shift_id").distinct()
    pairs = pairs.join(employees.select("employee_id"), "employee_id", "left_semi")
    return pairs.join(closed, "shift_id")


# Which shifts an employee's stored hours already hold.
CREDITED = "employee_id bigint, shift_id bigint"


def close_shifts(shifts: DataFrame, assignments: DataFrame, employees: DataFrame, credited: DataFrame,
                 closed_by: datetime, closed_from: datetime | None = None
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add closed shifts' rounded hours to every assigned employee, once per shift.

    ``credited`` has ``employee_id, shift_id`` of the shifts that the stored
    hours hold. They aren't added again, so the job can run on the tables it
    wrote. Returns ``(report, next_employees, next_credited)``; the report has
    ``employee_id, hours_before, added, hours_after`` of those who get hours.
    NULL hours count as 0.
    """
    pairs = materialize(closed_shift_pairs(shifts, assignments, employees, closed_from, closed_by).join(
        credited, ["employee_id", "shift_id"], "left_anti"))
    added = pairs.groupBy("employee_id").agg(F.sum("shift_hours").cast("long").alias("added"))
    j = employees.select("employee_id", F.col("hours").alias("hours_before")).join(added, "employee_id")
    report = j.select("employee_id", "hours_before", "added",
                      (F.coalesce(F.col("hours_before").cast("long"), F.lit(0)) + F.col("added"))
                      .cast("long").alias("hours_after"))
    upd = report.select("employee_id", F.col("hours_after").cast("int").alias("_h"))
    nxt = employees.join(upd, "employee_id", "left").withColumn(
        "hours", F.when(F.col("_h").isNotNull(), F.col("_h")).otherwise(F.col("hours")))
    return (report, nxt.select(*employees.columns),
            credited.unionByName(pairs.select("employee_id", "shift_id")))


def accrue_hours(shifts: DataFrame, assignments: DataFrame, employees: DataFrame,
                 closed_by: datetime, closed_from: datetime | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """``close_shifts`` on hours that hold no shift yet: ``(report, next_employees)``."""
    none = employees.sparkSession.createDataFrame([], CREDITED)
    return close_shifts(shifts, assignments, employees, none, closed_by, closed_from)[:2]


def labour_cost_vs_revenue(shifts: DataFrame, assignments: DataFrame, employees: DataFrame,
                           positions: DataFrame, monthly_revenue: DataFrame,
                           closed_by: datetime) -> DataFrame:
    """Per month: hours and labour cost of closed shifts beside ready-order revenue.

    A pair's month is that of the shift start; its cost is hours x salary /
    160, exact, and each month's cost is rounded half to even at the end.
    """
    staff = employees.select("employee_id", "position_id").join(
        positions.select("position_id", "salary"), "position_id")
    pairs = closed_shift_pairs(shifts, assignments, staff, None, closed_by).join(
        staff.select("employee_id", "salary"), "employee_id")
    cost = F.col("salary") * F.col("shift_hours").cast("decimal(20,0)") * hourly_share()
    labour = pairs.groupBy(F.year("starts_at").alias("year"), F.month("starts_at").alias("month")).agg(
        F.sum("shift_hours").cast("long").alias("labour_hours"), F.sum(cost).alias("_cost"))
    j = labour.join(monthly_revenue, ["year", "month"], "full")
    return j.select(
        "year", "month",
        F.coalesce(F.col("labour_hours"), F.lit(0)).cast("long").alias("labour_hours"),
        F.coalesce(half_even(F.col("_cost"), 2, "decimal(22,2)"),
                   F.lit(0).cast("decimal(22,2)")).alias("labour_cost"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
        .alias("revenue"))


def staff_photos(employees: DataFrame, photos: DataFrame) -> DataFrame:
    """Active staff with their photo size, or has_photo = false."""
    p = photos.select("employee_id", F.length("photo").cast("int").alias("photo_bytes"))
    j = employees.filter(F.col("status") == ACTIVE).select("employee_id", "full_name").join(
        p, "employee_id", "left")
    return j.select("employee_id", "full_name",
                    F.coalesce(F.col("photo_bytes") > 0, F.lit(False)).alias("has_photo"),
                    "photo_bytes")


def hire_employees(requests: DataFrame, employees: DataFrame, positions: DataFrame,
                   as_of: date) -> tuple[DataFrame, DataFrame]:
    """Hire staff after validation; login = phone, hours 0, status active.

    ``requests`` has ``seq, full_name, birth_date, phone, title``. Rejected,
    first reason first: ``missing`` (a field NULL or blank),
    ``unknown_title``, ``underage`` (born after ``as_of`` minus 18 calendar
    years), ``phone_taken`` (an existing phone or login, or an earlier
    accepted request's phone). Returns ``(report[seq, employee_id, reason],
    new_rows)``.
    """
    from tavola.functions.columns import first_reason, is_blank
    from tavola.operators.inserts import append_rows
    from tavola.schemas import MIN_AGE_YEARS
    from tavola.session import materialize

    pos = positions.select("title", "position_id")
    used = (employees.select(F.col("phone").alias("_p"))
            .unionByName(employees.select(F.col("login").alias("_p")))
            .filter(F.col("_p").isNotNull()).distinct().withColumn("_taken", F.lit(True)))
    r = requests.join(pos, "title", "left")
    adult_by = F.add_months(day(as_of), -12 * MIN_AGE_YEARS)
    r = r.withColumn("reason", first_reason(
        (is_blank("full_name") | F.col("birth_date").isNull() | is_blank("phone") | is_blank("title"),
         "missing"),
        (F.col("position_id").isNull(), "unknown_title"),
        (F.col("birth_date") > adult_by, "underage")))
    r = r.join(used, r["phone"] == used["_p"], "left").drop("_p")
    first = (r.filter(F.col("reason").isNull() & F.col("_taken").isNull())
             .groupBy("phone").agg(F.min("seq").alias("_first")))
    r = r.join(first, "phone", "left").withColumn("reason", F.when(
        F.col("reason").isNull() & (F.col("_taken").isNotNull() | (F.col("seq") != F.col("_first"))),
        F.lit("phone_taken")).otherwise(F.col("reason")))
    ok = r.filter(F.col("reason").isNull()).select(
        "seq", "full_name", "position_id", "birth_date", "phone", F.col("phone").alias("login"),
        F.lit(0).alias("hours"), F.lit(ACTIVE).alias("status"))
    new_rows = materialize(append_rows("employees", employees, ok, "seq"))
    report = r.select("seq", "reason").join(new_rows.select("seq", "employee_id"), "seq", "left")
    return report.select("seq", "employee_id", "reason"), new_rows.drop("seq")


def toggle_employee_status(employee_ids: DataFrame, employees: DataFrame
                           ) -> tuple[DataFrame, DataFrame]:
    """Each request toggles: active becomes dismissed, anything else active.

    An even number of requests leaves the status as it was; requests for
    unknown employees are ignored. Returns ``(report, next_employees)``;
    the report has ``employee_id, status_before, status_after, requests``.
    """
    counts = employee_ids.groupBy("employee_id").agg(F.count(F.lit(1)).alias("requests"))
    j = employees.select("employee_id", F.col("status").alias("status_before")).join(counts, "employee_id")
    flipped = F.when(F.col("status_before") == ACTIVE, F.lit("dismissed")).otherwise(F.lit(ACTIVE))
    report = j.select("employee_id", "status_before",
                      F.when(F.col("requests") % 2 == 1, flipped).otherwise(F.col("status_before"))
                      .alias("status_after"), "requests")
    upd = report.select("employee_id", F.col("status_after").alias("_s"), F.lit(True).alias("_hit"))
    nxt = employees.join(upd, "employee_id", "left").withColumn(
        "status", F.when(F.col("_hit"), F.col("_s")).otherwise(F.col("status")))
    return report, nxt.select(*employees.columns)


def set_hours(entries: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Overwrite worked hours; the last valid entry (by ``seq``) per employee wins.

    ``entries`` has ``seq, employee_id, hours``. An entry is ignored when the
    employee is unknown (``unknown_employee``) or hours are NULL or
    negative (``bad_hours``). Returns ``(new_hours, ignored, next_employees)``.
    """
    known = employees.select("employee_id", F.lit(True).alias("_k"))
    e = entries.join(known, "employee_id", "left").withColumn("reason", F.when(
        F.col("_k").isNull(), F.lit("unknown_employee")).when(
        F.col("hours").isNull() | (F.col("hours") < 0), F.lit("bad_hours")))
    ignored = e.filter(F.col("reason").isNotNull()).select("seq", "employee_id", "hours", "reason")
    latest = e.filter(F.col("reason").isNull()).groupBy("employee_id").agg(
        F.max_by("hours", "seq").cast("int").alias("hours"))
    nxt = employees.join(latest.withColumnRenamed("hours", "_h"), "employee_id", "left").withColumn(
        "hours", F.when(F.col("_h").isNotNull(), F.col("_h")).otherwise(F.col("hours")))
    return latest, ignored, nxt.select(*employees.columns)


def _at(shift_date, hhmm) -> F.Column:
    """The timestamp of ``shift_date`` at an ``H:MM`` / ``HH:MM`` text, NULL if malformed."""
    h = F.regexp_extract(hhmm, r"^\s*(\d{1,2}):(\d{2})\s*$", 1)
    m = F.regexp_extract(hhmm, r"^\s*(\d{1,2}):(\d{2})\s*$", 2)
    ok = (h != "") & (h.cast("int") <= 23) & (m.cast("int") <= 59)
    text = F.concat(F.date_format(shift_date, "yyyy-MM-dd"), F.lit(" "), F.lpad(h, 2, "0"),
                    F.lit(":"), m)
    return F.when(ok & shift_date.isNotNull(), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm")))


def create_shifts(requests: DataFrame, shifts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create shifts from a date and two ``HH:MM`` times.

    ``requests`` has ``seq, shift_date, start, end``. Rejected with
    ``bad_time`` when a time is malformed and ``not_after`` when the end is
    not later than the start (no overnight shifts; overlaps are allowed).
    Returns ``(report[seq, shift_id, starts_at, ends_at, reason], new_rows)``.
    """
    from tavola.operators.inserts import append_rows
    from tavola.session import materialize

    r = requests.withColumn("starts_at", _at(F.col("shift_date"), F.col("start"))).withColumn(
        "ends_at", _at(F.col("shift_date"), F.col("end")))
    r = r.withColumn("reason", F.when(F.col("starts_at").isNull() | F.col("ends_at").isNull(),
                                      F.lit("bad_time"))
                     .when(F.col("ends_at") <= F.col("starts_at"), F.lit("not_after")))
    ok = r.filter(F.col("reason").isNull()).select("seq", "shift_date", "starts_at", "ends_at")
    new_rows = materialize(append_rows("shifts", shifts, ok, "seq"))
    report = r.select("seq", "reason").join(
        new_rows.select("seq", "shift_id", "starts_at", "ends_at"), "seq", "left")
    return report.select("seq", "shift_id", "starts_at", "ends_at", "reason"), new_rows.drop("seq")


def toggle_assignments(requests: DataFrame, assignments: DataFrame, employees: DataFrame,
                       shifts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Toggle (employee, shift) assignments in a batch.

    Per distinct requested pair, an even number of requests changes
    nothing (``unchanged``); an odd number removes all rows of an existing
    pair (``removed``), adds one row for a missing pair of a known employee
    and shift (``added``), or is ``rejected``. Returns ``(report,
    next_assignments)``; the report has ``employee_id, shift_id, requests,
    action``.
    """
    from tavola.operators.inserts import append_rows

    pairs = requests.groupBy("employee_id", "shift_id").agg(F.count(F.lit(1)).alias("requests"))
    have = assignments.select("employee_id", "shift_id").distinct().withColumn("_have", F.lit(True))
    emp = employees.select("employee_id", F.lit(True).alias("_e"))
    sh = shifts.select("shift_id", F.lit(True).alias("_s"))
    j = (pairs.join(have, ["employee_id", "shift_id"], "left")
         .join(emp, "employee_id", "left").join(sh, "shift_id", "left"))
    action = (F.when(F.col("requests") % 2 == 0, F.lit("unchanged"))
              .when(F.col("_have").isNotNull(), F.lit("removed"))
              .when(F.col("_e").isNotNull() & F.col("_s").isNotNull(), F.lit("added"))
              .otherwise(F.lit("rejected")))
    report = j.select("employee_id", "shift_id", "requests", action.alias("action"))
    removed = report.filter(F.col("action") == "removed").select("employee_id", "shift_id")
    kept = assignments.join(removed, ["employee_id", "shift_id"], "left_anti")
    # New pairs are numbered by (employee, shift) with a range-partitioned
    # sort, so an employee with very many new pairs is still split up.
    to_add = rank_rows(report.filter(F.col("action") == "added").select("employee_id", "shift_id"),
                       [F.col("employee_id").asc(), F.col("shift_id").asc()], "_pos")
    added = append_rows("shift_assignments", assignments, to_add, "_pos").drop("_pos")
    return report, kept.unionByName(added).select(*assignments.columns)


def upsert_photos(photos: DataFrame, uploads: DataFrame) -> DataFrame:
    """Next photo table: the last upload per employee (by ``seq``) replaces any earlier photo."""
    latest = uploads.groupBy("employee_id").agg(F.max_by("photo", "seq").alias("photo"))
    return photos.join(latest.select("employee_id"), "employee_id", "left_anti").unionByName(latest)


def delete_photos(photos: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """Next photo table without the photos of the named employees."""
    return photos.join(employee_ids.select("employee_id").distinct(), "employee_id", "left_anti")
