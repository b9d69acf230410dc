"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.schemas import SUM_MONEY

# English weekday names, Sunday first, as the weekday report numbers them.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
# English month names, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
# Parts of the day: number, name and the hours of closing they cover.
DAYPARTS = ((0, "morning", 6, 11), (1, "day", 12, 17), (2, "evening", 18, 22), (3, "night", 23, 5))

MICROS_PER_HOUR = 3_600_000_000


def ts(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so no time zone touches it."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def day(value: date) -> Column:
    return F.lit(value).cast(T.DateType())


def money_sum(col: str | Column) -> Column:
    """Sum of a money column as decimal(18,2); NULLs add nothing."""
    return F.sum(col).cast(SUM_MONEY)


def zero_if_null(col: Column, dtype: T.DataType = SUM_MONEY) -> Column:
    return F.coalesce(col, F.lit(0).cast(dtype)).cast(dtype)


def half_up(col: Column, scale: int, dtype: T.DataType) -> Column:
    """Round half away from zero to ``scale`` decimals (decimal input)."""
    return F.round(col, scale).cast(dtype)


def half_even(col: Column, scale: int, dtype: T.DataType) -> Column:
    """Round half to even to ``scale`` decimals (banker's rounding)."""
    return F.bround(col, scale).cast(dtype)


def weekday_no(col: str | Column) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(col) - 1).cast("int")


def weekday_name(no: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), no + 1)


def month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month)


def month_period(year: Column, month: Column) -> Column:
    """'May       2026': the month name padded to nine characters, then the year."""
    return F.concat(F.rpad(month_name(month), 9, " "), F.lit(" "),
                    F.lpad(year.cast("string"), 4, "0"))


def daypart_no(col: str | Column) -> Column:
    h = F.hour(col)
    expr = F.when(h.between(6, 11), 0).when(h.between(12, 17), 1).when(h.between(18, 22), 2)
    return expr.otherwise(3).cast("int")


def daypart_name(no: Column) -> Column:
    return F.element_at(F.array(*[F.lit(name) for _, name, _, _ in DAYPARTS]), no + 1)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact wall-clock length of an interval in microseconds.

    Computed on the timestamps as written (``timestampdiff``), so the
    session time zone and its daylight-saving shifts play no part.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


EPOCH = datetime(1970, 1, 1)


def wall_micros(col: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp as written: an order-preserving key."""
    return micros_between(ts(EPOCH), col)


def rounded_hours(start: str | Column, end: str | Column) -> Column:
    """Interval length in whole hours, half up, from exact microseconds.

    7:59:59 gives 8, 6:30 gives 7 and 7:30:01 gives 8.
    """
    us = micros_between(start, end)
    return F.floor((us + F.lit(MICROS_PER_HOUR // 2)) / F.lit(MICROS_PER_HOUR)).cast("long")


def contains_text(col: str | Column, text: str) -> Column:
    """Case-insensitive substring search in which % and _ stay wildcards.

    The search text is trimmed and wrapped in ``%...%``. A backslash is
    taken as a literal character.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = "%" + text.strip().lower().replace("\\", "\\\\") + "%"
    return F.lower(c).like(pattern)


def all_of(predicates: list[Column]) -> Column:
    """AND of optional predicates; TRUE when there are none."""
    return reduce(lambda a, b: a & b, predicates, F.lit(True))


def first_reason(*cases: tuple[Column, str]) -> Column:
    """The reason of the first condition that holds, NULL when none does.

    A condition that is NULL counts as not holding.
    """
    expr = None
    for cond, reason in cases:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def is_blank(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.trim(c) == "")
