"""Inserts: column defaults and dense id numbering after the last id.

Every insert in the library goes through ``append_rows``: it numbers the
new rows after the largest existing id (or a given high-water mark, since
ids are never reused) in the order of a sequence column, fills the columns
the request leaves out with the table's defaults, and returns the new rows
in the table's column order.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import ts
from tavola.functions.ids import max_id, number_rows
from tavola.schemas import ACTIVE, CREATED, SCHEMAS, key_column

CLOCK = object()  # marks a default that is the insert's clock time

# Column defaults per table; any other column left out of an insert is NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "dishes": {"cost": Decimal("0.00")},
    "employees": {"hours": 0, "status": ACTIVE},
    "ingredients": {"stock": Decimal("0.000")},
    "guest_orders": {"status": CREATED, "total": Decimal("0.00"), "created_at": CLOCK},
    "dining_tables": {"reserved": False},
}


def default_columns(table: str, rows: DataFrame, as_of: datetime | None) -> list:
    """Columns of ``table`` taken from ``rows``, defaults filling the missing ones."""
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        value = DEFAULTS.get(table, {}).get(field.name)
        if value is CLOCK:
            if as_of is None:
                raise ValueError(f"{table}.{field.name} defaults to the clock: pass as_of")
            col = ts(as_of)
        elif value is None:
            col = F.lit(None)
        else:
            col = F.lit(value)
        cols.append(col.cast(field.dataType).alias(field.name))
    return cols


def with_defaults(table: str, rows: DataFrame, as_of: datetime | None) -> DataFrame:
    """``rows`` with every column of ``table``, defaults filling the missing ones."""
    return rows.select(*default_columns(table, rows, as_of))


def append_rows(table: str, existing: DataFrame, inserts: DataFrame, seq: str,
                as_of: datetime | None = None, high_water: int | None = None,
                tie_breakers: list | None = None) -> DataFrame:
    """New rows for ``table``: ids after the last id in ``seq`` order, defaults filled.

    ``inserts`` holds the columns being given plus ``seq``. Returns the new
    rows in table column order followed by ``seq``; drop ``seq`` and append
    them with ``unionByName``.
    """
    key = key_column(table)
    start = max(max_id(existing, key), high_water or 0)
    given = inserts.drop(key) if key in inserts.columns else inserts
    numbered = number_rows(given, seq, start, key, tie_breakers)
    extra = [] if seq in SCHEMAS[table].fieldNames() else [F.col(seq)]
    return numbered.select(*default_columns(table, numbered, as_of), *extra)
