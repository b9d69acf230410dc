"""Table schemas and the business rules that go with them.

Every table has an explicit ``StructType``; nothing is inferred. The rule
constants (status sets, job titles, text limits, keys) live here so that the
operators, the integrity checks and the ingest job share one definition.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(10, 3)
MARKUP = T.DecimalType(5, 2)
SUM_MONEY = T.DecimalType(18, 2)
DEMAND = T.DecimalType(28, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "positions": _schema(
        ("position_id", T.LongType()), ("title", T.StringType()), ("salary", MONEY)),
    "employees": _schema(
        ("employee_id", T.LongType()), ("full_name", T.StringType()),
        ("position_id", T.LongType()), ("birth_date", T.DateType()),
        ("phone", T.StringType()), ("hours", T.IntegerType()),
        ("status", T.StringType()), ("login", T.StringType())),
    "dining_tables": _schema(
        ("table_id", T.LongType()), ("table_number", T.IntegerType()),
        ("seats", T.IntegerType()), ("reserved", T.BooleanType()),
        ("reserved_for", T.TimestampNTZType())),
    "ingredients": _schema(
        ("ingredient_id", T.LongType()), ("ingredient_name", T.StringType()),
        ("unit", T.StringType()), ("stock", AMOUNT), ("delivered_on", T.DateType()),
        ("expires_on", T.DateType()), ("purchase_price", MONEY)),
    "dishes": _schema(
        ("dish_id", T.LongType()), ("dish_name", T.StringType()), ("unit", T.StringType()),
        ("markup", MARKUP), ("cost", MONEY), ("price", MONEY)),
    "recipes": _schema(
        ("recipe_id", T.LongType()), ("dish_id", T.LongType()),
        ("ingredient_id", T.LongType()), ("amount", AMOUNT)),
    "guest_orders": _schema(
        ("order_id", T.LongType()), ("table_id", T.LongType()), ("waiter_id", T.LongType()),
        ("cook_id", T.LongType()), ("status", T.StringType()), ("total", MONEY),
        ("closed_at", T.TimestampNTZType()), ("created_at", T.TimestampNTZType())),
    "order_items": _schema(
        ("item_id", T.LongType()), ("order_id", T.LongType()), ("dish_id", T.LongType()),
        ("quantity", T.IntegerType()), ("line_total", MONEY)),
    "shifts": _schema(
        ("shift_id", T.LongType()), ("shift_date", T.DateType()),
        ("starts_at", T.TimestampNTZType()), ("ends_at", T.TimestampNTZType())),
    "shift_assignments": _schema(
        ("assignment_id", T.LongType()), ("employee_id", T.LongType()),
        ("shift_id", T.LongType())),
    "order_events": _schema(
        ("event_id", T.LongType()), ("order_id", T.LongType()),
        ("new_status", T.StringType()), ("event_at", T.TimestampNTZType())),
    "menu_changes": _schema(
        ("change_id", T.LongType()), ("changed_at", T.TimestampNTZType()),
        ("op", T.StringType()), ("ingredient_id", T.LongType()),
        ("purchase_price", MONEY), ("recipe_id", T.LongType()),
        ("dish_id", T.LongType()), ("amount", AMOUNT)),
}

# Logs and dumps that arrive beside the tables.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "kitchen_timings": _schema(("order_id", T.LongType()), ("cook_seconds", T.IntegerType())),
    "shift_closings": _schema(
        ("closing_id", T.LongType()), ("shift_id", T.LongType()), ("closed_at", T.TimestampNTZType())),
    "service_requests": _schema(
        ("request_id", T.LongType()), ("cart_id", T.LongType()), ("action", T.StringType()),
        ("table_id", T.LongType()), ("employee_id", T.LongType()), ("dish_id", T.LongType()),
        ("quantity", T.IntegerType()), ("requested_at", T.TimestampNTZType())),
    "dump_lines": _schema(("line_no", T.LongType()), ("table_name", T.StringType()), ("line", T.StringType())),
}

PHOTO_SCHEMA = _schema(("employee_id", T.LongType()), ("photo", T.BinaryType()))

# Tables with a primary key (the first column) and the change feeds, whose
# first column identifies a delivery that may arrive more than once.
CORE_TABLES = (
    "positions", "employees", "dining_tables", "ingredients", "dishes", "recipes",
    "guest_orders", "order_items", "shifts", "shift_assignments",
)
FEED_TABLES = ("order_events", "menu_changes")


def key_column(table: str) -> str:
    """The first column, which is the table's id."""
    return SCHEMAS[table].fields[0].name


# Columns that must never be NULL, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "positions": ("position_id", "salary", "title"),
    "employees": ("employee_id", "full_name", "login", "phone", "position_id"),
    "dining_tables": ("table_id",),
    "ingredients": ("delivered_on", "expires_on", "ingredient_id", "ingredient_name",
                    "purchase_price", "unit"),
    "dishes": ("cost", "dish_id", "dish_name", "price", "unit"),
    "recipes": ("dish_id", "ingredient_id", "recipe_id"),
    "guest_orders": ("order_id", "table_id", "waiter_id"),
    "order_items": ("dish_id", "item_id", "order_id"),
    "shifts": ("ends_at", "shift_date", "shift_id", "starts_at"),
    "shift_assignments": ("assignment_id", "employee_id", "shift_id"),
    "order_events": ("event_at", "event_id", "order_id"),
    "menu_changes": ("change_id", "changed_at", "op"),
}

# Maximum text lengths in characters, per table and column.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "positions": {"title": 64},
    "dishes": {"dish_name": 64, "unit": 16},
    "ingredients": {"ingredient_name": 64, "unit": 16},
    "employees": {"full_name": 120, "phone": 32, "status": 10},
    "guest_orders": {"status": 20},
}

# Unique keys besides the primary keys: (table, column).
UNIQUE_KEYS: tuple[tuple[str, str], ...] = (
    ("dishes", "dish_name"),
    ("employees", "phone"),
    ("employees", "login"),
    ("ingredients", "ingredient_name"),
    ("positions", "title"),
)

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("employees", "position_id", "positions", "position_id"),
    ("recipes", "dish_id", "dishes", "dish_id"),
    ("recipes", "ingredient_id", "ingredients", "ingredient_id"),
    ("guest_orders", "table_id", "dining_tables", "table_id"),
    ("guest_orders", "waiter_id", "employees", "employee_id"),
    ("guest_orders", "cook_id", "employees", "employee_id"),
    ("order_items", "order_id", "guest_orders", "order_id"),
    ("order_items", "dish_id", "dishes", "dish_id"),
    ("shift_assignments", "employee_id", "employees", "employee_id"),
    ("shift_assignments", "shift_id", "shifts", "shift_id"),
)

# Order statuses, in the order an order moves through them.
CREATED, COOKING, READY = "created", "cooking", "ready"
ORDER_STATUSES = (CREATED, COOKING, READY)
OPEN_STATUSES = (CREATED, COOKING)

# Employee statuses.
ACTIVE, DISMISSED = "active", "dismissed"
EMPLOYEE_STATUSES = (ACTIVE, DISMISSED)

# Position titles that make up each application role.
WAITER_TITLE = "waiter"
KITCHEN_TITLES = ("cook", "chef", "sous-chef", "cook's assistant")
ADMIN_TITLES = ("hall manager", "administrator")

# Pay is quoted for this many hours a period.
NORM_HOURS = 160
# Staff must be at least this many calendar years old.
MIN_AGE_YEARS = 18

# The business clock of the extracts: the moment the snapshot was taken.
AS_OF = datetime(2026, 5, 17, 22, 30, 43)
AS_OF_DATE = date(2026, 5, 17)
