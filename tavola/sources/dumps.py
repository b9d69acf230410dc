"""Lines of a tab-separated text dump: written from tables, decoded and checked against a table's schema.

A tab separates fields and ``\\N`` alone is NULL. Inside other fields ``\\t``,
``\\n``, ``\\r`` and ``\\\\`` stand for a tab, line feed, carriage return and
backslash. Text is kept character for character; an empty field is empty text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.columns import first_reason
from tavola.schemas import SCHEMAS


def decoded_fields(line: Column) -> Column:
    """The fields of a dump line as text, NULL where the dump says NULL."""

    def decoded(field: Column) -> Column:
        # Escapes are read from left to right, and only an escaped backslash ends in one. So the parts
        # between escaped backslashes hold whole escapes.
        parts = F.transform(F.split(field, r"\\\\", -1), lambda part: reduce(
            lambda text, escape: F.replace(text, F.lit(escape[0]), F.lit(escape[1])),
            [("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")], part))
        return F.when(field != "\\N", F.array_join(parts, "\\"))

    return F.transform(F.split(line, "\t", -1), decoded)


def is_valid(value: Column, dtype: T.DataType) -> Column:
    """Whether a decoded field is NULL or a value of ``dtype`` as dumps write it."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, T.BooleanType):
        return value.isNull() | value.isin("t", "f")
    if isinstance(dtype, T.DecimalType):
        form = rf"-?[0-9]+(\.[0-9]{{1,{dtype.scale}}})?"
    elif isinstance(dtype, T.DateType):
        form = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    elif isinstance(dtype, T.TimestampNTZType):
        form = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    else:
        form = "-?[0-9]+"
    return value.isNull() | (value.rlike(rf"\A{form}\z") & value.try_cast(dtype).isNotNull())


def parsed_lines(lines: DataFrame, tables: tuple[str, ...]) -> DataFrame:
    """Add ``fields`` and ``reason`` to rows of ``table_name, line``.

    ``reason`` is NULL for a line that can be loaded, else the first that
    holds of ``unknown_table``, ``field_count`` and ``bad_value``.
    """
    fields = F.col("fields")
    columns, valid = F.lit(None).cast("int"), F.lit(True)
    for table in tables:
        own = F.col("table_name") == table
        schema = SCHEMAS[table].fields
        columns = F.when(own, len(schema)).otherwise(columns)
        valid = F.when(own, reduce(and_, [is_valid(F.get(fields, F.lit(i)), column.dataType)
                                          for i, column in enumerate(schema)])).otherwise(valid)
    return lines.withColumn("fields", decoded_fields(F.col("line"))).withColumn("reason", first_reason(
        (~F.coalesce(F.col("table_name").isin(*tables), F.lit(False)), "unknown_table"),
        (F.coalesce(F.size(fields), F.lit(0)) != columns, "field_count"),
        (~valid, "bad_value")))


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The loadable lines of ``table`` with its declared columns."""
    return parsed.where((F.col("table_name") == table) & F.col("reason").isNull()).select(*[
        F.get("fields", F.lit(i)).cast(column.dataType).alias(column.name)
        for i, column in enumerate(SCHEMAS[table].fields)])


def dump_line(table: str) -> Column:
    """A row of ``table`` as a dump line, which ``parsed_lines`` reads back to the same values."""

    def encoded(column: T.StructField) -> Column:
        value = F.col(column.name)
        if isinstance(column.dataType, T.BooleanType):
            text = F.when(value, "t").when(~value, "f")
        elif isinstance(column.dataType, T.StringType):
            # The backslash first, as the other escapes add some.
            text = reduce(lambda x, escape: F.replace(x, F.lit(escape[0]), F.lit(escape[1])),
                          [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")], value)
        else:
            text = value.cast("string")
        return F.coalesce(text, F.lit("\\N"))

    return F.concat_ws("\t", *[encoded(column) for column in SCHEMAS[table].fields])
