"""Typed readers for the restaurant tables.

``load_table`` reads one table with its declared schema, from Parquet or
from tab-separated text with ``\\N`` for NULL and ``t``/``f`` booleans (the
layout of a database text dump). ``Restaurant`` gives lazy, typed access to
all tables of one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.schemas import PHOTO_SCHEMA, SCHEMAS, SIDE_SCHEMAS
from tavola.sources.dumps import parsed_lines, typed_rows


def load_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read ``table`` from ``path`` with its declared schema.

    ``fmt`` is ``parquet`` or ``tsv``. A text line that can't be read fails the
    query with its reason; ``tavola.plans.jobs.restore_dump`` sets such lines
    aside instead. Text is never trimmed.
    """
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS.get(table) or SIDE_SCHEMAS[table]).parquet(path)
    if fmt == "tsv":
        lines = spark.read.text(path, lineSep="\n").select(F.lit(table).alias("table_name"), F.col("value").alias("line"))
        parsed = parsed_lines(lines, (table,))
        refused = F.raise_error(F.concat("reason", F.lit(f" in a line of {table}: "), "line")).cast("boolean")
        return typed_rows(parsed.where(F.when(F.col("reason").isNull(), True).otherwise(refused)), table)
    raise ValueError(f"unknown format {fmt!r}")


class Restaurant:
    """All restaurant tables of one folder, read lazily with their schemas.

    ``Restaurant(spark, folder).guest_orders`` is the typed ``guest_orders``
    table. A table can be replaced with ``with_tables`` to run an operator on
    a changed snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(name)
            if name == "employee_photos":
                self._tables[name] = self.spark.read.schema(PHOTO_SCHEMA).parquet(
                    f"{self.folder}/{name}.parquet")
            else:
                self._tables[name] = load_table(self.spark, f"{self.folder}/{name}.parquet", name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or (name not in SCHEMAS and name != "employee_photos"):
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **tables: DataFrame) -> "Restaurant":
        merged = dict(self._tables)
        merged.update(tables)
        return Restaurant(self.spark, self.folder, merged)
