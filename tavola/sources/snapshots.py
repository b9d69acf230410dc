"""Versioned table snapshots with an append-only publish log.

Parquet files cannot be updated in place, so a job that changes tables
writes each next table under a new version folder and only then appends
the version to the ``_published`` log. Readers take the latest published
version, so they see either all tables of a run or none of them: a run
that dies half way leaves an unpublished folder that nobody reads, and
rerunning a version (the same batch id) rewrites the same folder.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import ts
from tavola.session import path_exists


def new_version() -> str:
    """A sortable version name from the wall clock."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + f"-{time.monotonic_ns() % 1000:03d}"


class SnapshotStore:
    """The versions under ``root``; ``query`` is the stream that publishes them, if one does."""

    def __init__(self, spark: SparkSession, root: str):
        self.query = None
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: str, name: str) -> str:
        return f"{self.root}/v={version}/{name}"

    def publish(self, tables: dict[str, DataFrame], version: str | None = None) -> str:
        """Write every table of ``tables`` under ``version``, then publish it."""
        version = version or new_version()
        for name, df in tables.items():
            self.stage(version, name, df)
        self.commit(version, list(tables))
        return version

    def stage(self, version: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an unpublished version and return it as written."""
        df.write.mode("overwrite").parquet(self.path(version, name))
        return self.spark.read.parquet(self.path(version, name))

    def commit(self, version: str, names: list[str]) -> None:
        """Publish a version whose tables are all staged."""
        log = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(",".join(sorted(names))).alias("tables"),
                                         ts(datetime.now(timezone.utc).replace(tzinfo=None)).alias("published_at"))
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_published")

    def versions(self) -> list[str]:
        if not path_exists(self.spark, f"{self.root}/_published"):
            return []
        rows = self.spark.read.parquet(f"{self.root}/_published").select("version").distinct().collect()
        return sorted(r["version"] for r in rows)

    def latest(self, before: str | None = None) -> str | None:
        """The newest published version, or the newest one older than ``before``."""
        v = [x for x in self.versions() if before is None or x < before]
        return v[-1] if v else None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(self.path(version, name))
