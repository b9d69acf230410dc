"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tavola job relies on: adaptive execution (runtime
# coalescing, skew-join splitting and broadcast conversion from measured
# shuffle sizes), UTC for all time arithmetic, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_CONF = "spark.tavola.output.dir"

# Rows that ``spread`` gives a task, at most on average.
ROWS_PER_TASK = 500_000


def build_session(master: str | None = None, app_name: str = "tavola",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in settings.items():
        if not key.startswith("spark.ui") and key != "spark.master":
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Only a local session without one gets
    a fresh scratch folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tavola-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables.

    ``spark.tavola.output.dir`` when set, otherwise a ``tavola`` folder in the
    shared checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/tavola"


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable output folder of one job, so that a rerun replaces its output.

    With ``source``, the folder is also keyed by the input location, so
    runs over different inputs never share state.
    """
    if source is None:
        return f"{output_root(spark)}/{job}"
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/src={tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can use; other errors surface."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and return the stored copy.

    Used where a result is read several times or must stay identical
    across reads (new ids, settlement rounds): it cuts the lineage, so a
    lost executor recomputes from the stored copy, not from the start.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal ``df`` out by ``keys`` to as many tasks as its number of rows needs.

    Joins and groups on the same keys then run in these tasks, so the memory
    that one of them takes doesn't grow with the table. A semi or anti join is
    no use here, as Spark moves it before the dealing out.
    """
    # With fewer than the session's usual number, Spark would shuffle the rows again for a join.
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(usual, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
