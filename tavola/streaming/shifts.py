"""Credit worked hours from a live feed of shift close events.

A shift closes once: of its valid closings the one with the lowest id counts,
even if it arrives later than others. The published state says which closing
counts for each shift. A batch is compared with it shift by shift: where a
lower id arrives, the shift's earlier hours are taken back and the new ones
credited. A minimum doesn't care about order or repeats, so neither do the
results, and no batch reads what earlier ones brought.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import first_reason, rounded_hours
from tavola.sources.snapshots import SnapshotStore
from tavola.sources.tables import Restaurant
from tavola.streaming.feeds import feed_stream, run_batches

CLOSED = "shift_id bigint, closing_id bigint, closed_at timestamp_ntz, hours bigint"


def _closing(table: str = "") -> Column:
    prefix = f"{table}." if table else ""
    return F.struct(*(F.col(prefix + c).alias(c) for c in ("closing_id", "closed_at", "hours")))


def apply_closings(closings: DataFrame, closed: DataFrame, shifts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next ``closed`` table and the closings that don't count, with their reason.

    ``closed`` has the closing that counts for each shift so far. Of the
    closings, one is rejected if its shift is unknown (``unknown_shift``), if
    it isn't after the shift's start (``bad_time``), or if another one of the
    shift has a lower id (``already_closed``); the last may also name a closing
    that counted until now.
    """
    c = closings.join(shifts.select("shift_id", "starts_at"), "shift_id", "left").withColumn("reason", first_reason(
        (F.col("starts_at").isNull(), "unknown_shift"), (F.col("closed_at") <= F.col("starts_at"), "bad_time")))
    valid = c.filter(F.col("reason").isNull()).withColumn("hours", rounded_hours("starts_at", "closed_at"))
    candidates = valid.select("shift_id", _closing().alias("c")).unionByName(
        closed.select("shift_id", _closing().alias("c")))
    counts = candidates.groupBy("shift_id").agg(F.min("c").alias("best"))
    late = (candidates.join(counts, "shift_id").filter(F.col("c.closing_id") > F.col("best.closing_id"))
            .select("c.closing_id", "shift_id", "c.closed_at", F.lit("already_closed").alias("reason")))
    refused = c.filter(F.col("reason").isNotNull()).select("closing_id", "shift_id", "closed_at", "reason")
    return counts.select("shift_id", "best.*"), refused.unionByName(late).distinct()


def credit_changes(before: DataFrame, after: DataFrame, assignments: DataFrame, employees: DataFrame) -> DataFrame:
    """``employee_id, added``: hours to add for each employee whose shifts are closed or closed otherwise.

    An employee whose shifts were first closed now has a row even if the
    hours are 0.
    """
    was = before.select("shift_id", F.col("hours").alias("was"))
    changed = (after.join(was, "shift_id", "left").filter(~F.col("hours").eqNullSafe(F.col("was")))
               .select("shift_id", (F.col("hours") - F.coalesce("was", F.lit(0))).alias("more")))
    staff = assignments.select("employee_id", "shift_id").distinct().join(
        employees.select("employee_id"), "employee_id", "left_semi")
    return staff.join(changed, "shift_id").groupBy("employee_id").agg(F.sum("more").alias("added"))


def shift_close_stream(spark: SparkSession, snapshot_dir: str, folder: str, out_root: str, checkpoint: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> SnapshotStore:
    """Credit each closed shift's real length to its staff; publish per batch.

    Each version holds the next ``employees`` table, ``result`` (a row for
    each known employee assigned to a closed shift: ``employee_id,
    hours_before, added, hours_after``), ``closed`` (the closing that counts
    for each shift) and ``rejected``, the closings that this batch found not to
    count. ``rejected_closings`` reads those of all batches.
    """
    store = SnapshotStore(spark, f"{out_root}/state")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        db, version = Restaurant(spark, snapshot_dir), f"{batch_id:012d}"
        last = store.latest(before=version)
        closed = store.read("closed", last) if last else spark.createDataFrame([], CLOSED)
        after, rejected = apply_closings(batch, closed, db.shifts)
        after = store.stage(version, "closed", after)
        added = credit_changes(closed, after, db.shift_assignments, db.employees)
        if last:
            added = added.unionByName(store.read("result", last).select("employee_id", "added")).groupBy(
                "employee_id").agg(F.sum("added").alias("added"))
        before = db.employees.select("employee_id", F.col("hours").alias("hours_before"))
        result = store.stage(version, "result", before.join(added, "employee_id").select(
            "employee_id", "hours_before", "added",
            (F.coalesce("hours_before", F.lit(0)) + F.col("added")).cast("long").alias("hours_after")))
        credited = result.select("employee_id", F.col("hours_after").cast("int").alias("_hours"))
        store.stage(version, "employees", db.employees.join(credited, "employee_id", "left").withColumn(
            "hours", F.coalesce("_hours", "hours")).select(*db.employees.columns))
        store.stage(version, "rejected", rejected)
        store.commit(version, ["closed", "result", "employees", "rejected"])

    stream = feed_stream(spark, folder, "shift_closings", file_glob, max_files_per_trigger)
    store.query = run_batches(stream, checkpoint, on_batch, available_now)
    return store


def rejected_closings(store: SnapshotStore) -> DataFrame:
    """All closings that don't count: ``closing_id, shift_id, closed_at, reason``."""
    paths = [store.path(version, "rejected") for version in store.versions()]
    return store.spark.read.parquet(*paths).distinct()
