"""The streaming jobs, run to completion over the feeds of one table folder.

Each function takes ``(spark, data_dir)``, streams the feed file of
``data_dir`` with ``trigger(availableNow=True)`` and a checkpoint kept in
the job's own folder (keyed by ``data_dir``), and returns the final result.
Running it again resumes from the checkpoint: files already consumed are
not read again, so the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.session import job_dir
from tavola.streaming import feeds, shifts


def _dirs(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    root = job_dir(spark, job, data_dir)
    return root, f"{root}/_checkpoint"


def land_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order status feed deduplicated, with malformed events quarantined."""
    root, ckpt = _dirs(spark, "land_order_events", data_dir)
    good, bad = feeds.land_order_events(spark, data_dir, root, ckpt, "order_events.parquet")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return good


def kitchen_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status events and orders per 15-minute window of event time."""
    root, ckpt = _dirs(spark, "kitchen_load_windows", data_dir)
    return feeds.kitchen_load_windows(spark, data_dir, root, ckpt, "order_events.parquet")


def status_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and stock kept current from the streamed status feed; the event outcomes."""
    root, ckpt = _dirs(spark, "status_change_stream", data_dir)
    store = feeds.status_change_stream(spark, data_dir, data_dir, root, ckpt, "order_events.parquet")
    return store.read("result")


def menu_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredients, recipes and dish costs kept current from the streamed menu feed."""
    root, ckpt = _dirs(spark, "menu_change_stream", data_dir)
    store = feeds.menu_change_stream(spark, data_dir, data_dir, root, ckpt, "menu_changes.parquet")
    return store.read("result")


def shift_close_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worked hours kept current from the streamed shift close events; each employee's hours."""
    root, ckpt = _dirs(spark, "shift_close_stream", data_dir)
    return shifts.shift_close_stream(spark, data_dir, data_dir, root, ckpt, "shift_closings.parquet").read("result")


# The final results of the landing and window streams, in plain SQL over the whole feed.
LAND_ORDER_EVENTS_SQL = """
SELECT DISTINCT event_id, order_id, new_status, event_at FROM order_events
WHERE new_status IN ('created', 'cooking', 'ready')
"""

KITCHEN_LOAD_WINDOWS_SQL = """
WITH e AS (SELECT DISTINCT event_id, order_id, new_status, event_at FROM order_events
           WHERE new_status IN ('created', 'cooking', 'ready'))
SELECT time_bucket(INTERVAL 15 MINUTE, event_at) AS window_start, new_status,
       COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT order_id) AS orders
FROM e GROUP BY 1, 2
"""

SHIFT_CLOSE_STREAM_SQL = """
WITH valid AS (SELECT DISTINCT c.closing_id, c.shift_id, c.closed_at, s.starts_at
               FROM shift_closings c JOIN shifts s ON s.shift_id = c.shift_id WHERE c.closed_at > s.starts_at),
closed AS (SELECT shift_id, (DATE_DIFF('microsecond', starts_at, closed_at) + 1800000000) // 3600000000 AS hours
           FROM valid QUALIFY ROW_NUMBER() OVER (PARTITION BY shift_id ORDER BY closing_id) = 1),
added AS (SELECT employee_id, SUM(hours)::BIGINT AS added
          FROM (SELECT DISTINCT employee_id, shift_id FROM shift_assignments) a JOIN closed USING (shift_id)
          GROUP BY employee_id)
SELECT e.employee_id, e.hours AS hours_before, a.added, COALESCE(e.hours, 0)::BIGINT + a.added AS hours_after
FROM employees e JOIN added a ON a.employee_id = e.employee_id
"""
