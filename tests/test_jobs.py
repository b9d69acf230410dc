"""Jobs that write: reruns replace, laws hold, and the text reader types its input."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import rows_of
from tavola.plans import jobs
from tavola.session import job_dir
from tavola.sources.snapshots import SnapshotStore
from tavola.sources.tables import Restaurant, load_table


def test_tsv_dump_reader_types_nulls_and_flags(spark):
    folder = tempfile.mkdtemp(prefix="tavola-tsv-")
    path = os.path.join(folder, "dining_tables.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1\t7\t4\tt\t2026-07-10 19:00:00\n")
        fh.write("2\t\\N\t2\tf\t\\N\n")
        fh.write("3\t9\t\\N\t\\N\t\\N\n")
    rows = sorted(load_table(spark, path, "dining_tables", "tsv").collect())
    assert [tuple(r) for r in rows] == [
        (1, 7, 4, True, datetime(2026, 7, 10, 19, 0)), (2, None, 2, False, None), (3, 9, None, None, None)]


def test_tsv_reader_reports_a_value_that_does_not_parse(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tavola-tsv-"), "dining_tables.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1\t7\t4\tt\t\\N\n3\t9\tmany\t\\N\t\\N\n")
    with pytest.raises(Exception, match="bad_value in a line of dining_tables: 3"):
        load_table(spark, path, "dining_tables", "tsv").select("table_id").collect()


def test_tsv_reader_keeps_text_byte_for_byte(spark):
    folder = tempfile.mkdtemp(prefix="tavola-tsv-")
    path = os.path.join(folder, "positions.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1\t  Повар \t100.50\n")
    row = load_table(spark, path, "positions", "tsv").first()
    assert row["title"] == "  Повар " and row["salary"] == Decimal("100.50")


def test_receipts_rerun_overwrites(spark, sf_small):
    first = jobs.receipt_documents(spark, sf_small).count()
    again = jobs.receipt_documents(spark, sf_small)
    assert again.count() == first
    root = job_dir(spark, "receipt_documents")
    files = glob.glob(f"{root}/files/*.txt")
    assert len(files) == first
    doc = again.orderBy("order_id").first()
    assert str(doc["order_id"]) in doc["file_name"] and f"Total: {doc['total']}" in doc["document"]
    with open(f"{root}/files/{doc['file_name']}", encoding="utf-8") as fh:
        assert fh.read() == doc["document"]


def test_ingest_counts_add_up(spark, sf_odd):
    summary = jobs.ingest_restaurant_tables(spark, sf_odd).collect()
    assert len(summary) == 12
    for r in summary:
        assert r["rows_read"] == r["rows_duplicate"] + r["rows_quarantined"] + r["rows_written"]
    feeds = {r["table_name"]: r["rows_duplicate"] for r in summary}
    db = Restaurant(spark, sf_odd)
    assert feeds["order_events"] == db.order_events.count() - db.order_events.select("event_id").distinct().count()


def test_daily_sales_merge_equals_full_recompute(spark, sf_odd):
    merged = jobs.daily_sales_upsert(spark, sf_odd)
    after = SnapshotStore(spark, job_dir(spark, "daily_sales_upsert", sf_odd)).read("guest_orders")
    assert rows_of(merged) == rows_of(jobs.daily_sales(after))
    again = jobs.daily_sales_upsert(spark, sf_odd)
    assert rows_of(again) == rows_of(merged)
    assert merged.filter(F.col("order_count") <= 0).count() == 0
