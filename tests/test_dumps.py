"""Text dumps: decoding, the reasons for refusing a line, and the restored tables."""

from __future__ import annotations

import pytest

from comparing import rows_of
from tavola.plans.jobs import export_dump, restore_dump
from tavola.schemas import CORE_TABLES, SCHEMAS
from tavola.session import job_dir
from tavola.sources.dumps import dump_line, parsed_lines, typed_rows
from tavola.sources.snapshots import SnapshotStore
from tavola.sources.tables import Restaurant

# Made up for the test: (table, line, reason, decoded fields).
LINES = [
    ("positions", "1\ta\\tb\\\\n\\n\t10.50", None, ["1", "a\tb\\n\n", "10.50"]),
    ("positions", "2\t\\\\N\t\\N", None, ["2", "\\N", None]),
    ("positions", "-3\t\t7", None, ["-3", "", "7"]),
    ("positions", "4\tcook", "field_count", None),
    ("positions", "4\tcook\t1\t", "field_count", None),
    ("positions", "", "field_count", None),
    ("positions", "x\tcook\t1", "bad_value", None),
    ("positions", " 5\tcook\t1", "bad_value", None),
    ("positions", "5\\n\tcook\t1", "bad_value", None),
    ("positions", "9223372036854775808\tcook\t1", "bad_value", None),
    ("positions", "5\tcook\t1.555", "bad_value", None),
    ("positions", "5\tcook\t123456789.00", "bad_value", None),
    ("Positions", "1\tcook\t1", "unknown_table", None),
    (None, "1\tcook\t1", "unknown_table", None),
    ("dining_tables", "1\t2\t4\tt\t2026-05-17 10:00:00.5", None, ["1", "2", "4", "t", "2026-05-17 10:00:00.5"]),
    ("dining_tables", "1\t2\t4\ttrue\t\\N", "bad_value", None),
    ("dining_tables", "1\t2\t4\tf\t2026-02-30 10:00:00", "bad_value", None),
    ("shifts", "1\t2026-13-01\t\\N\t\\N", "bad_value", None),
]


def test_lines_are_decoded_or_refused(spark):
    rows = spark.createDataFrame([(i, t, line) for i, (t, line, _, _) in enumerate(LINES)],
                                 "line_no bigint, table_name string, line string")
    got = parsed_lines(rows, ("positions", "dining_tables", "shifts")).orderBy("line_no").collect()
    for row, (_, line, reason, fields) in zip(got, LINES, strict=True):
        assert row["reason"] == reason, line
        assert reason or row["fields"] == fields, line


def test_restored_tables_hold_every_loaded_line(spark, sf_small):
    outcome = {(r["table_name"], r["outcome"]): r["count"]
               for r in restore_dump(spark, sf_small).groupBy("table_name", "outcome").count().collect()}
    store = SnapshotStore(spark, job_dir(spark, "restore_dump"))
    loaded = {t: n for (t, what), n in outcome.items() if what == "loaded"}
    assert loaded
    for table, n in loaded.items():
        assert store.read(f"tables/{table}").count() == n
    assert store.read("quarantine").count() == sum(n for (_, what), n in outcome.items() if what == "quarantined")


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_exported_lines_restore_every_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    db = Restaurant(spark, data_dir)
    parsed = parsed_lines(export_dump(spark, data_dir), CORE_TABLES).cache()
    assert parsed.where("reason is not null").count() == 0
    last = {r["table_name"]: r["last_id"] for r in SnapshotStore(spark, job_dir(spark, "export_dump")).read("last_ids").collect()}
    for table in CORE_TABLES:
        want = rows_of(getattr(db, table))
        assert rows_of(typed_rows(parsed, table)) == want
        assert last[table] == max((r[0] for r in want), default=None)
    parsed.unpersist()


def test_odd_text_is_exported_exactly(spark):
    # Made up for the test.
    rows = [(1, "\\N", None), (2, "", None), (3, "a\tb\\n\n\r", None), (4, None, None), (5, " x ", None)]
    df = spark.createDataFrame(rows, SCHEMAS["positions"])
    lines = [r[0] for r in df.orderBy("position_id").select(dump_line("positions")).collect()]
    assert lines == ["1\t\\\\N\t\\N", "2\t\t\\N", "3\ta\\tb\\\\n\\n\\r\t\\N", "4\t\\N\t\\N", "5\t x \t\\N"]
