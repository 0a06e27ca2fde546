"""The content audit finds a changed character and swapped rows, whatever the order of the rows."""

from __future__ import annotations

from helpers import FEED_SCHEMA
from tillroll.plans.audit import audit_content

# Invented landing rows; the last two are equal.
ROWS = [
    ("a.csv", 2, "1001", "85048", "GLASS BALL", "1", "2023-12-01 10:00:00", "1.5", None, "France"),
    ("a.csv", 3, "1001", "22041", "", "1", "2023-12-01 10:00:00", "1.5", "7", "France"),
    ("b.csv", 2, "1002", "22041", None, "2", "2023-12-01 10:00:00", "1.5", "7", "France"),
    ("c.csv", 2, "1003", "22041", "LIGHTS", "2", "2023-12-01 10:00:00", "1.5", "7", None),
    ("c.csv", 2, "1003", "22041", "LIGHTS", "2", "2023-12-01 10:00:00", "1.5", "7", None),
]


def audited(spark, stored, out):
    report = audit_content(spark.createDataFrame(ROWS, FEED_SCHEMA), spark.createDataFrame(stored, FEED_SCHEMA), out)
    return {r.file_name: tuple(r)[1:] for r in report.collect()}


def test_equal_content_in_any_order(spark, scratch_dir):
    assert audited(spark, ROWS[::-1], scratch_dir) == {
        "a.csv": (2, 2, 0, 0, True),
        "b.csv": (1, 1, 0, 0, True),
        "c.csv": (2, 2, 0, 0, True),
    }


def test_changed_text_swapped_rows_and_lost_copies(spark, scratch_dir):
    a2, a3, b2, c2, _ = (list(r) for r in ROWS)
    a2[4] = "GLASS BALI"
    a3[0], b2[0] = "b.csv", "a.csv"
    found = audited(spark, [a2, a3, b2, c2, ["d.csv", *c2[1:]]], scratch_dir)
    assert found == {
        "a.csv": (2, 2, 2, 2, False),
        "b.csv": (1, 1, 1, 1, False),
        "c.csv": (2, 1, 1, 0, False),
        "d.csv": (0, 1, 0, 1, False),
    }
    rows = spark.read.parquet(f"{scratch_dir}/differences").collect()
    assert sum(r.copies for r in rows if r.fault == "missing") == 4


def test_missing_and_empty_text_differ_and_columns_count(spark, scratch_dir):
    stored = [list(r) for r in ROWS]
    stored[1][4] = None
    stored[2][4], stored[2][3] = stored[2][3], None
    found = audited(spark, stored, scratch_dir)
    assert [found[f][4] for f in ("a.csv", "b.csv", "c.csv")] == [False, False, True]
