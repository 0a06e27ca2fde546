"""Names for products with several descriptions, and the line store behind dashboard filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from helpers import LINES_SCHEMA, ts
from tillroll.plans import line_store
from tillroll.plans.cleaning import product_lines, silver_sales_table
from tillroll.plans.names import alike_pairs, name_products, similar_pairs
from tillroll.sources.tables import read_named

# Invented descriptions of five products, each with its number of lines and the expected name.
DESCRIPTIONS = [
    ("22041", "RECORD FRAME 7 SINGLE SIZE", 5, "RECORD FRAME 7 SINGLE SIZE"),
    ("22041", "Record  Frame 7 single size", 2, "RECORD FRAME 7 SINGLE SIZE"),
    ("22041", "RECROD FRAME 7 SINGLE SIZE", 1, "RECORD FRAME 7 SINGLE SIZE"),
    ("22041", "RECROD FARME 7 SINGLE SIZ", 1, "RECORD FRAME 7 SINGLE SIZE"),
    ("22041", "damaged", 6, "damaged"),
    ("22041", None, 3, "RECORD FRAME 7 SINGLE SIZE"),
    ("85048", "GLASSBAL", 1, "GLASSBAL"),
    ("85048", "GLASBAL", 1, "GLASBAL"),
    ("85048", "GLASSBALL", 1, "GLASBAL"),
    ("21232", "  ", 2, "Unknown Product"),
    ("21233", "CUPS", 1, "CUPS"),
    ("21233", "CUPZ", 1, "CUPZ"),
    ("21233", "cups", 1, "CUPS"),
]


def test_product_names(spark):
    day = ts("2023-01-01 10:00:00")
    lines = [
        ("1", code, text, 1, day, 1.5, None, "France", "f", day)
        for code, text, count, _ in DESCRIPTIONS
        for _ in range(count)
    ]
    rows = name_products(product_lines(spark.createDataFrame(lines, LINES_SCHEMA))).collect()
    want = {(c, (t or "").strip() or "Unknown Product"): (n, name) for c, t, n, name in DESCRIPTIONS}
    # GLASSBAL is one edit from both others, so all three share the smallest of their names.
    want[("85048", "GLASSBAL")] = (1, "GLASBAL")
    assert {(r.stock_code, r.description): (r.lines, r.name) for r in rows} == want
    assert len(rows) == len(want)


def test_only_texts_with_most_pieces_in_common_are_compared(spark):
    # Made-up texts: 2 differs from 1 in every eighth character, 3 only begins like it.
    text = "".join(chr(0x4E00 + i) for i in range(64))
    edited = "".join("x" if i % 8 == 7 else c for i, c in enumerate(text))
    other = text[:8] + "".join(chr(0x5E00 + i) for i in range(56))
    texts = spark.createDataFrame([("1", text, 1), ("1", edited, 2), ("1", other, 3)], "stock_code string, text string, node long")
    assert [tuple(r) for r in similar_pairs(texts).collect()] == [(1, 2)]
    assert [tuple(r) for r in alike_pairs(texts).collect()] == [(1, 2)]


def test_line_store_answers_filters_from_few_folders(spark, sf001, scratch_dir):
    lines = read_named(spark, sf001, "retail_lines")
    files = line_store.file_ranges(line_store.store_lines(lines, scratch_dir)).collect()
    assert sum(f.lines for f in files) == lines.count()
    assert len(files) >= 64 and len({f.file for f in files}) == len(files)
    stored = line_store.stored_lines(spark, scratch_dir)
    for first, last, column in (
        ("first_month", "last_month", F.trunc("invoice_date", "month")),
        ("first_country", "last_country", F.col("country")),
        ("first_code", "last_code", F.col("stock_code")),
    ):
        values = [r[0] for r in stored.select(column).distinct().collect() if r[0] is not None]
        shares = [sum(f[first] is not None and f[first] <= v <= f[last] for f in files) / len(files) for v in values]
        assert sum(shares) / len(shares) <= 0.4, first

    assert line_store.stored_lines(spark, scratch_dir, codes=["no such code"]).count() == 0
    part = line_store.stored_lines(spark, scratch_dir, [date(2022, 5, 1)], ["France", "Germany"])
    assert "month_range" in part._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]
    view = silver_sales_table(lines).where("country IN ('France', 'Germany') AND trunc(invoice_date, 'month') = '2022-05-01'")
    assert part.count() == view.count() > 0
    assert part.drop("stock_code").exceptAll(view).count() == 0
