"""The fifteen-line edge fixture, with expected results worked out by hand."""

from __future__ import annotations

import pytest

from helpers import edge_lines, write_tables
from tillroll.plans import cleaning, customers, products


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    return write_tables(spark, folder, retail_lines=edge_lines(spark))


def test_silver_views_keep_rows(spark, edge):
    assert cleaning.silver_product(spark, edge).count() == 15
    assert cleaning.silver_sales(spark, edge).count() == 15
    assert cleaning.silver_customer(spark, edge).count() == 10
    physical = cleaning.silver_product(spark, edge).where("is_product_code").count()
    assert physical == 11


def test_top_products(spark, edge):
    rows = {
        r.stock_code: (r.description, r.total_quantity_sold, r.total_revenue, r.total_invoices, r.revenue_rank, r.quantity_rank)
        for r in products.top_products(spark, edge).collect()
    }
    assert rows == {
        "85048": ("GLASS BALL", 24, 166.8, 2, 1, 2),
        "79323P": ("PINK LIGHTS", 30, 75.0, 2, 2, 1),
        "21232": ("Unknown Product", 3, 3.75, 1, 3, 4),
        "22041": ('FRAME 7" SINGLE, RED', 5, 0.01, 1, 4, 3),
    }


def test_cancellation_rates(spark, edge):
    rows = {
        r.stock_code: (r.sold_quantity, r.cancelled_quantity, r.successful_invoices, r.cancelled_invoices, r.cancellation_rate)
        for r in products.product_cancellation_rate(spark, edge).collect()
    }
    assert rows == {
        "22087": (0, 1, 0, 1, 1.0),
        "85048": (24, 4, 2, 1, 0.1429),
        "79323P": (30, 2, 2, 1, 0.0625),
        "21232": (3, 0, 2, 0, 0.0),
        "22041": (5, 0, 1, 0, 0.0),
    }
    report = products.cancellation_report(spark, edge).collect()
    assert [r.stock_code for r in report] == ["85048", "79323P"]


def test_customer_rfm(spark, edge):
    rows = {
        r.customer_id: (r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.segment)
        for r in customers.customer_rfm(spark, edge).collect()
    }
    assert rows == {
        1: (0, 2, 176.4, 5, 5, 5, "Champions"),
        2: (31, 1, 83.4, 1, 5, 4, "At Risk"),
        3: (21, 1, 0.01, 2, 4, 1, "At Risk"),
        4: (19, 1, 3.75, 3, 3, 2, "Others"),
        5: (16, 1, 100.0, 4, 2, 5, "Big Spenders"),
        6: (10, 1, 7.0, 5, 1, 3, "New Customers"),
    }


def test_segment_rules_cover_all_score_triples(spark):
    from pyspark.sql import functions as F

    triples = spark.range(125).select(
        (F.col("id") % 5 + 1).alias("r_score"),
        (F.floor(F.col("id") / 5) % 5 + 1).alias("f_score"),
        (F.floor(F.col("id") / 25) + 1).alias("m_score"),
    )
    counts = {r.segment: r["count"] for r in triples.select(customers.segment_of().alias("segment")).groupBy("segment").count().collect()}
    assert counts == {
        "Champions": 4,
        "Loyal Customers": 16,
        "New Customers": 10,
        "At Risk": 20,
        "Big Spenders": 15,
        "Others": 60,
    }


def test_floating_point_money_is_close_to_exact(spark, edge):
    from pyspark.sql import functions as F

    from tillroll.plans.cleaning import sales_lines

    lines = spark.read.parquet(f"{edge}/retail_lines.parquet")
    exact = sales_lines(lines).agg(F.sum("total_amount").cast("double")).first()[0]
    floating = sales_lines(lines, price_type="double").agg(F.sum("total_amount")).first()[0]
    assert exact == pytest.approx(336.805)
    assert floating == pytest.approx(exact, abs=1e-9)
