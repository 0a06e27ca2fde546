"""Sketch-based queries against exact counts; co-occurrence against brute force."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from tillroll.functions import clean_code
from tillroll.plans import approx, customers
from tillroll.plans.cleaning import customer_lines


def test_distinct_estimates_within_bounds(spark, sf001):
    got = approx.approx_distinct_customers_monthly(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/retail_lines.parquet")
    exact = lines.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "country").agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("invoice").alias("i")
    )
    rows = got.join(exact, ["year", "month", "country"], "full_outer").collect()
    assert len(rows) == got.count() == exact.count()
    for r in rows:
        for est, true in ((r.approx_customers, r.c), (r.approx_invoices, r.i)):
            if true < 20:
                assert abs(est - true) <= 1
            else:
                assert abs(est - true) <= 0.1 * true


def test_heavy_hitters_find_every_frequent_code(spark, sf001):
    got = {r.stock_code: r.approx_lines for r in approx.approx_heavy_hitter_products(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/retail_lines.parquet")
    coded = lines.select(clean_code("stock_code").alias("c")).where("c IS NOT NULL AND c <> ''")
    n = coded.count()
    exact = {r.c: r["count"] for r in coded.groupBy("c").count().collect()}
    for code, count in exact.items():
        if count >= 0.01 * n:
            assert code in got
        if count < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n


def test_quantile_cutoffs_rank_condition(spark, sf001):
    got = approx.approx_monetary_quantiles(spark, sf001).collect()
    metrics = customers.rfm_metrics_of(customer_lines(spark.read.parquet(f"{sf001}/retail_lines.parquet"))).collect()
    n = len(metrics)
    assert len(got) == 12
    for r in got:
        values = [float(m[r.measure]) for m in metrics]
        below = sum(v <= r.value for v in values)
        above = sum(v >= r.value for v in values)
        assert below >= (r.q - 0.01) * n and above >= (1 - r.q - 0.01) * n
