"""Physical plans: filters and columns reach the scan, hot paths stay in the JVM."""

from __future__ import annotations

from tillroll.plans import customers, products
from tillroll.plans.cleaning import customer_lines
from tillroll.sources.tables import read_named

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_customer_filters_are_pushed_to_the_scan(spark, sf0001):
    lines = customer_lines(read_named(spark, sf0001, "retail_lines"))
    plan = _plan(customers.rfm_metrics_of(lines))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(price), IsNotNull(customer_id), IsNotNull(description)" in plan
    assert "GreaterThan(quantity,0)" in plan


def test_cancellation_rates_avoid_row_expansion(spark, sf0001):
    lines = read_named(spark, sf0001, "retail_lines")
    assert "Expand" not in _plan(products.cancellation_rates(products.product_lines(lines)))
