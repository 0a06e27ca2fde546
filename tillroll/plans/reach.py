"""Distinct customers of any two periods, and of both, from a small stored summary.

Distinct counts of months do not add up, as customers come back.  The summary therefore
keeps a theta sketch of the customers per month, country and product.  Sketches can be
united over months, countries and products, and two of them intersected, so a question
about other periods reads the summary and not the invoice lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.cleaning import product_lines, successful_sales
from tillroll.sources.storage import run_dir
from tillroll.sources.tables import read_named, read_table, write_table

#: Sketches keep up to 2**14 customers exactly; beyond that the standard error is 0.8 %.
SKETCH_BITS = 14


def year_months(*years: int) -> list[date]:
    """First days of all months of the given years."""
    return [date(year, month, 1) for year in years for month in range(1, 13)]


def customer_sketches(products: DataFrame) -> DataFrame:
    """Sketch of the customers who bought, per month, country and product."""
    sold = successful_sales(products).where("customer_id IS NOT NULL")
    return sold.groupBy(F.trunc("invoice_date", "month").alias("month"), "country", "stock_code").agg(
        F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers")
    )


def reach(sketches: DataFrame, first: list[date], second: list[date]) -> DataFrame:
    """Customers of two sets of months and of both, per country and product.

    There is a row for each country with each product, one for each of them alone and one for
    everything; NULL means all.
    """
    in_first, in_second = F.col("month").isin(first), F.col("month").isin(second)

    def united(period: Column) -> Column:
        return F.theta_union_agg(F.when(period, F.col("customers")), SKETCH_BITS)

    slices = (
        sketches.where(in_first | in_second)
        .cube("country", "stock_code")
        .agg(
            united(in_first).alias("first"),
            united(in_second).alias("second"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where("rows > 0")
    )
    both = F.theta_intersection("first", "second")
    return slices.select(
        "country",
        "stock_code",
        *(
            F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias(f"customers_{name}")
            for name, sketch in (("first", F.col("first")), ("second", F.col("second")), ("both", both))
        ),
    )


def customer_reach(
    spark: SparkSession,
    root: str,
    first: list[date] | None = None,
    second: list[date] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Store the sketches and compare two periods, by default the years 2022 and 2023."""
    path = f"{out or run_dir(spark, 'customer_reach')}/customer_sketches"
    write_table(customer_sketches(product_lines(read_named(spark, root, "retail_lines"), keep=["customer_id"])), path)
    return reach(read_table(spark, path), first or year_months(2022), second or year_months(2023))


#: Exact figures, which the estimates follow; equal while a slice has under 2**14 customers.
CUSTOMER_REACH_SQL = """
WITH l AS (
  SELECT country, upper(trim(stock_code, ' ')) AS stock_code, customer_id, year(invoice_date) AS y
  FROM retail_lines WHERE upper(invoice) NOT LIKE 'C%' AND quantity > 0 AND customer_id IS NOT NULL),
s AS (SELECT * FROM l WHERE y IN (2022, 2023) AND stock_code NOT IN ('', 'POST', 'M', 'BANK CHARGES', 'DOT', 'C2')),
c AS (
  SELECT country, stock_code, customer_id, max(y = 2022) AS a, max(y = 2023) AS b
  FROM s GROUP BY GROUPING SETS ((country, stock_code, customer_id), (country, customer_id),
                                 (stock_code, customer_id), (customer_id)))
SELECT country, stock_code, count(*) FILTER (WHERE a) AS customers_first,
       count(*) FILTER (WHERE b) AS customers_second, count(*) FILTER (WHERE a AND b) AS customers_both
FROM c GROUP BY 1, 2
"""
