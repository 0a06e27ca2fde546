"""Sold lines whose unit price is far from the product's usual price at the time.

The usual price is the median over three calendar months.  It is found from price counts:
lines are summed to one row per product, month and price, each of these rows counts for its
own month and the two after it, and running counts give the median.  So a product with very
many lines is as cheap as one with few, and the counts of past months can be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.cleaning import product_lines, successful_sales
from tillroll.sources.tables import read_named

MONTHS = 3
FACTOR = "3"


def price_counts(sold: DataFrame) -> DataFrame:
    """Lines per product, calendar month and price; counts of several periods can be united."""
    month = F.trunc("invoice_date", "month").alias("month")
    return sold.groupBy("stock_code", month, "price").agg(F.count(F.lit(1)).alias("lines"))


def usual_prices(counts: DataFrame, months: int = MONTHS) -> DataFrame:
    """Median price and number of lines per product and month, over that month and those before it.

    The median is the smallest price that at least half of the lines do not exceed.
    """
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    key = ["stock_code", "month"]
    recent = (
        counts.select("stock_code", later.alias("month"), "price", "lines")
        .groupBy(*key, "price")
        .agg(F.sum("lines").alias("lines"))
    )
    so_far = F.sum("lines").over(Window.partitionBy(*key).orderBy("price"))
    total = F.sum("lines").over(Window.partitionBy(*key))
    return (
        recent.select(*key, "price", so_far.alias("so_far"), total.alias("lines_compared"))
        .where(F.col("so_far") * 2 >= F.col("lines_compared"))
        .groupBy(*key)
        .agg(F.min("price").alias("usual_price"), F.first("lines_compared").alias("lines_compared"))
    )


def price_outliers(products: DataFrame, factor: str = FACTOR) -> DataFrame:
    """Sold lines priced at least ``factor`` times above or below the product's usual price.

    ``products`` is the product view with ``customer_id``.  ``factor`` is decimal text, so
    prices on the limit are told exactly; ordinary discounts stay well within the default.
    """
    sold = successful_sales(products).where("price > 0").withColumn("month", F.trunc("invoice_date", "month"))
    limit = F.lit(factor).cast("decimal(10,4)")
    far = (F.col("price") >= F.col("usual_price") * limit) | (F.col("price") * limit <= F.col("usual_price"))
    return (
        sold.join(usual_prices(price_counts(sold)), ["stock_code", "month"])
        .where(far)
        .select(
            "invoice",
            "stock_code",
            "invoice_date",
            "customer_id",
            "quantity",
            F.col("price").cast("double").alias("price"),
            F.col("usual_price").cast("double").alias("usual_price"),
            "lines_compared",
        )
    )


def unusual_prices(spark: SparkSession, root: str) -> DataFrame:
    """Sold lines whose price is three times the usual one or more, or a third of it or less."""
    return price_outliers(product_lines(read_named(spark, root, "retail_lines"), keep=["customer_id"]))


UNUSUAL_PRICES_SQL = """
WITH l AS (
  SELECT invoice, upper(trim(stock_code, ' ')) AS stock_code, invoice_date, customer_id, quantity,
         CAST(price AS DECIMAL(18,3)) AS price, date_trunc('month', invoice_date) AS month
  FROM retail_lines WHERE upper(invoice) NOT LIKE 'C%' AND quantity > 0),
s AS (SELECT * FROM l WHERE price > 0 AND stock_code NOT IN ('', 'POST', 'M', 'BANK CHARGES', 'DOT', 'C2')),
m AS (SELECT DISTINCT stock_code, month FROM s),
u AS (
  SELECT m.stock_code, m.month, quantile_disc(s.price, 0.5) AS usual_price, count(*) AS lines_compared
  FROM m JOIN s ON s.stock_code = m.stock_code AND s.month <= m.month AND s.month >= m.month - INTERVAL 2 MONTH
  GROUP BY 1, 2)
SELECT invoice, stock_code, invoice_date, customer_id, quantity, CAST(price AS DOUBLE) AS price,
       CAST(usual_price AS DOUBLE) AS usual_price, lines_compared
FROM s JOIN u USING (stock_code, month) WHERE price >= 3 * usual_price OR price * 3 <= usual_price
"""
