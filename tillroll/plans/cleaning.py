"""The three cleaned line views (Silver tables).

Each subject area reads the same invoice lines but cleans them by its own rules,
and the rules differ on purpose:

* product view - every row kept; codes trimmed and upper-cased; blank
  descriptions defaulted; case-insensitive cancel flag; line amounts rounded to
  cents; a flag for fee codes.
* sales view - every row kept; case-sensitive cancel flag (NULL reads as
  false); unrounded signed line amounts.
* customer view - only paid purchase lines of known customers; case-sensitive
  cancel flag that is computed but never filtered on; rounded line amounts.

The ``*_lines`` functions keep amounts as exact decimals for the aggregates
built on them; the ``silver_*`` functions give the published tables, with money
as double.  None of them shuffles: they are projections and filters that
Catalyst fuses into the scan, with predicates pushed to Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import (
    PRICE_TYPE,
    as_double,
    clean_code,
    fill_blank,
    is_cancelled,
    is_product_code,
    line_amount,
    money,
)
from tillroll.sources.storage import run_dir
from tillroll.sources.tables import read_named, read_table, write_table

LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]


def product_lines(
    lines: DataFrame, price_type: str = PRICE_TYPE, keep: Sequence[str] = ()
) -> DataFrame:
    """Product view with exact decimal amounts, plus date and country for later grouping.

    ``price_type="double"`` computes amounts in floating point instead; ``keep``
    names further columns to carry along.
    """
    code = clean_code("stock_code")
    return lines.select(
        F.col("invoice").cast("string").alias("invoice"),
        code.alias("stock_code"),
        fill_blank("description").alias("description"),
        F.col("quantity").cast("int").alias("quantity"),
        money("price", price_type).alias("price"),
        is_cancelled("invoice", ignore_case=True).alias("is_cancelled"),
        line_amount("quantity", "price", scale=2, price_type=price_type).alias("total_amount"),
        is_product_code(code).alias("is_product_code"),
        F.col("invoice_date"),
        F.col("country"),
        *keep,
    )


def silver_product_table(lines: DataFrame) -> DataFrame:
    """The published product view: one row per line, money as double."""
    p = product_lines(lines)
    return p.select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        as_double("price").alias("price"),
        "is_cancelled",
        as_double("total_amount").alias("total_amount"),
        "is_product_code",
    )


def successful_sales(products: DataFrame) -> DataFrame:
    """Physical products, not cancelled, positive quantity; price is not tested."""
    return products.where(
        F.col("is_product_code") & (F.col("is_cancelled") == F.lit(False)) & (F.col("quantity") > 0)
    )


def sales_lines(lines: DataFrame, price_type: str = PRICE_TYPE, keep: Sequence[str] = ()) -> DataFrame:
    """Sales view with exact decimal amounts (floating point with ``price_type="double"``).

    ``keep`` names further columns to carry along.
    """
    return lines.select(
        F.col("invoice").cast("string").alias("invoice"),
        F.col("quantity").cast("int").alias("quantity"),
        money("price", price_type).alias("price"),
        F.col("invoice_date"),
        F.col("country").cast("string").alias("country"),
        is_cancelled("invoice", null_as=False).alias("is_cancelled"),
        line_amount("quantity", "price", price_type=price_type).alias("total_amount"),
        *keep,
    )


def silver_sales_table(lines: DataFrame) -> DataFrame:
    """The published sales view: one row per line, money as double."""
    s = sales_lines(lines)
    return s.select(
        "invoice",
        "quantity",
        as_double("price").alias("price"),
        "invoice_date",
        "country",
        "is_cancelled",
        as_double("total_amount").alias("total_amount"),
    )


def customer_lines(lines: DataFrame, keep_returns: bool = False, price_type: str = PRICE_TYPE) -> DataFrame:
    """Customer view with exact decimal amounts.

    By default only paid purchase lines of known customers are kept: customer
    present, description present (blank text stays), quantity and price
    positive.  ``keep_returns=True`` keeps every line of a known customer, so
    spending is net of returns and fees.
    """
    kept = lines.where(F.col("customer_id").isNotNull())
    if not keep_returns:
        kept = kept.where(
            F.col("description").isNotNull() & (F.col("quantity") > 0) & (F.col("price") > 0)
        )
    return kept.select(
        *LINE_COLUMNS,
        is_cancelled("invoice").alias("is_cancelled"),
        line_amount("quantity", "price", scale=2, price_type=price_type).alias("total_amount"),
    )


def silver_customer_table(lines: DataFrame) -> DataFrame:
    """The published customer view: paid purchase lines of known customers, money as double."""
    c = customer_lines(lines)
    return c.select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        as_double("price").alias("price"),
        "customer_id",
        "country",
        "is_cancelled",
        as_double("total_amount").alias("total_amount"),
    )


def silver_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the product view, replacing schema and rows, and return the stored table."""
    path = f"{out or run_dir(spark, 'silver_product')}/product_clean"
    write_table(silver_product_table(read_named(spark, root, "retail_lines")), path)
    return read_table(spark, path)


def silver_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sales view, rejecting a changed schema, and return the stored table."""
    path = f"{out or run_dir(spark, 'silver_sales')}/sales_clean"
    write_table(silver_sales_table(read_named(spark, root, "retail_lines")), path, keep_schema=True)
    return read_table(spark, path)


def silver_customer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the customer view as Parquet, replacing earlier content, and return it."""
    path = f"{out or run_dir(spark, 'silver_customer')}/customer_clean"
    write_table(silver_customer_table(read_named(spark, root, "retail_lines")), path)
    return read_table(spark, path)


def table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales view twice to one location; the second run replaces the first."""
    path = f"{run_dir(spark, 'table_overwrite')}/sales_clean"
    lines = read_named(spark, root, "retail_lines")
    for _ in range(2):
        write_table(silver_sales_table(lines), path, keep_schema=True)
    return read_table(spark, path)


SILVER_PRODUCT_SQL = """
SELECT invoice,
       upper(trim(stock_code, ' ')) AS stock_code,
       coalesce(nullif(trim(description, ' '), ''), 'Unknown Product') AS description,
       quantity,
       CAST(CAST(price AS DECIMAL(18,3)) AS DOUBLE) AS price,
       upper(invoice) LIKE 'C%' AS is_cancelled,
       CAST(round(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,3)), 2) AS DOUBLE)
           AS total_amount,
       coalesce(upper(trim(stock_code, ' ')) NOT IN ('', 'POST', 'M', 'BANK CHARGES', 'DOT', 'C2'),
                false) AS is_product_code
FROM retail_lines
"""

SILVER_SALES_SQL = """
SELECT invoice, quantity, CAST(CAST(price AS DECIMAL(18,3)) AS DOUBLE) AS price, invoice_date, country,
       coalesce(invoice LIKE 'C%', false) AS is_cancelled,
       CAST(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,3)) AS DOUBLE) AS total_amount
FROM retail_lines
"""

SILVER_CUSTOMER_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date,
       CAST(CAST(price AS DECIMAL(18,3)) AS DOUBLE) AS price, customer_id, country,
       invoice LIKE 'C%' AS is_cancelled,
       CAST(round(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,3)), 2) AS DOUBLE)
           AS total_amount
FROM retail_lines
WHERE customer_id IS NOT NULL AND description IS NOT NULL AND quantity > 0 AND price > 0
"""
