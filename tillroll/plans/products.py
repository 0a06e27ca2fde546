"""Product rankings, cancellation rates and product reports.

Products are grouped by cleaned stock code *and* description, so one code sold
under two spellings gives two rows; duplicate lines add again.  Ranks are dense
ranks over the whole product table computed with the distributed ranking
operator, so the ranking never gathers all products in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_n, with_dense_rank
from tillroll.plans.cleaning import product_lines, successful_sales
from tillroll.sources.csv import export_csv, read_report
from tillroll.sources.storage import dealt_out, materialize, run_dir
from tillroll.sources.tables import read_named, read_table, write_table

PRODUCT_KEY = ["stock_code", "description"]
def product_totals(products: DataFrame) -> DataFrame:
    """Units, revenue (exact decimal, cents) and distinct invoices of successful sales per product."""
    return (
        successful_sales(products)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("quantity").cast("long").alias("total_quantity_sold"),
            F.round(F.sum("total_amount"), 2).alias("total_revenue"),
            F.count_distinct("invoice").alias("total_invoices"),
        )
    )


def rank_products(totals: DataFrame, **kwargs) -> DataFrame:
    """Add revenue and quantity dense ranks; ranks tie only when both measures tie.

    ``totals`` should be a stored table; its row count bounds the number of
    distinct keys and sizes the ranking buckets.
    """
    ranked = with_dense_rank(
        totals, [("total_revenue", False), ("total_quantity_sold", False)], "revenue_rank", **kwargs
    )
    ranked = with_dense_rank(
        ranked, [("total_quantity_sold", False), ("total_revenue", False)], "quantity_rank", **kwargs
    )
    return ranked.select(
        "stock_code",
        "description",
        "total_quantity_sold",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "total_invoices",
        "revenue_rank",
        "quantity_rank",
    )


def cancellation_counts(products: DataFrame) -> DataFrame:
    """Sold and cancelled units and invoices by outcome per physical product.

    The two distinct invoice counts are taken in two steps: first one row per
    (product, invoice) - the cancel flag depends only on the invoice - then
    plain counts per product.  This avoids the row expansion Spark uses for
    several distinct aggregates.
    """
    physical = products.where(F.col("is_product_code"))
    cancelled = F.col("is_cancelled")
    per_invoice = physical.groupBy(*PRODUCT_KEY, "invoice").agg(
        F.max(cancelled).alias("cancelled"),
        F.sum(F.when(~cancelled & (F.col("quantity") > 0), F.col("quantity")).otherwise(0))
        .cast("long")
        .alias("sold"),
        F.sum(F.when(cancelled, F.abs(F.col("quantity").cast("long"))).otherwise(0))
        .cast("long")
        .alias("returned"),
    )
    return per_invoice.groupBy(*PRODUCT_KEY).agg(
        F.sum("sold").cast("long").alias("sold_quantity"),
        F.sum("returned").cast("long").alias("cancelled_quantity"),
        F.count_if(~F.col("cancelled") & F.col("invoice").isNotNull()).alias("successful_invoices"),
        F.count_if(F.col("cancelled") & F.col("invoice").isNotNull()).alias("cancelled_invoices"),
    )


def rates_of(counts: DataFrame) -> DataFrame:
    """Add the related units and the cancellation rate to ``cancellation_counts``.

    The rate is rounded half-up to 4 places with integer arithmetic, so it is exact.
    """
    related = F.col("sold_quantity") + F.col("cancelled_quantity")
    basis_points = F.floor(
        (F.col("cancelled_quantity") * 20000 + related) / (related * 2)
    ).cast("long")
    basis_points = F.when(related > 0, basis_points).otherwise(F.lit(0).cast("long"))
    return counts.select(
        *PRODUCT_KEY,
        "sold_quantity",
        "cancelled_quantity",
        "successful_invoices",
        "cancelled_invoices",
        related.alias("total_quantity_related"),
        (basis_points / F.lit(10000.0)).alias("cancellation_rate"),
        (basis_points / F.lit(100.0)).alias("cancellation_rate_percent"),
    )


def cancellation_rates(products: DataFrame) -> DataFrame:
    """Sold and cancelled units, invoices by outcome and the cancellation rate per product."""
    return rates_of(cancellation_counts(products))


def cancellation_report_rows(rates: DataFrame, min_sold: int = 1, min_related: int = 20) -> DataFrame:
    """Products at or above both volume thresholds."""
    return rates.where((F.col("sold_quantity") >= min_sold) & (F.col("total_quantity_related") >= min_related))


def report_order() -> list:
    """Cancellation report order: rate, cancelled units, related units descending; code, text ascending."""
    return [
        F.desc("cancellation_rate"),
        F.desc("cancelled_quantity"),
        F.desc("total_quantity_related"),
        F.asc("stock_code"),
        F.asc("description"),
    ]



TOP_REPORT_ORDER = ["revenue_rank", "quantity_rank", "stock_code", "description"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return product_lines(read_named(spark, root, "retail_lines"))


def totals_of_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Product totals of all lines, which are dealt out so that invoices can be counted in small parts."""
    lines = read_named(spark, root, "retail_lines")
    return product_totals(dealt_out(lines, successful_sales(product_lines(lines)), "invoice"))


def _ranked_products(spark: SparkSession, root: str, out: str) -> DataFrame:
    totals = materialize(totals_of_all_lines(spark, root), f"{out}/product_totals", replace=True)
    return rank_products(totals)


def top_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the ranked product table and return the stored copy."""
    out = out or run_dir(spark, "top_products")
    write_table(_ranked_products(spark, root, out), f"{out}/top_products")
    return read_table(spark, f"{out}/top_products")


def product_cancellation_rate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cancellation table and return the stored copy."""
    out = out or run_dir(spark, "product_cancellation_rate")
    write_table(cancellation_rates(_lines(spark, root)), f"{out}/product_cancellation_rate")
    return read_table(spark, f"{out}/product_cancellation_rate")


def top_products_report(spark: SparkSession, root: str, max_rank: int = 1000) -> DataFrame:
    """CSV of the products within the first ``max_rank`` revenue ranks (ties at the cut kept)."""
    out = run_dir(spark, "top_products_report")
    ranked = _ranked_products(spark, root, out)
    rows = ranked.where(F.col("revenue_rank") <= max_rank)
    path = export_csv(rows, f"{out}/top_products_csv", TOP_REPORT_ORDER)
    return read_report(spark, path, rows.schema)


def cancellation_report(spark: SparkSession, root: str) -> DataFrame:
    """CSV of products with enough volume, most cancelled first."""
    out = run_dir(spark, "cancellation_report")
    rows = cancellation_report_rows(cancellation_rates(_lines(spark, root)))
    path = export_csv(rows, f"{out}/cancellation_report_csv", report_order())
    return read_report(spark, path, rows.schema)


def top10_products_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue; ties by units, then code and description."""
    totals = totals_of_all_lines(spark, root)
    order = [F.desc("total_revenue"), F.desc("total_quantity_sold"), F.asc("stock_code"), F.asc("description")]
    top = top_n(totals, order, 10)
    return top.select(
        "rank_no",
        "stock_code",
        "description",
        "total_quantity_sold",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "total_invoices",
    )


def top10_products_quantity(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the most units sold; ties by revenue, then code and description."""
    totals = totals_of_all_lines(spark, root)
    order = [F.desc("total_quantity_sold"), F.desc("total_revenue"), F.asc("stock_code"), F.asc("description")]
    top = top_n(totals, order, 10)
    return top.select(
        "rank_no",
        "stock_code",
        "description",
        "total_quantity_sold",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "total_invoices",
    )


def top10_products_returned(spark: SparkSession, root: str) -> DataFrame:
    """The first ten rows of the cancellation report."""
    rows = cancellation_report_rows(cancellation_rates(_lines(spark, root)))
    top = top_n(rows, report_order(), 10)
    return top.select(
        "rank_no",
        "stock_code",
        "description",
        "cancelled_quantity",
        "total_quantity_related",
        "cancellation_rate",
    )


def product_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products sold, total units and total revenue over the product ranking."""
    totals = totals_of_all_lines(spark, root)
    return totals.agg(
        F.count_distinct("stock_code").alias("products"),
        F.sum("total_quantity_sold").cast("long").alias("total_units"),
        F.round(F.sum("total_revenue"), 2).cast("double").alias("total_revenue"),
    )


def non_product_codes(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and amount booked under fee and blank codes, NULL code its own group."""
    fees = _lines(spark, root).where(~F.col("is_product_code"))
    return fees.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_amount").cast("double").alias("amount"),
    )


def product_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units, revenue and invoices per physical product code."""
    sold = successful_sales(_lines(spark, root))
    return sold.groupBy(
        "stock_code", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(
        F.sum("quantity").cast("long").alias("units"),
        F.round(F.sum("total_amount"), 2).cast("double").alias("revenue"),
        F.count_distinct("invoice").alias("invoices"),
    )


def product_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Units and amount returned per product and month next to units sold, with the return rate."""
    whole, cancelled = "decimal(20,0)", F.col("is_cancelled")
    returned = F.col("returned_units").cast(whole)
    moved = (F.col("sold_units") + F.col("returned_units")).cast(whole)
    return (
        _lines(spark, root)
        .where("is_product_code")
        .groupBy("stock_code", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
        .agg(
            F.sum(F.when(~cancelled & (F.col("quantity") > 0), F.col("quantity")).otherwise(0)).alias("sold_units"),
            F.sum(F.when(cancelled, F.abs("quantity")).otherwise(0)).alias("returned_units"),
            F.coalesce(F.sum(F.when(cancelled, F.col("total_amount"))).cast("double"), F.lit(0.0)).alias(
                "returned_amount"
            ),
        )
        .withColumn(
            "return_rate",
            F.coalesce(F.round(returned / F.nullif(moved, F.lit(0).cast(whole)), 4).cast("double"), F.lit(0.0)),
        )
    )


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per number of distinct products on them, by the month of their earliest sale line."""
    invoices = successful_sales(_lines(spark, root)).groupBy("invoice").agg(
        F.min("invoice_date").alias("invoice_date"), F.count_distinct("stock_code").alias("products")
    )
    return invoices.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "products"
    ).agg(F.count("*").alias("invoices"))


def country_product_top5(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` best-selling product codes by revenue in each country.

    The per-country window runs over the (country, code) totals, at most one row
    per product per country, so the largest country is a bounded partition;
    Spark applies the rank limit inside each partition before sorting.
    """
    from pyspark.sql import Window

    sold = successful_sales(_lines(spark, root))
    per = sold.groupBy("country", "stock_code").agg(
        F.round(F.sum("total_amount"), 2).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )
    w = Window.partitionBy("country").orderBy(F.desc("revenue"), F.desc("units"), F.asc("stock_code"))
    ranked = per.withColumn("rank_no", F.row_number().over(w).cast("int")).where(F.col("rank_no") <= n)
    return ranked.select(
        "country", "rank_no", "stock_code", F.col("revenue").cast("double").alias("revenue"), "units"
    )


def description_variants(spark: SparkSession, root: str) -> DataFrame:
    """Product codes sold under two or more cleaned descriptions, with the descriptions listed.

    Descriptions are first reduced to distinct (code, description) pairs with
    line counts, so the list built per code is bounded by its spellings, not
    by its lines.
    """
    physical = _lines(spark, root).where(F.col("is_product_code"))
    pairs = physical.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    per_code = pairs.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast("long").alias("lines"),
        F.array_sort(F.collect_list("description")).alias("descriptions"),
    )
    return per_code.where(F.col("variants") >= 2)


_CODE = "upper(trim(stock_code, ' '))"
_DESC = "coalesce(nullif(trim(description, ' '), ''), 'Unknown Product')"
_CANC = "upper(invoice) LIKE 'C%'"
_AMT2 = "round(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,3)), 2)"
_PHYS = f"coalesce({_CODE} NOT IN ('', 'POST', 'M', 'BANK CHARGES', 'DOT', 'C2'), false)"

PRODUCT_TOTALS_SQL = f"""
SELECT {_CODE} AS stock_code, {_DESC} AS description,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       round(sum({_AMT2}), 2) AS total_revenue,
       count(DISTINCT invoice) AS total_invoices
FROM retail_lines
WHERE {_PHYS} AND NOT ({_CANC}) AND quantity > 0
GROUP BY 1, 2
"""

TOP_PRODUCTS_SQL = f"""
SELECT stock_code, description, total_quantity_sold, CAST(total_revenue AS DOUBLE) AS total_revenue,
       total_invoices,
       CAST(dense_rank() OVER (ORDER BY total_revenue DESC, total_quantity_sold DESC) AS INTEGER)
           AS revenue_rank,
       CAST(dense_rank() OVER (ORDER BY total_quantity_sold DESC, total_revenue DESC) AS INTEGER)
           AS quantity_rank
FROM ({PRODUCT_TOTALS_SQL})
"""

PRODUCT_CANCELLATION_RATE_SQL = f"""
WITH p AS (
  SELECT {_CODE} AS stock_code, {_DESC} AS description, invoice, quantity, {_CANC} AS c
  FROM retail_lines WHERE {_PHYS}
), g AS (
  SELECT stock_code, description,
         CAST(coalesce(sum(CASE WHEN NOT c AND quantity > 0 THEN quantity END), 0) AS BIGINT) AS sold,
         CAST(coalesce(sum(CASE WHEN c THEN abs(quantity) END), 0) AS BIGINT) AS canc,
         count(DISTINCT CASE WHEN NOT c THEN invoice END) AS ok_inv,
         count(DISTINCT CASE WHEN c THEN invoice END) AS c_inv
  FROM p GROUP BY 1, 2
)
SELECT stock_code, description, sold AS sold_quantity, canc AS cancelled_quantity,
       ok_inv AS successful_invoices, c_inv AS cancelled_invoices,
       sold + canc AS total_quantity_related,
       CASE WHEN sold + canc > 0 THEN round(CAST(canc AS DECIMAL(38,12)) / (sold + canc), 4) ELSE 0 END
           ::DOUBLE AS cancellation_rate,
       CASE WHEN sold + canc > 0
            THEN round(round(CAST(canc AS DECIMAL(38,12)) / (sold + canc), 4) * 100, 2) ELSE 0 END
           ::DOUBLE AS cancellation_rate_percent
FROM g
"""

CANCELLATION_REPORT_SQL = f"""
SELECT * FROM ({PRODUCT_CANCELLATION_RATE_SQL})
WHERE sold_quantity >= 1 AND total_quantity_related >= 20
"""

TOP_PRODUCTS_REPORT_SQL = f"SELECT * FROM ({TOP_PRODUCTS_SQL}) WHERE revenue_rank <= 1000"

TOP10_PRODUCTS_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, total_quantity_sold DESC, stock_code,
                                        description) AS INTEGER) AS rank_no,
       stock_code, description, total_quantity_sold, CAST(total_revenue AS DOUBLE) AS total_revenue,
       total_invoices
FROM ({PRODUCT_TOTALS_SQL})
ORDER BY rank_no LIMIT 10
"""

TOP10_PRODUCTS_QUANTITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_quantity_sold DESC, total_revenue DESC, stock_code,
                                        description) AS INTEGER) AS rank_no,
       stock_code, description, total_quantity_sold, CAST(total_revenue AS DOUBLE) AS total_revenue,
       total_invoices
FROM ({PRODUCT_TOTALS_SQL})
ORDER BY rank_no LIMIT 10
"""

TOP10_PRODUCTS_RETURNED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cancellation_rate DESC, cancelled_quantity DESC,
                               total_quantity_related DESC, stock_code, description) AS INTEGER)
           AS rank_no,
       stock_code, description, cancelled_quantity, total_quantity_related, cancellation_rate
FROM ({CANCELLATION_REPORT_SQL})
ORDER BY rank_no LIMIT 10
"""

PRODUCT_KPIS_SQL = f"""
SELECT count(DISTINCT stock_code) AS products, CAST(sum(total_quantity_sold) AS BIGINT) AS total_units,
       CAST(round(sum(total_revenue), 2) AS DOUBLE) AS total_revenue
FROM ({PRODUCT_TOTALS_SQL})
"""

NON_PRODUCT_CODES_SQL = f"""
SELECT {_CODE} AS stock_code, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum({_AMT2}) AS DOUBLE) AS amount
FROM retail_lines WHERE NOT {_PHYS} GROUP BY 1
"""

PRODUCT_MONTHLY_SALES_SQL = f"""
SELECT {_CODE} AS stock_code, CAST(year(invoice_date) AS INTEGER) AS year,
       CAST(month(invoice_date) AS INTEGER) AS month, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum({_AMT2}), 2) AS DOUBLE) AS revenue, count(DISTINCT invoice) AS invoices
FROM retail_lines
WHERE {_PHYS} AND NOT ({_CANC}) AND quantity > 0
GROUP BY 1, 2, 3
"""

COUNTRY_PRODUCT_TOP5_SQL = f"""
WITH t AS (
  SELECT country, {_CODE} AS stock_code, round(sum({_AMT2}), 2) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM retail_lines WHERE {_PHYS} AND NOT ({_CANC}) AND quantity > 0 GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, units DESC, stock_code) AS rn
  FROM t
)
SELECT country, CAST(rn AS INTEGER) AS rank_no, stock_code, CAST(revenue AS DOUBLE) AS revenue, units
FROM r WHERE rn <= 5
"""

DESCRIPTION_VARIANTS_SQL = f"""
WITH p AS (SELECT {_CODE} AS stock_code, {_DESC} AS description FROM retail_lines WHERE {_PHYS})
SELECT stock_code, count(DISTINCT description) AS variants, count(*) AS lines,
       list_sort(list(DISTINCT description)) AS descriptions
FROM p GROUP BY 1 HAVING count(DISTINCT description) >= 2
"""

PHYSICAL_PRODUCTS = """
    SELECT invoice, upper(trim(stock_code, ' ')) AS stock_code, quantity, invoice_date,
           coalesce(upper(invoice) LIKE 'C%', false) AS back,
           CAST(price AS DECIMAL(18,3)) * quantity AS amount
    FROM retail_lines
    WHERE coalesce(upper(trim(stock_code, ' ')) NOT IN ('', 'POST', 'M', 'BANK CHARGES', 'DOT', 'C2'), false)
"""

PRODUCT_MONTHLY_RETURNS_SQL = f"""
WITH p AS ({PHYSICAL_PRODUCTS}),
g AS (SELECT stock_code, year(invoice_date) AS year, month(invoice_date) AS month,
             coalesce(sum(quantity) FILTER (WHERE NOT back AND quantity > 0), 0) AS sold_units,
             coalesce(sum(abs(quantity)) FILTER (WHERE back), 0) AS returned_units,
             coalesce(sum(round(amount, 2)) FILTER (WHERE back), 0) AS returned_amount
      FROM p GROUP BY ALL)
SELECT stock_code, year, month, CAST(sold_units AS BIGINT) AS sold_units,
       CAST(returned_units AS BIGINT) AS returned_units, CAST(returned_amount AS DOUBLE) AS returned_amount,
       coalesce(round(returned_units / nullif(sold_units + returned_units, 0), 4), 0.0) AS return_rate
FROM g
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH p AS ({PHYSICAL_PRODUCTS}),
i AS (SELECT invoice, min(invoice_date) AS t, count(DISTINCT stock_code) AS products
      FROM p WHERE NOT back AND quantity > 0 GROUP BY 1)
SELECT year(t) AS year, month(t) AS month, products, count(*) AS invoices FROM i GROUP BY ALL
"""
