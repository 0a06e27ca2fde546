"""Returned products traced to the purchases before them: the last one, or unit by unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.cleaning import product_lines
from tillroll.sources.storage import dealt_out
from tillroll.sources.tables import read_named

ITEM = ["invoice", "customer_id", "stock_code"]


def purchases_and_returns(products: DataFrame) -> DataFrame:
    """Units, time and amount of each product per invoice and customer, returns marked ``is_return``."""
    cancelled = F.col("is_cancelled")
    return (
        products.where(F.col("is_product_code") & (cancelled | (F.col("quantity") > 0)))
        .groupBy(*ITEM, cancelled.alias("is_return"))
        .agg(
            F.sum(F.abs(F.col("quantity").cast("long"))).alias("units"),
            F.min("invoice_date").alias("at"),
            F.sum("total_amount").alias("amount"),
        )
    )


def match_returns(products: DataFrame) -> DataFrame:
    """Each return with the latest earlier purchase of the same customer and product.

    Lines are summed per invoice, customer and product first.  Purchases and returns
    of a customer and product are then walked in time order, each return taking the
    last purchase seen: returns sort before purchases of the same minute, and of
    several purchases in one minute the smallest invoice comes last.  Returns of
    unknown customers match nothing and skip the walk.
    """
    items = purchases_and_returns(products).drop("amount")
    purchase = F.struct("invoice", "at", "units")
    known = items.where(F.col("customer_id").isNotNull())
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy(
        "at", F.desc("is_return"), F.desc("invoice")
    )
    last = F.last(F.when(~F.col("is_return"), purchase), ignorenulls=True)
    matched = known.withColumn("purchase", last.over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    guests = items.where(F.col("customer_id").isNull())
    return (
        matched.unionByName(guests, allowMissingColumns=True)
        .where("is_return")
        .select(
            *ITEM,
            F.col("at").alias("return_date"),
            F.col("units").alias("returned_units"),
            F.col("purchase.invoice").alias("purchase_invoice"),
            F.col("purchase.at").alias("purchase_date"),
            F.col("purchase.units").alias("purchased_units"),
            F.datediff("at", "purchase.at").alias("days_to_return"),
        )
    )


def return_purchase_match(spark: SparkSession, root: str) -> DataFrame:
    """Every returned product with the purchase before it and the days between them."""
    return match_returns(product_lines(read_named(spark, root, "retail_lines"), keep=["customer_id"]))


def settle_returns(products: DataFrame) -> DataFrame:
    """Every returned unit assigned to a purchase, first in, first out.

    ``products`` is best dealt out by customer and product; each step then follows in place.

    Purchased units of a customer and product lie in a row, in the order they were bought.
    Returns take them from the front, but never units bought later.  If all returns so far
    asked for R units, and P were bought before, then R - P of them found nothing, unless more
    did at an earlier return.  So running sums and a running minimum give the stretch of units
    that each return takes, and cutting the row wherever a purchase or a return begins gives
    the result, without comparing returns with purchases.
    """
    item = ["customer_id", "stock_code"]
    known = purchases_and_returns(products).where("customer_id IS NOT NULL AND units > 0")
    # Returns come before purchases of the same minute.
    in_time = Window.partitionBy(*item).orderBy("at", F.desc("is_return"), "invoice")
    so_far, earlier = (in_time.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    is_return, units = F.col("is_return"), F.col("units")
    summed = known.withColumns(
        {
            "bought": F.sum(F.when(is_return, 0).otherwise(units)).over(so_far),
            "returned": F.sum(F.when(is_return, units).otherwise(0)).over(so_far),
        }
    ).withColumn("spare", F.when(is_return, F.col("bought") - F.col("returned")))
    lacking = [F.least(F.lit(0), F.coalesce(F.min("spare").over(w), F.lit(0))) for w in (earlier, so_far)]
    placed = summed.select(
        *ITEM,
        "is_return",
        "at",
        "units",
        "amount",
        F.when(is_return, F.col("returned") - units + lacking[0]).otherwise(F.col("bought") - units).alias("start"),
        F.when(is_return, F.col("returned") + lacking[1]).otherwise(F.col("bought")).alias("end"),
    )
    # Returns that found nothing take no stretch of the row; they stand behind it.
    stretch = F.col("end") > F.col("start")
    along = Window.partitionBy(*item).orderBy(~stretch, "start", "end", "is_return", "invoice")
    up_to_here = along.rowsBetween(Window.unboundedPreceding, 0)
    event = F.struct("invoice", "at", "units", "amount", "end")
    pieces = placed.withColumns(
        {
            "back": F.last(F.when(stretch & is_return, event), ignorenulls=True).over(up_to_here),
            "purchase": F.last(F.when(stretch & ~is_return, event), ignorenulls=True).over(up_to_here),
            "next": F.lead(F.when(stretch, F.col("start"))).over(along),
        }
    )
    # A purchase begins where the one before it ends, so every stretch lies in one.
    length = F.least(F.coalesce("next", "back.end"), F.col("back.end"), F.col("purchase.end")) - F.col("start")
    settled = F.struct(
        F.col("back.invoice").alias("invoice"),
        F.col("back.at").alias("return_date"),
        F.col("purchase.invoice").alias("purchase_invoice"),
        F.col("purchase.at").alias("purchase_date"),
        length.alias("units"),
        (F.col("purchase.amount").cast("double") * length / F.col("purchase.units")).alias("paid_amount"),
    )
    short = units - (F.col("end") - F.col("start"))
    unmatched = F.struct(
        "invoice",
        F.col("at").alias("return_date"),
        F.lit(None).cast("string").alias("purchase_invoice"),
        F.lit(None).cast(products.schema["invoice_date"].dataType).alias("purchase_date"),
        short.alias("units"),
        F.lit(None).cast("double").alias("paid_amount"),
    )
    found = F.array(
        F.when(stretch & (length > 0) & F.col("back").isNotNull(), settled), F.when(is_return & (short > 0), unmatched)
    )
    return pieces.select(*item, F.explode(F.array_compact(found)).alias("r")).select(
        "r.invoice", *item, "r.return_date", "r.purchase_invoice", "r.purchase_date", "r.units", "r.paid_amount"
    )


def returned_units_by_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Returned units with the purchase they came from and what was paid for them."""
    lines = read_named(spark, root, "retail_lines")
    products = product_lines(lines, keep=["customer_id"]).where("customer_id IS NOT NULL AND is_product_code")
    return settle_returns(dealt_out(lines, products, "customer_id", "stock_code"))


RETURN_PURCHASE_MATCH_SQL = """
WITH l AS (
  SELECT invoice, customer_id, upper(trim(stock_code, ' ')) AS stock_code, quantity, invoice_date,
         upper(invoice) LIKE 'C%' AS cancelled FROM retail_lines),
p AS (SELECT * FROM l WHERE stock_code NOT IN ('', 'POST', 'M', 'BANK CHARGES', 'DOT', 'C2')),
r AS (SELECT invoice, customer_id, stock_code, min(invoice_date) AS return_date,
             CAST(sum(abs(quantity)) AS BIGINT) AS returned_units FROM p WHERE cancelled GROUP BY 1, 2, 3),
b AS (SELECT invoice, customer_id, stock_code, min(invoice_date) AS purchase_date,
             CAST(sum(quantity) AS BIGINT) AS purchased_units
      FROM p WHERE NOT cancelled AND quantity > 0 GROUP BY 1, 2, 3),
m AS (SELECT r.*, b.invoice AS purchase_invoice, purchase_date, purchased_units,
             row_number() OVER (PARTITION BY r.invoice, r.customer_id, r.stock_code
                                ORDER BY purchase_date DESC NULLS LAST, b.invoice) AS n
      FROM r LEFT JOIN b ON b.customer_id = r.customer_id AND b.stock_code = r.stock_code
                        AND purchase_date < return_date)
SELECT * EXCLUDE (n), CAST(date_diff('day', purchase_date, return_date) AS INTEGER) AS days_to_return
FROM m WHERE n = 1
"""
