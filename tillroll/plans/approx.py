"""Approximate summaries that are cheap enough to refresh on every dashboard load.

* distinct customers and invoices per month and country - HyperLogLog++
  sketches (``approx_count_distinct``), merged map-side, a few kilobytes per
  group whatever the data size;
* quintile cut-offs of the RFM measures - ``percentile_approx`` with a rank
  error of one part in ten thousand;
* products holding at least one percent of product lines - Misra-Gries
  summaries, a fixed number of counters per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import clean_code
from tillroll.operators.sketches import heavy_hitters
from tillroll.plans.cleaning import customer_lines
from tillroll.plans.customers import rfm_metrics_of
from tillroll.sources.tables import read_named

# Relative standard deviation of the distinct-count sketches (precision 14).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
QUINTILE_CUTS = (0.2, 0.4, 0.6, 0.8)


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers and invoices per (year, month, country)."""
    lines = read_named(spark, root, "retail_lines")
    return lines.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "country"
    ).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"),
        F.approx_count_distinct("invoice", DISTINCT_RSD).alias("approx_invoices"),
    )


def approx_monetary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 20/40/60/80 % cut-offs of recency, frequency and monetary over customers."""
    metrics = rfm_metrics_of(customer_lines(read_named(spark, root, "retail_lines")))
    cuts = F.array(*[F.lit(q) for q in QUINTILE_CUTS])
    one = metrics.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), cuts, QUANTILE_ACCURACY).alias(m)
            for m in ("recency", "frequency", "monetary")
        ]
    )
    rows = [
        F.struct(F.lit(m).alias("measure"), F.lit(q).alias("q"), F.col(m)[i].alias("value"))
        for m in ("recency", "frequency", "monetary")
        for i, q in enumerate(QUINTILE_CUTS)
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_heavy_hitter_products(
    spark: SparkSession, root: str, min_share: float = 0.01, capacity: int = 2000
) -> DataFrame:
    """Cleaned stock codes with at least ``min_share`` of all coded lines, from one sketch pass.

    Estimates undercount by at most n / (capacity + 1); codes are kept when the
    estimate reaches ``min_share`` minus that bound, so no code at or above the
    share is missed.
    """
    lines = read_named(spark, root, "retail_lines")
    coded = lines.select(clean_code("stock_code").alias("stock_code")).where(
        F.col("stock_code").isNotNull() & (F.col("stock_code") != F.lit(""))
    )
    estimates = heavy_hitters(coded, "stock_code", capacity)
    slack = F.col("rows") / F.lit(capacity + 1)
    kept = estimates.where(F.col("estimate") >= F.col("rows") * F.lit(min_share) - slack)
    return kept.select(
        F.col("value").alias("stock_code"),
        F.col("estimate").alias("approx_lines"),
        (F.col("estimate") / F.col("rows")).alias("share"),
    )
