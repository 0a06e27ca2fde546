"""Customer behaviour over time: cohorts, monthly spend, purchase gaps, RFM snapshots.

Everything starts from per-customer aggregates (per customer and month, per
customer and day), which are orders of magnitude smaller than the lines, and
windows are partitioned by customer over those aggregates: even an account
holding a tenth of all lines has at most one row per month or per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.cleaning import customer_lines
from tillroll.plans.customers import rfm_metrics_of, rfm_scores_of, segment_of
from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named

NO_SEGMENT = "None"


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return customer_lines(read_named(spark, root, "retail_lines"))


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def customer_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend, invoices and units per customer and calendar month."""
    c = _customers(spark, root)
    return c.groupBy(
        "customer_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(
        F.sum("total_amount").cast("double").alias("spend"),
        F.count_distinct("invoice").alias("invoices"),
        F.sum("quantity").cast("long").alias("units"),
    )


def customer_monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per first-purchase month and month offset: active customers, retention and revenue."""
    c = _customers(spark, root)
    per_month = c.groupBy("customer_id", _month_index(F.col("invoice_date")).alias("m")).agg(
        F.sum("total_amount").alias("revenue")
    )
    first = F.min("m").over(Window.partitionBy("customer_id"))
    tagged = per_month.withColumn("cohort", first)
    cells = tagged.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort")
    )
    cells = cells.withColumn("cohort_size", size)
    cohort_month = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return cells.select(
        cohort_month.alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        F.col("revenue").cast("double").alias("revenue"),
    )


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with two or more purchase days: days, mean and largest gap, first and last day."""
    c = _customers(spark, root)
    days = c.select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
        F.min("day").alias("first_purchase"),
        F.max("day").alias("last_purchase"),
    )
    per = per.where(F.col("purchase_days") >= 2)
    # Consecutive gaps add up to last - first, so their mean is that span over (days - 1).
    mean = F.datediff("last_purchase", "first_purchase") / (F.col("purchase_days") - 1)
    return per.select(
        "customer_id",
        "purchase_days",
        mean.cast("double").alias("mean_gap_days"),
        "max_gap_days",
        "first_purchase",
        "last_purchase",
    )


def rfm_snapshot(customers: DataFrame, as_of: date, work_path: str) -> DataFrame:
    """customer_rfm as it stood at the end of ``as_of``: lines up to that day, anchored on it."""
    upto = customers.where(F.col("invoice_date") < F.date_add(F.lit(as_of), 1))
    metrics = materialize(rfm_metrics_of(upto, as_of=as_of), work_path)
    scored = rfm_scores_of(metrics)
    return scored.withColumn("segment", segment_of())


def monthly_snapshot_metrics(customers: DataFrame) -> DataFrame:
    """RFM metrics of every customer at every month end from their first month on.

    Per (customer, month) partials - last purchase, spend, invoices first seen
    that month - are accumulated with running window aggregates per customer.
    Month ends are those of the months present in the lines.
    """
    m = _month_index(F.col("invoice_date"))
    first_seen = customers.groupBy("customer_id", "invoice").agg(F.min(m).alias("m"))
    new_invoices = first_seen.groupBy("customer_id", "m").agg(F.count(F.lit(1)).alias("new_invoices"))
    partials = customers.groupBy("customer_id", m.alias("m")).agg(
        F.max("invoice_date").alias("last_in_month"),
        F.sum(F.col("total_amount").cast("decimal(29,2)")).alias("spend"),
    )
    months = customers.select(m.alias("m")).distinct()
    firsts = partials.groupBy("customer_id").agg(F.min("m").alias("first_m"))
    top = months.agg(F.max("m").alias("last_m"))
    grid = (
        firsts.crossJoin(F.broadcast(top))
        .select("customer_id", F.explode(F.sequence("first_m", "last_m")).alias("m"))
        .join(F.broadcast(months), "m")
    )
    cells = grid.join(partials, ["customer_id", "m"], "left").join(new_invoices, ["customer_id", "m"], "left")
    w = Window.partitionBy("customer_id").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    as_of = F.last_day(F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)))
    running = cells.select(
        "customer_id",
        as_of.alias("as_of"),
        F.max("last_in_month").over(w).alias("_last"),
        F.sum(F.coalesce("new_invoices", F.lit(0))).over(w).alias("frequency"),
        F.round(F.sum(F.coalesce("spend", F.lit(0).cast("decimal(29,2)"))).over(w), 2).alias("monetary"),
    )
    return running.select(
        "as_of",
        "customer_id",
        F.datediff("as_of", F.to_date("_last")).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
    )


def monthly_rfm_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """RFM scores and segment of every customer at each month end.

    Scores are tiles within each month end, computed with the distributed
    ranking operator partitioned by ``as_of``.
    """
    out = run_dir(spark, "monthly_rfm_snapshots")
    metrics = materialize(monthly_snapshot_metrics(_customers(spark, root)), f"{out}/snapshot_metrics")
    scored = rfm_scores_of(metrics, partition_by=["as_of"]).withColumn("segment", segment_of())
    return scored.select(
        "as_of",
        "customer_id",
        "recency",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        "segment",
    )


def rfm_segment_migration(
    spark: SparkSession,
    root: str,
    start: date = date(2022, 12, 31),
    end: date = date(2023, 12, 31),
) -> DataFrame:
    """Customers per (segment at ``start``, segment at ``end``); 'None' when new since ``start``."""
    out = run_dir(spark, "rfm_segment_migration")
    customers = _customers(spark, root)
    before = rfm_snapshot(customers, start, f"{out}/metrics_start").select(
        "customer_id", F.col("segment").alias("from_segment")
    )
    after = rfm_snapshot(customers, end, f"{out}/metrics_end").select(
        "customer_id", F.col("segment").alias("to_segment")
    )
    moved = after.join(before, "customer_id", "left").select(
        F.coalesce("from_segment", F.lit(NO_SEGMENT)).alias("from_segment"), "to_segment"
    )
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


_AMT2 = "round(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,3)), 2)"
_CUSTOMER_LINES = f"""
SELECT *, {_AMT2} AS total_amount FROM retail_lines
WHERE customer_id IS NOT NULL AND description IS NOT NULL AND quantity > 0 AND price > 0
"""

CUSTOMER_MONTHLY_SPEND_SQL = f"""
SELECT customer_id, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(sum(total_amount) AS DOUBLE) AS spend, count(DISTINCT invoice) AS invoices,
       CAST(sum(quantity) AS BIGINT) AS units
FROM ({_CUSTOMER_LINES}) GROUP BY 1, 2, 3
"""

CUSTOMER_MONTHLY_COHORTS_SQL = f"""
WITH c AS (SELECT customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS m, total_amount
           FROM ({_CUSTOMER_LINES})),
f AS (SELECT customer_id, min(m) AS cohort FROM c GROUP BY 1),
cells AS (SELECT f.cohort, c.m - f.cohort AS k, count(DISTINCT c.customer_id) AS active,
                 sum(c.total_amount) AS revenue
          FROM c JOIN f USING (customer_id) GROUP BY 1, 2),
sizes AS (SELECT cohort, count(*) AS n FROM f GROUP BY 1)
SELECT make_date(CAST(cells.cohort // 12 AS INTEGER), CAST(cells.cohort % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(k AS INTEGER) AS month_offset, n AS cohort_size, active AS active_customers,
       active / n AS retention, CAST(revenue AS DOUBLE) AS revenue
FROM cells JOIN sizes USING (cohort)
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM ({_CUSTOMER_LINES})),
g AS (SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, min(day) AS first_purchase, max(day) AS last_purchase
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

_SNAPSHOT = """
m AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(invoice_date) AS DATE), DATE '{d}') AS INTEGER) AS recency,
         count(DISTINCT invoice) AS frequency, round(sum(total_amount), 2) AS monetary
  FROM ({lines}) WHERE invoice_date < DATE '{d}' + INTERVAL 1 DAY GROUP BY 1
),
s AS (
  SELECT *, 6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS f,
            6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS ms,
            6 - ntile(5) OVER (ORDER BY recency, customer_id) AS r
  FROM m
)
SELECT customer_id,
  CASE WHEN r = 5 AND f >= 4 AND ms >= 4 THEN 'Champions'
       WHEN r >= 4 AND f >= 4 THEN 'Loyal Customers'
       WHEN r = 5 AND f <= 2 THEN 'New Customers'
       WHEN r <= 2 AND f >= 4 THEN 'At Risk'
       WHEN ms = 5 THEN 'Big Spenders'
       ELSE 'Others' END AS segment
FROM s
"""

RFM_SEGMENT_MIGRATION_SQL = f"""
WITH a AS (WITH {_SNAPSHOT.format(d='2022-12-31', lines=_CUSTOMER_LINES)}),
     b AS (WITH {_SNAPSHOT.format(d='2023-12-31', lines=_CUSTOMER_LINES)})
SELECT coalesce(a.segment, 'None') AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM b LEFT JOIN a USING (customer_id) GROUP BY 1, 2
"""

MONTHLY_RFM_SNAPSHOTS_SQL = f"""
WITH c AS ({_CUSTOMER_LINES}),
months AS (SELECT DISTINCT last_day(CAST(invoice_date AS DATE)) AS as_of FROM c),
m AS (
  SELECT months.as_of, c.customer_id,
         CAST(date_diff('day', CAST(max(c.invoice_date) AS DATE), months.as_of) AS INTEGER) AS recency,
         count(DISTINCT c.invoice) AS frequency, CAST(round(sum(c.total_amount), 2) AS DOUBLE) AS monetary
  FROM months JOIN c ON c.invoice_date < months.as_of + INTERVAL 1 DAY
  GROUP BY 1, 2
),
s AS (
  SELECT *,
    CAST(6 - ntile(5) OVER (PARTITION BY as_of ORDER BY recency, customer_id) AS INTEGER) AS r_score,
    CAST(6 - ntile(5) OVER (PARTITION BY as_of ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
    CAST(6 - ntile(5) OVER (PARTITION BY as_of ORDER BY monetary DESC, customer_id) AS INTEGER) AS m_score
  FROM m
)
SELECT *,
  CASE WHEN r_score = 5 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
       WHEN r_score >= 4 AND f_score >= 4 THEN 'Loyal Customers'
       WHEN r_score = 5 AND f_score <= 2 THEN 'New Customers'
       WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
       WHEN m_score = 5 THEN 'Big Spenders'
       ELSE 'Others' END AS segment
FROM s
"""
