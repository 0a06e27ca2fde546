"""Recency / frequency / monetary (RFM) metrics, scores and segments.

Metrics come from the customer view (paid purchase lines of known customers):

* recency - calendar days from the customer's last purchase date to the
  anchor date (the latest invoice time among those lines, or a given date);
* frequency - distinct invoices;
* monetary - sum of the per-line amounts rounded to cents.

Scores are quintile tiles (``ntile(5)``) with the customer id as tie-breaker, so
equal values can get different scores but the result is deterministic.  Tiles
are computed by the distributed ranking operator: customers are never gathered
in one task, whatever their number.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_n, with_tiles
from tillroll.operators.selection import with_tiles_by_selection
from tillroll.plans.cleaning import customer_lines, silver_customer_table
from tillroll.sources.csv import export_csv, read_report
from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named, read_table, write_table

# Segment rules, tried in order; the first match wins.  Each rule maps score
# names to the allowed values.
SEGMENT_RULES: tuple[tuple[str, dict[str, tuple[int, ...]]], ...] = (
    ("Champions", {"r": (5,), "f": (4, 5), "m": (4, 5)}),
    ("Loyal Customers", {"r": (4, 5), "f": (4, 5)}),
    ("New Customers", {"r": (5,), "f": (1, 2)}),
    ("At Risk", {"r": (1, 2), "f": (4, 5)}),
    ("Big Spenders", {"m": (5,)}),
)
DEFAULT_SEGMENT = "Others"
VIP_SEGMENT = "Champions"

def customer_totals(customers: DataFrame) -> DataFrame:
    """Last invoice time ``_last``, distinct invoices and exact spend per customer."""
    return customers.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        F.round(F.sum(F.col("total_amount").cast("decimal(29,2)")), 2).alias("monetary"),
    )


def rfm_metrics_of(customers: DataFrame, as_of: date | Column | None = None) -> DataFrame:
    """Per customer: recency, frequency and monetary (exact decimal).

    Without ``as_of`` the anchor is the latest invoice time among the given
    lines: a global maximum (partial maxima per task, one row shuffled) joined
    to every customer as a one-row broadcast.
    """
    per = customer_totals(customers)
    if as_of is None:
        anchor = customers.agg(F.to_date(F.max("invoice_date")).alias("_anchor"))
        per = per.crossJoin(F.broadcast(anchor))
    else:
        per = per.withColumn("_anchor", F.to_date(as_of if isinstance(as_of, Column) else F.lit(as_of)))
    return _with_recency(per)


def recency_as_of_latest(totals: DataFrame) -> DataFrame:
    """RFM metrics from stored ``customer_totals``, as of the latest invoice time among them."""
    anchor = totals.agg(F.to_date(F.max("_last")).alias("_anchor"))
    return _with_recency(totals.crossJoin(F.broadcast(anchor)))


def _with_recency(per: DataFrame) -> DataFrame:
    return per.select(
        "customer_id",
        F.datediff("_anchor", F.to_date("_last")).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_scores_of(metrics: DataFrame, partition_by: Sequence[str] = (), **kwargs) -> DataFrame:
    """Add f_score, m_score, r_score (5 is best) and the three-digit rfm_score.

    ``metrics`` should be a stored table, as it is read several times.  Over all customers
    the few customers at whom a score changes are looked up, and then everyone is scored in
    one pass; within ``partition_by`` the customers of each group are ranked.
    """
    orders = {"_f": ("frequency", False), "_m": ("monetary", False), "_r": ("recency", True)}
    if partition_by:
        scored = metrics
        for name, order in orders.items():
            scored = with_tiles(scored, [order, ("customer_id", True)], 5, name, partition_by, **kwargs)
    else:
        # Spend has two decimal places, so in cents it is a whole number.
        whole = {name: F.col(c) * 100 if c == "monetary" else F.col(c) for name, (c, _) in orders.items()}
        scored = with_tiles_by_selection(
            metrics, {name: (whole[name], ascending) for name, (_, ascending) in orders.items()}, "customer_id", 5
        )
    scored = scored.select(
        "*",
        (6 - F.col("_f")).alias("f_score"),
        (6 - F.col("_m")).alias("m_score"),
        (6 - F.col("_r")).alias("r_score"),
    ).drop("_f", "_m", "_r")
    code = F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
    )
    return scored.withColumn("rfm_score", code)


def segment_of(rules=SEGMENT_RULES, default: str = DEFAULT_SEGMENT) -> Column:
    """Label from the first matching rule over r_score, f_score and m_score."""
    expr = None
    for label, conditions in rules:
        cond = F.lit(True)
        for score, allowed in conditions.items():
            cond = cond & F.col(f"{score}_score").isin(list(allowed))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def customer_rfm_of(scored: DataFrame) -> DataFrame:
    """Scored metrics plus the segment, in the published column order, money as double."""
    out = scored.withColumn("segment", segment_of())
    return out.select(
        "customer_id",
        "recency",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        "f_score",
        "m_score",
        "r_score",
        "rfm_score",
        "segment",
    )


def _metrics(spark: SparkSession, root: str, out: str, keep_returns: bool = False) -> DataFrame:
    lines = customer_lines(read_named(spark, root, "retail_lines"), keep_returns=keep_returns)
    return materialize(rfm_metrics_of(lines), f"{out}/rfm_metrics")


def _public_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "customer_id", "recency", "frequency", F.col("monetary").cast("double").alias("monetary")
    )


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RFM metrics of every known customer from paid purchase lines."""
    lines = customer_lines(read_named(spark, root, "retail_lines"))
    return _public_metrics(rfm_metrics_of(lines))


def rfm_metrics_net(spark: SparkSession, root: str) -> DataFrame:
    """RFM metrics over all lines of known customers, so returns and fees count."""
    lines = customer_lines(read_named(spark, root, "retail_lines"), keep_returns=True)
    return _public_metrics(rfm_metrics_of(lines))


def _scores(spark: SparkSession, root: str, job: str, **kwargs) -> DataFrame:
    out = run_dir(spark, job)
    scored = rfm_scores_of(_metrics(spark, root, out), **kwargs)
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        "f_score",
        "m_score",
        "r_score",
        "rfm_score",
    )


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quintile scores and the three-digit code per customer."""
    return _scores(spark, root, "rfm_scores")


def rfm_scores_at_scale(spark: SparkSession, root: str, ranges: int = 64) -> DataFrame:
    """The same scores, computed over many range buckets.

    ``ranges`` fixes how many ranges of customers are ranked side by side, for a
    customer base that outgrows the session's shuffle settings.
    """
    return _scores(spark, root, "rfm_scores_at_scale", ranges=ranges)


def _customer_rfm(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the customer line table, then the customer value table from it; both stored."""
    lines = read_named(spark, root, "retail_lines")
    write_table(silver_customer_table(lines), f"{out}/customer_clean")
    stored_lines = read_table(spark, f"{out}/customer_clean")
    metrics = materialize(rfm_metrics_of(stored_lines), f"{out}/rfm_metrics", replace=True)
    write_table(customer_rfm_of(rfm_scores_of(metrics)), f"{out}/customer_rfm")
    return read_table(spark, f"{out}/customer_rfm")


def customer_rfm(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The customer value table: metrics, scores and segment per customer, stored as Parquet."""
    return _customer_rfm(spark, root, out or run_dir(spark, "customer_rfm"))


def customer_value_rows(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The customer value rows for reports built on them; only the metrics are stored."""
    return customer_rfm_of(rfm_scores_of(_metrics(spark, root, run_dir(spark, job))))


def rfm_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers per score value of R, F and M."""
    rfm = customer_value_rows(spark, root, "rfm_score_distribution")
    long = rfm.select(
        F.explode(
            F.array(
                F.struct(F.lit("R").alias("score_name"), F.col("r_score").alias("score")),
                F.struct(F.lit("F").alias("score_name"), F.col("f_score").alias("score")),
                F.struct(F.lit("M").alias("score_name"), F.col("m_score").alias("score")),
            )
        ).alias("s")
    ).select("s.*")
    return long.groupBy("score_name", "score").agg(F.count(F.lit(1)).alias("customers"))


def segment_counts_of(rfm: DataFrame) -> DataFrame:
    """Customers per segment of a customer value table."""
    return rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per segment."""
    return segment_counts_of(customer_value_rows(spark, root, "segment_counts"))


def segment_share(spark: SparkSession, root: str) -> DataFrame:
    """Customers per segment and their share in percent, one decimal.

    The total comes from a one-row aggregate over the few segment rows.
    """
    counts = segment_counts_of(customer_value_rows(spark, root, "segment_share"))
    total = counts.agg(F.sum("customers").alias("_all"))
    share = F.round(
        F.col("customers").cast("decimal(20,0)") * 100 / F.col("_all").cast("decimal(20,0)"), 1
    )
    return counts.crossJoin(F.broadcast(total)).select(
        "segment", "customers", share.cast("double").alias("share_pct")
    )


def top_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest monetary value, ties by customer id."""
    rfm = customer_value_rows(spark, root, "top_customers")
    top = top_n(rfm, [F.desc("monetary"), F.asc("customer_id")], n)
    return top.select("rank_no", "customer_id", "monetary", "frequency", "recency", "segment")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customer-to-segment table with frequency and monetary value."""
    rfm = customer_value_rows(spark, root, "customer_segments")
    return rfm.select("customer_id", "segment", "frequency", "monetary")


def customer_kpis(spark: SparkSession, root: str, vip: str = VIP_SEGMENT) -> DataFrame:
    """Customers, VIP customers and mean spend and frequency."""
    rfm = customer_value_rows(spark, root, "customer_kpis")
    return rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("segment") == vip).alias("vip_customers"),
        F.avg("monetary").alias("avg_monetary"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
    )


def export_rfm_csv(spark: SparkSession, root: str) -> DataFrame:
    """The whole customer value table as one CSV file ordered by customer id."""
    out = run_dir(spark, "export_rfm_csv")
    rfm = customer_rfm_of(rfm_scores_of(_metrics(spark, root, out)))
    path = export_csv(rfm, f"{out}/customer_rfm_csv", ["customer_id"])
    return read_report(spark, path, rfm.schema)


def country_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers and mean monetary value per (country, segment).

    A customer's country is the one holding most of their customer lines, ties
    by country text; it is found from (customer, country) line counts, so a
    customer with very many lines is reduced before the choice.
    """
    out = run_dir(spark, "country_segment_counts")
    rfm = customer_rfm_of(rfm_scores_of(_metrics(spark, root, out)))
    lines = customer_lines(read_named(spark, root, "retail_lines"))
    per = lines.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("n"))
    home = per.groupBy("customer_id").agg(
        F.min_by("country", F.struct(-F.col("n"), F.col("country"))).alias("country")
    )
    joined = rfm.join(home, "customer_id")
    return joined.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("monetary").alias("avg_monetary")
    )


_AMT2 = "round(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,3)), 2)"
_CUSTOMER_LINES = """
SELECT * FROM retail_lines
WHERE customer_id IS NOT NULL AND description IS NOT NULL AND quantity > 0 AND price > 0
"""

RFM_METRICS_SQL = f"""
WITH c AS ({_CUSTOMER_LINES}), a AS (SELECT CAST(max(invoice_date) AS DATE) AS anchor FROM c)
SELECT customer_id,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), (SELECT anchor FROM a)) AS INTEGER) AS recency,
       count(DISTINCT invoice) AS frequency,
       CAST(round(sum({_AMT2}), 2) AS DOUBLE) AS monetary
FROM c GROUP BY customer_id
"""

RFM_METRICS_NET_SQL = f"""
WITH c AS (SELECT * FROM retail_lines WHERE customer_id IS NOT NULL),
     a AS (SELECT CAST(max(invoice_date) AS DATE) AS anchor FROM c)
SELECT customer_id,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), (SELECT anchor FROM a)) AS INTEGER) AS recency,
       count(DISTINCT invoice) AS frequency,
       CAST(round(sum({_AMT2}), 2) AS DOUBLE) AS monetary
FROM c GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
s AS (
  SELECT *,
         CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
         CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS m_score,
         CAST(6 - ntile(5) OVER (ORDER BY recency, customer_id) AS INTEGER) AS r_score
  FROM m
)
SELECT customer_id, recency, frequency, monetary, f_score, m_score, r_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
FROM s
"""

CUSTOMER_RFM_SQL = f"""
SELECT *,
  CASE WHEN r_score = 5 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
       WHEN r_score >= 4 AND f_score >= 4 THEN 'Loyal Customers'
       WHEN r_score = 5 AND f_score <= 2 THEN 'New Customers'
       WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
       WHEN m_score = 5 THEN 'Big Spenders'
       ELSE 'Others' END AS segment
FROM ({RFM_SCORES_SQL})
"""

RFM_SCORE_DISTRIBUTION_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL})
SELECT 'R' AS score_name, r_score AS score, count(*) AS customers FROM r GROUP BY 2
UNION ALL SELECT 'F', f_score, count(*) FROM r GROUP BY 2
UNION ALL SELECT 'M', m_score, count(*) FROM r GROUP BY 2
"""

SEGMENT_COUNTS_SQL = f"SELECT segment, count(*) AS customers FROM ({CUSTOMER_RFM_SQL}) GROUP BY 1"

SEGMENT_SHARE_SQL = f"""
WITH s AS ({SEGMENT_COUNTS_SQL})
SELECT segment, customers,
       CAST(round(CAST(customers AS DECIMAL(20,0)) * 100 / (SELECT sum(customers) FROM s), 1) AS DOUBLE)
           AS share_pct
FROM s
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, monetary, frequency, recency, segment
FROM ({CUSTOMER_RFM_SQL}) ORDER BY rank_no LIMIT 10
"""

CUSTOMER_SEGMENTS_SQL = f"SELECT customer_id, segment, frequency, monetary FROM ({CUSTOMER_RFM_SQL})"

CUSTOMER_KPIS_SQL = f"""
SELECT count(*) AS customers, count(*) FILTER (WHERE segment = 'Champions') AS vip_customers,
       avg(monetary) AS avg_monetary, CAST(avg(frequency) AS DOUBLE) AS avg_frequency
FROM ({CUSTOMER_RFM_SQL})
"""

COUNTRY_SEGMENT_COUNTS_SQL = f"""
WITH c AS ({_CUSTOMER_LINES}),
n AS (SELECT customer_id, country, count(*) AS n FROM c GROUP BY 1, 2),
h AS (SELECT customer_id, country FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn FROM n)
      WHERE rn = 1)
SELECT h.country, r.segment, count(*) AS customers, avg(r.monetary) AS avg_monetary
FROM ({CUSTOMER_RFM_SQL}) r JOIN h USING (customer_id)
GROUP BY 1, 2
"""
