"""Data-quality profiles and line-level reports.

Each profile is one or two aggregations over the lines; where a profile needs
several numbers per column they are computed in one pass and unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import is_cancelled, line_amount
from tillroll.operators.histogram import histogram
from tillroll.operators.ranking import top_n
from tillroll.plans.cleaning import LINE_COLUMNS, customer_lines
from tillroll.plans.customers import CUSTOMER_RFM_SQL, customer_value_rows
from tillroll.sources.storage import dealt_out
from tillroll.sources.tables import read_named


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "retail_lines")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL count per column and the row count, in one pass, one row per column."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns]
    return agg.select(F.explode(F.array(*entries)).alias("e"), "rows").select(
        "e.column_name", "e.null_count", "rows"
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL values per column of the invoice lines, before any filter."""
    return null_counts(_lines(spark, root), LINE_COLUMNS)


def cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct customers and invoices of the customer lines; rows and customers of all lines."""
    raw = _lines(spark, root)
    kept = customer_lines(raw).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"),
    )
    everything = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("customer_id").alias("raw_customers")
    )
    return kept.crossJoin(everything)


def cancel_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customer lines per cancel-flag value, NULL its own group."""
    return customer_lines(_lines(spark, root)).groupBy("is_cancelled").agg(F.count(F.lit(1)).alias("lines"))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of quantity, price and line amount."""
    c = customer_lines(_lines(spark, root))
    measures = ["quantity", "price", "total_amount"]
    stats = []
    for m in measures:
        x = F.col(m).cast("double")
        stats += [
            F.count(x).alias(f"{m}_n"),
            (F.sum(m).cast("double") / F.nullif(F.count(x), F.lit(0))).alias(f"{m}_mean"),
            F.stddev_samp(x).alias(f"{m}_sd"),
            F.min(x).alias(f"{m}_min"),
            F.max(x).alias(f"{m}_max"),
        ]
    one = c.agg(*stats)
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"{m}_n").alias("n"),
            F.col(f"{m}_mean").alias("mean"),
            F.when(F.col(f"{m}_n") >= 2, F.col(f"{m}_sd")).alias("stddev"),
            F.col(f"{m}_min").alias("min_value"),
            F.col(f"{m}_max").alias("max_value"),
        )
        for m in measures
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def top_countries_by_lines(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most customer lines, ties by country text."""
    counts = customer_lines(_lines(spark, root)).groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    return top_n(counts, [F.desc("lines"), F.asc("country")], n).select("rank_no", "country", "lines")


def customer_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose lines carry two or more countries, compared trimmed and case-folded."""
    known = _lines(spark, root).where(F.col("customer_id").isNotNull())
    per = known.groupBy("customer_id").agg(
        F.count_distinct(F.lower(F.trim("country"))).alias("countries"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per.where(F.col("countries") >= 2)


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month: lines, distinct lines, repeated lines and the amount the repeats add.

    Lines are first grouped on all eight fields (NULL equal to NULL); each group
    is one distinct line, and its extra copies carry the repeated amount.
    Equal lines are on one invoice, so lines are dealt out by invoice.
    """
    lines = _lines(spark, root)
    groups = dealt_out(lines, lines.select(*LINE_COLUMNS), "invoice").groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    extra = (F.col("copies") - 1).cast("decimal(20,0)") * line_amount("quantity", "price")
    per_month = groups.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(
        F.sum("copies").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(extra).cast("double").alias("repeated_amount"),
    )
    return per_month.select(
        "year",
        "month",
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
        "repeated_amount",
    )


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice: earliest time, smallest customer and country, lines, units, amount."""
    lines = _lines(spark, root)
    return lines.groupBy("invoice").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.first(is_cancelled("invoice")).alias("is_cancelled"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(line_amount("quantity", "price")).cast("double").alias("amount"),
    ).select("invoice", "invoice_date", "customer_id", "country", "is_cancelled", "lines", "units", "amount")


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded file: lines, lines loaded more than a day after their invoice date, and the worst delay."""
    lines = _lines(spark, root)
    delay = F.datediff(F.to_date("ingested_at"), F.to_date("invoice_date"))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > 1).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.min("invoice_date").alias("oldest_invoice_date"),
        F.max("ingested_at").alias("ingested_at"),
    )


def rfm_histograms(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of recency, frequency and monetary over customers."""
    rfm = customer_value_rows(spark, root, "rfm_histograms")
    return histogram(rfm, {"recency": "recency", "frequency": "frequency", "monetary": "monetary"}, bins)


_CUSTOMER_LINES = """
SELECT *, invoice LIKE 'C%' AS is_cancelled,
       round(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,3)), 2) AS total_amount
FROM retail_lines
WHERE customer_id IS NOT NULL AND description IS NOT NULL AND quantity > 0 AND price > 0
"""
_AMOUNT = "CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,3))"

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS rows "
    f"FROM retail_lines"
    for c in LINE_COLUMNS
)

CARDINALITY_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM ({_CUSTOMER_LINES})) AS rows,
       (SELECT count(DISTINCT customer_id) FROM ({_CUSTOMER_LINES})) AS customers,
       (SELECT count(DISTINCT invoice) FROM ({_CUSTOMER_LINES})) AS invoices,
       (SELECT count(*) FROM retail_lines) AS raw_rows,
       (SELECT count(DISTINCT customer_id) FROM retail_lines) AS raw_customers
"""

CANCEL_FLAG_COUNTS_SQL = f"SELECT is_cancelled, count(*) AS lines FROM ({_CUSTOMER_LINES}) GROUP BY 1"

_CUSTOMER_MEASURES = f"""
SELECT quantity, CAST(price AS DECIMAL(18,3)) AS price, round({_AMOUNT}, 2) AS total_amount
FROM retail_lines
WHERE customer_id IS NOT NULL AND description IS NOT NULL AND quantity > 0 AND price > 0
"""

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({m}) AS n, CAST(avg({m}) AS DOUBLE) AS mean, "
    f"stddev_samp(CAST({m} AS DOUBLE)) AS stddev, CAST(min({m}) AS DOUBLE) AS min_value, "
    f"CAST(max({m}) AS DOUBLE) AS max_value FROM ({_CUSTOMER_MEASURES})"
    for m in ["quantity", "price", "total_amount"]
)

TOP_COUNTRIES_BY_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank_no, country,
       count(*) AS lines
FROM ({_CUSTOMER_LINES}) GROUP BY country ORDER BY rank_no LIMIT 10
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT lower(trim(country, ' '))) AS countries, count(*) AS lines
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT lower(trim(country, ' '))) >= 2
"""

DUPLICATE_LINES_REPORT_SQL = f"""
WITH g AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         count(*) AS copies
  FROM retail_lines GROUP BY ALL
)
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(sum(copies) AS BIGINT) AS lines, count(*) AS distinct_lines,
       CAST(sum(copies) AS BIGINT) - count(*) AS repeated_lines,
       CAST(sum((copies - 1) * {_AMOUNT}) AS DOUBLE) AS repeated_amount
FROM g GROUP BY 1, 2
"""

INVOICE_TOTALS_SQL = f"""
SELECT invoice, min(invoice_date) AS invoice_date, min(customer_id) AS customer_id,
       min(country) AS country, invoice LIKE 'C%' AS is_cancelled, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum({_AMOUNT}) AS DOUBLE) AS amount
FROM retail_lines GROUP BY invoice
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', CAST(invoice_date AS DATE), CAST(ingested_at AS DATE)) > 1)
           AS late_lines,
       CAST(max(date_diff('day', CAST(invoice_date AS DATE), CAST(ingested_at AS DATE))) AS INTEGER)
           AS max_delay_days,
       min(invoice_date) AS oldest_invoice_date, max(ingested_at) AS ingested_at
FROM retail_lines GROUP BY 1
"""


def _histogram_sql(source: str, measures: list[str], bins: int = 30) -> str:
    values = " UNION ALL ".join(f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS x FROM r" for m in measures)
    return f"""
WITH r AS ({source}),
m AS ({values}),
s AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM m WHERE x IS NOT NULL GROUP BY 1),
w AS (SELECT measure, lo, hi,
             CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS start,
             CASE WHEN hi = lo THEN 1.0 / {bins} ELSE (hi - lo) / {bins} END AS width FROM s),
b AS (SELECT m.measure,
             CASE WHEN hi = lo THEN {bins // 2} ELSE least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1}) END AS bin
      FROM m JOIN s USING (measure) WHERE x IS NOT NULL),
c AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT measure, start, width, range AS bin FROM w, range(0, {bins}))
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, start + g.bin * width AS bin_start,
       start + g.bin * width + width AS bin_end, coalesce(n, 0) AS customers
FROM g LEFT JOIN c ON g.measure = c.measure AND g.bin = c.bin
"""


RFM_HISTOGRAMS_SQL = _histogram_sql(CUSTOMER_RFM_SQL, ["recency", "frequency", "monetary"])
