"""Cleaned lines stored so that dashboard filters read only a small part of the files.

Months, countries and products are each cut into a few neighbouring ranges of values, and
lines are stored by the combination of the three.  A filter on any of them looks up the
ranges it needs and skips the folders of all others; within a folder, Parquet's own
statistics skip further.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import as_double, clean_code
from tillroll.plans.cleaning import sales_lines
from tillroll.sources.storage import run_dir
from tillroll.sources.tables import read_named, read_table, write_table

#: Number of ranges for each filter: months, countries, products.
RANGES = {"month": 6, "country": 4, "stock_code": 6}


def _value(name: str) -> Column:
    return F.trunc("invoice_date", "month") if name == "month" else F.col(name)


def _range_column(name: str) -> str:
    return f"{name}_range"


def store_lines(lines: DataFrame, out: str, ranges: dict[str, int] = RANGES) -> DataFrame:
    """Write the cleaned lines below ``out``, replacing earlier content, and return them.

    The ranges are cut over the distinct values, which are as many as there are months,
    countries and products, not lines.
    """
    spark = lines.sparkSession
    stored = _cleaned(lines)
    for name, count in ranges.items():
        values = stored.select(_value(name).alias("value")).where("value IS NOT NULL").distinct()
        cut = values.withColumn("range", F.ntile(count).over(Window.orderBy("value")))
        write_table(cut, f"{out}/ranges/{name}")
        found = read_table(spark, f"{out}/ranges/{name}").withColumnRenamed("range", _range_column(name))
        # Lines without a value go to the first range.
        stored = (
            stored.join(found, _value(name) == F.col("value"), "left")
            .drop("value")
            .fillna(1, [_range_column(name)])
        )
    folders = [_range_column(name) for name in ranges]
    write_table(stored.hint("rebalance", *folders), f"{out}/lines", partition_by=folders)
    return read_table(spark, f"{out}/lines")


def _cleaned(lines: DataFrame) -> DataFrame:
    """The sales view with the cleaned product code."""
    coded = lines.withColumn("stock_code", clean_code("stock_code"))
    view = sales_lines(coded, keep=["stock_code"])
    return view.withColumns({c: as_double(c) for c in ("price", "total_amount")})


def stored_lines(
    spark: SparkSession,
    out: str,
    months: list[date] | None = None,
    countries: list[str] | None = None,
    codes: list[str] | None = None,
) -> DataFrame:
    """Stored lines of the given months (first days), countries and products; None means all."""
    found = read_table(spark, f"{out}/lines")
    for name, wanted in (("month", months), ("country", countries), ("stock_code", codes)):
        if wanted is not None:
            ranges = read_table(spark, f"{out}/ranges/{name}").where(F.col("value").isin(wanted))
            needed = [r["range"] for r in ranges.select("range").distinct().collect()]
            found = found.where(F.col(_range_column(name)).isin(needed) & _value(name).isin(wanted))
    return found.drop(*(_range_column(name) for name in RANGES))


def file_ranges(stored: DataFrame) -> DataFrame:
    """Lines per stored file, with its first and last month, country and product code."""
    month = F.trunc("invoice_date", "month")
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.min("country").alias("first_country"),
        F.max("country").alias("last_country"),
        F.min("stock_code").alias("first_code"),
        F.max("stock_code").alias("last_code"),
    )
    # Names are given from the folder of the month range on; file names alone may repeat.
    return files.withColumn("file", F.substring_index("file", "/", -1 - len(RANGES)))


def dashboard_line_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the lines and list the files with the values they hold."""
    out = out or run_dir(spark, "dashboard_line_store")
    return file_ranges(store_lines(read_named(spark, root, "retail_lines"), out))
