"""Proof that stored raw lines hold exactly the delivered content.

Equal row counts do not show a changed character or two rows swapped between files.
Each file is therefore summed up on both sides by its row count and a hash that does not
depend on row order; only files whose sums differ are compared row by row.  For a load
without faults that is two scans and a shuffle of one row per file and task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import materialize

log = logging.getLogger(__name__)


def row_hash(columns: list[str], seed: int = 0) -> Column:
    """64-bit hash of a row; NULL, empty text and a value in another column all differ."""
    missing = [F.col(c).isNull() for c in columns]
    return F.xxhash64(F.lit(seed), *columns, *missing)


def file_sums(rows: DataFrame, columns: list[str], file_column: str = "file_name") -> DataFrame:
    """Per file: its rows and two sums of row hashes, the same for any order of the rows."""
    sums = [F.sum(row_hash(columns, seed).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return rows.groupBy(file_column).agg(F.count(F.lit(1)).alias("rows"), *sums)


def content_differences(delivered: DataFrame, stored: DataFrame, files: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``files`` that one side holds more often: their columns, ``fault`` and ``copies``.

    ``fault`` is ``missing`` for delivered rows without a stored partner, ``unexpected``
    for the opposite; ``copies`` says how many rows are left over.
    """
    sides = delivered.select(*columns, F.lit(1).alias("side")).unionByName(
        stored.select(*columns, F.lit(-1).alias("side"))
    )
    surplus = sides.join(files, "file_name", "left_semi").groupBy(*columns).agg(F.sum("side").alias("surplus"))
    return surplus.where("surplus != 0").select(
        *columns,
        F.when(F.col("surplus") > 0, "missing").otherwise("unexpected").alias("fault"),
        F.abs("surplus").alias("copies"),
    )


def audit_content(delivered: DataFrame, stored: DataFrame, out: str) -> DataFrame:
    """Compare delivered rows with stored rows per file, as multisets of whole rows.

    Both hold ``file_name`` and the same columns.  Returns one row per file on either side:
    rows on both sides, delivered rows without an equal stored one, stored rows without an
    equal delivered one, and whether all match.  The differing rows are stored at
    ``out/differences``; a mismatch is logged, not raised.
    """
    columns = delivered.columns
    ours, theirs = (
        file_sums(rows, columns).withColumnsRenamed({c: f"{side}_{c}" for c in ("rows", "sum_1", "sum_2")})
        for side, rows in (("delivered", delivered), ("stored", stored))
    )
    equal = [F.col(f"delivered_{c}").eqNullSafe(F.col(f"stored_{c}")) for c in ("rows", "sum_1", "sum_2")]
    files = materialize(
        ours.join(theirs, "file_name", "full_outer").withColumn("alike", equal[0] & equal[1] & equal[2]),
        f"{out}/files",
    )
    suspects = files.where("NOT alike").select("file_name")
    differences = materialize(content_differences(delivered, stored, suspects, columns), f"{out}/differences")
    faults = differences.groupBy("file_name").agg(
        *(
            F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0)).alias(f"{fault}_rows")
            for fault in ("missing", "unexpected")
        )
    )
    counts = ["delivered_rows", "stored_rows", "missing_rows", "unexpected_rows"]
    report = materialize(
        files.join(faults, "file_name", "left")
        .select("file_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))
        .withColumn("matches", (F.col("missing_rows") == 0) & (F.col("unexpected_rows") == 0)),
        f"{out}/report",
    )
    wrong = report.where("NOT matches").count()
    if wrong:
        log.warning("%s files are not stored as delivered; see %s/differences", wrong, out)
    return report


LOAD_CONTENT_AUDIT_SQL = """
WITH sides AS (
  SELECT *, 1 AS side FROM delivered UNION ALL SELECT *, -1 AS side FROM stored),
d AS (
  SELECT file_name, sum(side) AS surplus, count(*) FILTER (WHERE side = 1) AS delivered_rows,
         count(*) FILTER (WHERE side = -1) AS stored_rows
  FROM sides
  GROUP BY file_name, line_no, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country)
SELECT file_name, CAST(sum(delivered_rows) AS BIGINT) AS delivered_rows,
       CAST(sum(stored_rows) AS BIGINT) AS stored_rows,
       CAST(sum(greatest(surplus, 0)) AS BIGINT) AS missing_rows,
       CAST(sum(greatest(-surplus, 0)) AS BIGINT) AS unexpected_rows,
       sum(abs(surplus)) = 0 AS matches
FROM d GROUP BY 1
"""
