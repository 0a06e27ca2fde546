"""Small tables built by the tests, written as a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = (
    "invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
    "price double, customer_id bigint, country string, source_file string, ingested_at timestamp_ntz"
)

FEED_SCHEMA = (
    "file_name string, line_no bigint, invoice string, stock_code string, description string, "
    "quantity string, invoice_date string, price string, customer_id string, country string"
)


def data_dir() -> str:
    """The folder of table sets named by TEST_DATA_DIR; skips the test when it is not set."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return value


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# The edge fixture: fifteen invented invoice lines covering upper- and lower-case
# cancellations, padded and lower-case codes, fee codes, blank and missing
# descriptions, zero and fractional prices, guest lines and a repeated line.
EDGE_ROWS = [
    ("1001", "85048", "GLASS BALL", 12, "2010-12-01 07:45:00", 6.95, 1, "United Kingdom"),
    ("1001", "79323p", " PINK LIGHTS ", 10, "2010-12-01 07:45:00", 2.50, 1, "United Kingdom"),
    ("1001", "POST", "POSTAGE", 1, "2010-12-01 07:45:00", 18.00, 1, "United Kingdom"),
    ("1002", "85048", "GLASS BALL", 6, "2010-12-31 23:59:00", 6.95, 2, "France"),
    ("1002", "85048", "GLASS BALL", 6, "2010-12-31 23:59:00", 6.95, 2, "France"),
    ("C1003", "85048", "GLASS BALL", -4, "2011-01-01 00:01:00", 6.95, 2, "France"),
    ("c1004", "79323P", "PINK LIGHTS", -2, "2011-01-05 10:00:00", 2.50, 1, "United Kingdom"),
    ("1005", "22041", 'FRAME 7" SINGLE, RED', 5, "2011-01-10 12:00:00", 0.001, 3, "EIRE"),
    ("1006", "21232", None, -9, "2011-01-11 09:00:00", 0.0, None, "United Kingdom"),
    ("1007", "21232", "  ", 3, "2011-01-12 09:00:00", 1.25, 4, "Germany"),
    ("1008", " m ", "Manual", 1, "2011-01-15 09:00:00", 100.00, 5, "Germany"),
    ("C1009", "22087", "CAFÉ BUNTING", -1, "2011-01-20 09:00:00", 2.95, 6, "Japan"),
    ("C1010", "M", "Manual", 1, "2011-01-21 09:00:00", 7.00, 6, "Japan"),
    ("1011", "79323P", "PINK LIGHTS", 20, "2011-01-31 18:00:00", 2.50, 1, "United Kingdom"),
    ("1012", "", "NO CODE", 2, "2011-01-31 18:30:00", 1.00, None, "Unspecified"),
]


def edge_lines(spark: SparkSession) -> DataFrame:
    rows = [
        (*r[:4], ts(r[4]), r[5], r[6], r[7], "lines_20110201_n000.csv", ts("2011-02-01 01:30:00"))
        for r in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)
