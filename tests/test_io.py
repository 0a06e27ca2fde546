"""CSV sources and reports, and table writes that keep or replace their schema."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from tillroll.sources.tables import SchemaMismatchError, read_table, write_table


def test_keep_schema_rejects_a_changed_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "kept")
    write_table(spark.range(3).toDF("n"), path, keep_schema=True)
    write_table(spark.range(4).toDF("n"), path, keep_schema=True)
    assert read_table(spark, path).count() == 4
    with pytest.raises(SchemaMismatchError):
        write_table(spark.range(2).select(F.col("id").cast("string").alias("n")), path, keep_schema=True)
    assert read_table(spark, path).count() == 4


def test_replace_schema_when_allowed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "replaced")
    write_table(spark.range(3).toDF("n"), path)
    write_table(spark.range(2).select(F.col("id").cast("string").alias("m")), path)
    assert read_table(spark, path).columns == ["m"]
    assert len(glob.glob(os.path.join(path, "*.parquet"))) >= 1


def test_a_failed_write_keeps_the_old_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "safe")
    write_table(spark.range(1000).toDF("n"), path)
    # Made-up failure: one task of the new version breaks after others have written.
    failing = spark.range(0, 2000, 1, 8).select(
        F.when(F.col("id") == 1999, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("n")
    )
    with pytest.raises(Exception, match="broken"):
        write_table(failing, path)
    assert read_table(spark, path).count() == 1000
    assert glob.glob(os.path.join(scratch_dir, "safe.draft-*")) == []
    write_table(read_table(spark, path).where("n < 10"), path)
    assert read_table(spark, path).count() == 10
