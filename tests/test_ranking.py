"""The distributed ranking operators give exactly what a plain window gives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import tile_of, with_dense_rank, with_positions, with_tiles
from tillroll.operators.selection import with_tiles_by_selection


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        # a third of the rows share one value, the rest are few distinct values
        value = 1 if i % 3 == 0 else rng.randint(1, 40)
        money = round(rng.uniform(-5, 500), 2) if i % 7 else 0.0
        rows.append((i, value, money, rng.choice(["a", "b", "c"])))
    return spark.createDataFrame(rows, "id long, value long, money double, grp string")


@pytest.mark.parametrize("ranges", [60, 8, None])
def test_tiles_equal_ntile(skewed, ranges):
    got = with_tiles(skewed, [("value", False), ("id", True)], 5, "t", ranges=ranges)
    want = skewed.withColumn("w", F.ntile(5).over(Window.orderBy(F.desc("value"), "id")))
    diff = got.join(want, "id").where(F.col("t") != F.col("w")).count()
    assert diff == 0
    sizes = [r["count"] for r in got.groupBy("t").count().collect()]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("ranges", [47, None])
def test_partitioned_tiles_equal_ntile(skewed, ranges):
    got = with_tiles(skewed, [("money", False), ("id", True)], 5, "t", partition_by=["grp"], ranges=ranges)
    w = Window.partitionBy("grp").orderBy(F.desc("money"), "id")
    want = skewed.withColumn("w", F.ntile(5).over(w))
    assert got.join(want, "id").where(F.col("t") != F.col("w")).count() == 0


@pytest.mark.parametrize("ranges", [100, None])
def test_dense_rank_equals_window(skewed, ranges):
    got = with_dense_rank(skewed, [("value", False), ("money", False)], "r", ranges=ranges)
    want = skewed.withColumn("w", F.dense_rank().over(Window.orderBy(F.desc("value"), F.desc("money"))))
    assert got.count() == skewed.count()
    assert got.join(want.select("id", "w"), "id").where(F.col("r") != F.col("w")).count() == 0


def test_positions_are_a_permutation(skewed):
    got = with_positions(skewed, [("value", True), ("id", True)], "p", ranges=31)
    ps = sorted(r.p for r in got.select("p").collect())
    assert ps == list(range(skewed.count()))


def test_small_tile_counts(spark):
    for n, want in [(3, [5, 4, 3]), (7, [5, 5, 4, 4, 3, 2, 1])]:
        df = spark.range(n).select(F.col("id").alias("pos"), F.lit(n).alias("n"))
        got = [6 - r.t for r in df.select(tile_of(F.col("pos"), F.col("n"), 5).alias("t")).orderBy("pos").collect()]
        assert got == want


def test_no_single_partition_window_when_bucketed(skewed):
    got = with_tiles(skewed, [("value", False), ("id", True)], 5, "t", ranges=60)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_scores_do_not_depend_on_partitioning(spark, sf0001):
    from tillroll.plans.cleaning import customer_lines
    from tillroll.plans.customers import rfm_metrics_of, rfm_scores_of

    metrics = rfm_metrics_of(customer_lines(spark.read.parquet(f"{sf0001}/retail_lines.parquet"))).cache()
    cols = ["customer_id", "f_score", "m_score", "r_score"]
    one = rfm_scores_of(metrics.coalesce(1)).select(*cols)
    many = rfm_scores_of(metrics.repartition(7), ranges=9).select(*cols)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    metrics.unpersist()


def test_tiles_match_ntile_on_generated_inputs(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=12, deadline=None)
    @given(
        values=st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=120),
        ranges=st.integers(min_value=1, max_value=40),
        tiles=st.integers(min_value=1, max_value=7),
    )
    def check(values, ranges, tiles):
        df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
        got = with_tiles(df, [("v", False), ("id", True)], tiles, "t", ranges=ranges)
        want = df.withColumn("w", F.ntile(tiles).over(Window.orderBy(F.desc("v"), "id")))
        assert got.join(want, "id").where(F.col("t") != F.col("w")).count() == 0

    check()


def test_partitioned_dense_rank_equals_window(skewed):
    got = with_dense_rank(skewed, [("value", False)], "r", partition_by=["grp"], ranges=90)
    w = Window.partitionBy("grp").orderBy(F.desc("value"))
    want = skewed.withColumn("w", F.dense_rank().over(w))
    assert got.join(want.select("id", "w"), "id").where(F.col("r") != F.col("w")).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 4, 7, 5003])
def test_selected_tiles_equal_ntile_on_tied_data(spark, rows):
    # Half of the rows share one value, others lie far apart.
    value = F.when(F.col("id") % 2 == 0, F.lit(3)).otherwise(F.pmod(F.xxhash64("id"), F.lit(10**12)) - 10**11)
    df = spark.range(rows).select((F.col("id") * 7919 % 10007 - 50).alias("id"), value.alias("v"))
    df = df.withColumn("w", (F.col("v") % 3).cast("int"))
    got = with_tiles_by_selection(df, {"a": (F.col("v"), False), "b": (F.col("w"), True)}, "id", 5)
    want = df.withColumn("a", F.ntile(5).over(Window.orderBy(F.desc("v"), "id"))).withColumn(
        "b", F.ntile(5).over(Window.orderBy("w", "id"))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
