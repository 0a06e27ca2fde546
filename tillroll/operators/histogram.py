"""Equal-width histograms computed in Spark.

For each measure the range [min, max] is split into ``bins`` equal bins, the
maximum falling in the last one; a constant measure gets the range value ± 0.5
with every value in the middle bin.  Minimum and maximum come from a one-row
per-measure aggregate that is broadcast; counts are a plain aggregation by
(measure, bin) and empty bins are filled from a generated bin list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, measures: dict[str, str | Column], bins: int = 30) -> DataFrame:
    """Rows (measure, bin, bin_start, bin_end, customers) for every measure and bin."""
    pairs = [
        F.struct(F.lit(name).alias("measure"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("x"))
        for name, c in measures.items()
    ]
    values = df.select(F.explode(F.array(*pairs)).alias("v")).select("v.*").where(F.col("x").isNotNull())
    stats = values.groupBy("measure").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    constant = F.col("hi") == F.col("lo")
    stats = stats.select(
        "measure",
        "lo",
        "hi",
        F.when(constant, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("start"),
        F.when(constant, F.lit(1.0) / bins).otherwise((F.col("hi") - F.col("lo")) / bins).alias("width"),
    )
    index = F.when(constant, F.lit(bins // 2)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))), F.lit(bins - 1))
    )
    counts = (
        values.join(F.broadcast(stats), "measure")
        .select("measure", index.cast("int").alias("bin"))
        .groupBy("measure", "bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = stats.select(
        "measure", "start", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    out = grid.join(counts, ["measure", "bin"], "left")
    bin_start = F.col("start") + F.col("bin") * F.col("width")
    return out.select(
        "measure",
        "bin",
        bin_start.alias("bin_start"),
        (bin_start + F.col("width")).alias("bin_end"),
        F.coalesce(F.col("customers"), F.lit(0).cast("long")).alias("customers"),
    )
