"""Groups of customers with similar buying habits, found in the data itself.

The three habits (days since the last purchase, number of purchases, money spent) are put on a
comparable scale, and k-means looks for the groups.  Customers with the same three figures
count as one weighted point, so they always share a group.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.customers import rfm_metrics
from tillroll.sources.storage import materialize, run_dir

MEASURES = ("recency", "frequency", "monetary")
GROUPS = 6
#: Starts of the search; the grouping with the smallest distances is kept.
STARTS = 8


def grouped_by_habit(metrics: DataFrame, k: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """``metrics`` with ``group_no``, 1 for the group that spends most on average.

    Every measure x becomes ln(1 + x) and is then centred and divided by its standard
    deviation over all customers.  With fewer than ``k`` different customers each one is
    a group.  An empty table gives an empty result.
    """
    folder = run_dir(metrics.sparkSession, "customer_groups")
    metrics = materialize(metrics.select("customer_id", *MEASURES), f"{folder}/metrics")
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in MEASURES]
    scale = metrics.agg(
        *[F.avg(x).alias(f"mean_{c}") for c, x in zip(MEASURES, logs, strict=True)],
        *[F.stddev_pop(x).alias(f"width_{c}") for c, x in zip(MEASURES, logs, strict=True)],
    )
    scaled = [
        F.when(F.col(f"width_{c}") > 1e-12, (x - F.col(f"mean_{c}")) / F.col(f"width_{c}")).otherwise(0.0).alias(f"x_{c}")
        for c, x in zip(MEASURES, logs, strict=True)
    ]
    points = metrics.groupBy(*MEASURES).agg(F.count("*").cast("double").alias("customers"))
    points = materialize(
        VectorAssembler(inputCols=[f"x_{c}" for c in MEASURES], outputCol="habits").transform(
            points.crossJoin(F.broadcast(scale)).select(*MEASURES, "customers", *scaled)
        ),
        f"{folder}/points",
    )
    few = points.limit(k + 1).count()
    if few <= k:
        found = points.withColumn("found", F.row_number().over(Window.orderBy(*MEASURES)))
    else:
        search = KMeans(
            k=k, featuresCol="habits", predictionCol="found", weightCol="customers", maxIter=200, tol=1e-5
        )
        models = [search.setSeed(seed).fit(points) for seed in range(starts)]
        found = min(models, key=lambda model: model.summary.trainingCost).transform(points)
    found = materialize(found.select(*MEASURES, "customers", "found"), f"{folder}/found")
    means = found.groupBy("found").agg(
        (F.sum(F.col("monetary") * F.col("customers")) / F.sum("customers")).alias("mean")
    )
    # One row per group.
    order = means.select("found", F.row_number().over(Window.orderBy(F.desc("mean"), "found")).alias("group_no"))
    return metrics.join(found.join(F.broadcast(order), "found"), list(MEASURES)).select(
        "customer_id", *MEASURES, "group_no"
    )


def customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Six groups of customers by recency, frequency and money spent."""
    return grouped_by_habit(rfm_metrics(spark, root))
