"""Churn scoring: which customers will stop buying, learned from purchase history.

Features are per-customer aggregates of the lines dated before the cutoff
(recency, frequency, monetary value, tenure, activity spread, returns), built
with one aggregation; the model is a Spark ML gradient-boosted tree pipeline
trained on labelled customers outside the hold-out set (customer id divisible
by 5), and every labelled customer is scored, including those with no lines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import is_cancelled, line_amount
from tillroll.sources.storage import run_dir
from tillroll.sources.tables import read_named

HOLDOUT_MODULUS = 5
FEATURES = [
    "recency_days",
    "tenure_days",
    "invoices",
    "purchase_days",
    "active_months",
    "lines",
    "units",
    "spend",
    "spend_per_invoice",
    "return_lines",
    "return_share",
    "recent_invoices_90",
    "recent_spend_90",
    "days_between_purchases",
]


def churn_features(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per labelled customer with history features up to their cutoff date.

    Lines are first reduced to one row per (customer, invoice, day), so the
    join with the labels never carries a heavy account's individual lines.
    Customers with no lines before the cutoff get neutral values (no
    activity, recency and tenure of -1) so that they still receive a score.
    """
    known = lines.where(F.col("customer_id").isNotNull())
    per_invoice = known.groupBy("customer_id", "invoice", F.to_date("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("n_units"),
        F.sum(line_amount("quantity", "price")).alias("amount"),
        F.count_if(is_cancelled("invoice", null_as=False)).alias("n_returned"),
    )
    history = per_invoice.join(labels.select("customer_id", "cutoff_date"), "customer_id").where(
        F.col("day") < F.col("cutoff_date")
    )
    recent = F.datediff("cutoff_date", "day") <= 90
    per = history.groupBy("customer_id", "cutoff_date").agg(
        F.max("day").alias("_last"),
        F.min("day").alias("_first"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("day").alias("purchase_days"),
        F.count_distinct(F.trunc("day", "month")).alias("active_months"),
        F.sum("n_lines").alias("lines"),
        F.sum("n_units").alias("units"),
        F.sum("amount").cast("double").alias("spend"),
        F.sum("n_returned").alias("return_lines"),
        F.count_distinct(F.when(recent, F.col("invoice"))).alias("recent_invoices_90"),
        F.sum(F.when(recent, F.col("amount"))).cast("double").alias("recent_spend_90"),
    )
    per = per.select(
        "*",
        F.datediff("cutoff_date", "_last").alias("recency_days"),
        F.datediff("cutoff_date", "_first").alias("tenure_days"),
        (F.col("spend") / F.col("invoices")).alias("spend_per_invoice"),
        (F.col("return_lines") / F.col("lines")).alias("return_share"),
        (F.datediff("_last", "_first") / F.greatest(F.col("purchase_days") - 1, F.lit(1))).alias(
            "days_between_purchases"
        ),
    ).drop("cutoff_date", "_last", "_first")
    out = labels.select("customer_id", "churned").join(per, "customer_id", "left")
    fills = {c: 0.0 for c in FEATURES}
    fills.update({"recency_days": -1.0, "tenure_days": -1.0})
    return out.select(
        "customer_id", "churned", *[F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c) for c in FEATURES]
    )


def is_held_out(customer_id: str = "customer_id") -> F.Column:
    """True for customers kept out of training (id divisible by 5)."""
    return F.col(customer_id) % HOLDOUT_MODULUS == 0


def fit_churn_model(features: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on the training customers only (hold-out excluded)."""
    train = features.where(~is_held_out()).withColumn("label", F.col("churned").cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.15, seed=seed),
        ]
    )
    return pipeline.fit(train)


def score_customers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Churn probability (probability of label 1) for every customer in ``features``."""
    scored = model.transform(features)
    return scored.select(
        "customer_id",
        F.col("churned").cast("int").alias("churned"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on non-held-out labelled customers, save the model, score every labelled customer."""
    out = run_dir(spark, "churn_model")
    features = churn_features(read_named(spark, root, "retail_lines"), read_named(spark, root, "churn_labels"))
    features.write.parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    model = fit_churn_model(features)
    model.write().save(f"{out}/model")
    return score_customers(PipelineModel.load(f"{out}/model"), features)
