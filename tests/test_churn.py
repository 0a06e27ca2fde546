"""The churn model scores every labelled customer and ranks held-out customers well."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from helpers import data_dir
from tillroll.plans import churn


def test_holdout_auc_and_coverage(spark):
    folder = os.path.join(data_dir(), "sf0.1")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.1 tables")
    scored = churn.churn_model(spark, folder)
    labels = spark.read.parquet(f"{folder}/churn_labels.parquet")
    assert scored.count() == labels.count()
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    held = scored.where(churn.is_held_out()).withColumn("label", F.col("churned").cast("double"))
    counts = {r.churned: r["count"] for r in held.groupBy("churned").count().collect()}
    assert min(counts.values()) >= 50
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(held)
    assert auc >= 0.80


def test_training_excludes_held_out(spark, sf001):
    features = churn.churn_features(
        spark.read.parquet(f"{sf001}/retail_lines.parquet"), spark.read.parquet(f"{sf001}/churn_labels.parquet")
    )
    train = features.where(~churn.is_held_out())
    assert train.where(F.col("customer_id") % 5 == 0).count() == 0
    assert features.count() == spark.read.parquet(f"{sf001}/churn_labels.parquet").count()
