"""Shared inputs of the jobs: cleaned customers and current scores read from a data folder.

Each job function takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``subscribers``, ``risk_scores``, ``legacy_subscribers``, ``offers``,
``model_coefficients``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.text import nan_to_null, read_churn_label
from churnwise.operators.lineage import checkpoint_folder
from churnwise.operators.prepare import clean_subscribers, expected_loss
from churnwise.operators.scores import BASELINE_MODEL, current_scores
from churnwise.operators.targeting import load_offers
from churnwise.sources.tables import read_table


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_scores")


def legacy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_subscribers")


def offers(spark: SparkSession, data_dir: str):
    return load_offers(read_table(spark, data_dir, "offers"))


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_coefficients")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers once each, text trimmed, case kept."""
    return clean_subscribers(subscribers(spark, data_dir))


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers with a readable label in ``churn``; unreadable labels left out."""
    cust = clean_customers(spark, data_dir)
    return cust.withColumn("churn", read_churn_label("Churn")).filter(F.col("churn").isNotNull())


def baseline_scores(spark: SparkSession, data_dir: str, model: str = BASELINE_MODEL) -> DataFrame:
    """Each customer's current valid score of ``model``."""
    return current_scores(risk_scores(spark, data_dir), model=model)


def scored_customers_with_loss(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Customers with a current baseline score and a charge: ``clv = months x charge`` and
    ``expected_loss = p x clv``."""
    cust = clean_customers(spark, data_dir).select(
        "customerID", nan_to_null("MonthlyCharges").alias("MonthlyCharges")
    ).filter(F.col("MonthlyCharges").isNotNull())
    scores = baseline_scores(spark, data_dir).select("customerID", "churn_probability")
    joined = cust.join(scores, "customerID", "inner")
    joined = joined.withColumn("clv", F.lit(float(months)) * F.col("MonthlyCharges"))
    return expected_loss(joined, prob="churn_probability", value="clv")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the shared state folder, so state written there
    survives the loss of an executor or a restart of the job."""
    return os.path.join(checkpoint_folder(spark), f"{purpose}-{uuid.uuid4().hex}")
