"""Evaluation of the stored score models against the churn label.

Rows per model are the labelled customers (tolerant label) that have a current valid
score of that model; metrics are computed for both stored models in one pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluate as ev
from churnwise.operators import ranking as rk
from churnwise.operators.lineage import materialize
from churnwise.operators.scores import BASELINE_MODEL, FOREST_MODEL, current_scores, latest_per_key, valid_score_rows
from churnwise.plans import common
from churnwise.sources.sinks import export_results

STORED_MODELS = (BASELINE_MODEL, FOREST_MODEL)


def labelled_model_scores(spark: SparkSession, data_dir: str, models=STORED_MODELS) -> DataFrame:
    """``model, customerID, churn, churn_probability`` for every stored model."""
    labels = common.labelled_customers(spark, data_dir).select("customerID", "churn")
    scores = common.risk_scores(spark, data_dir).filter(F.col("model").isin(*models))
    cur = current_scores(scores, model=None).select("customerID", "model", "churn_probability")
    return cur.join(labels, "customerID", "inner")


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts of each stored model at ``threshold``."""
    return ev.confusion_counts(labelled_model_scores(spark, data_dir), threshold=threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    conf = ev.confusion_counts(labelled_model_scores(spark, data_dir), threshold=threshold)
    return ev.classification_report(conf)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each stored model, one per distinct score."""
    return ev.roc_curve(labelled_model_scores(spark, data_dir))


def score_model_comparison(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Area under the ROC curve and average precision of each stored model."""
    out = ev.ranking_metrics(labelled_model_scores(spark, data_dir))
    if output_dir:
        export_results(out, os.path.join(output_dir, "metrics_summary"), order_by=["model"])
    return out


def metrics_document(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, output_dir: str | None = None
) -> DataFrame:
    """One nested record per model: confusion matrix, AUC, average precision, accuracy."""
    rows = labelled_model_scores(spark, data_dir)
    conf = ev.confusion_counts(rows, threshold=threshold)
    metrics = ev.ranking_metrics(rows)
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    out = conf.join(metrics, "model", "inner").select(
        "model",
        F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp"))).alias("confusion_matrix"),
        "roc_auc",
        "average_precision",
        F.when(
            (F.col("tn") + F.col("fp") > 0) & (F.col("fn") + F.col("tp") > 0),
            (F.col("tn") + F.col("tp")) / total,
        ).alias("accuracy"),
    )
    if output_dir:
        export_results(out, os.path.join(output_dir, "metrics"), format="json")
    return out


def auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per scoring run and model, to watch quality over time."""
    labels = common.labelled_customers(spark, data_dir).select("customerID", "churn")
    scores = valid_score_rows(common.risk_scores(spark, data_dir))
    per_run = latest_per_key(scores, ["run_id", "model", "customerID"], fields=("score_id", "churn_probability", "scored_at"))
    rows = per_run.join(labels, "customerID", "inner")
    m = ev.ranking_metrics(rows, by=("run_id", "model"))
    return m.select("run_id", "model", "rows", "positives", "roc_auc")


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Calibration of each stored model: labelled customers cut into score deciles at the
    exact interpolated quantiles of that model's scores (ties stay together), with mean
    predicted probability against observed churn rate per decile.

    A well-calibrated model has mean probability close to the observed rate in every
    decile; the money calculations trust probabilities at face value.
    """
    rows = materialize(labelled_model_scores(spark, data_dir))
    models = [r[0] for r in rows.select("model").distinct().orderBy("model").collect()]
    qs = [k / bins for k in range(1, bins)]
    parts = []
    for m in models:
        cuts = rk.exact_quantiles(rows.filter(F.col("model") == m), "churn_probability", qs)
        decile = F.lit(1)
        for c in cuts:
            decile = decile + (F.col("churn_probability") > F.lit(c)).cast("int")
        parts.append(rows.filter(F.col("model") == m).withColumn("decile", decile.cast("int")))
    if not parts:
        return rows.select("model", F.lit(None).cast("int").alias("decile")).limit(0).groupBy("model", "decile").agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("churn_probability").alias("mean_probability"),
            F.avg(F.col("churn").cast("double")).alias("observed_churn_rate"),
            F.min("churn_probability").alias("min_probability"),
            F.max("churn_probability").alias("max_probability"),
        )
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.groupBy("model", "decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg(F.col("churn").cast("double")).alias("observed_churn_rate"),
        F.min("churn_probability").alias("min_probability"),
        F.max("churn_probability").alias("max_probability"),
    )
