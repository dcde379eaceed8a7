"""Risk jobs: customer value, risk ranking, risk segments and risk-value quadrants.

Scores are each customer's current valid score (latest ``scored_at``, ties to the
larger ``score_id``) of the baseline model unless a job names another model.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.text import nan_to_null
from churnwise.operators import ranking as rk
from churnwise.operators import segments as sg
from churnwise.operators.lineage import materialize
from churnwise.operators.prepare import attach_value, dedupe
from churnwise.operators.scores import FOREST_MODEL
from churnwise.plans import common
from churnwise.sources.sinks import export_results


def customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical and 12-month forward value, expected loss and risk-value score."""
    cust = common.clean_customers(spark, data_dir).select(
        "customerID", nan_to_null("MonthlyCharges").alias("m"), F.col("tenure").cast("double").alias("t")
    )
    scores = common.baseline_scores(spark, data_dir).select("customerID", "churn_probability")
    joined = cust.join(scores, "customerID", "left")
    hist = F.col("m") * F.col("t")
    fwd = F.lit(12.0) * F.col("m")
    return joined.select(
        "customerID",
        "churn_probability",
        hist.alias("historical_clv"),
        fwd.alias("forward_clv"),
        (F.col("churn_probability") * fwd).alias("expected_loss"),
        (F.col("churn_probability") * hist).alias("risk_value_score"),
    )


def risk_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """High or normal risk by the 80th percentile of score, and the relative segment by
    that cut and the mean 12-month value."""
    df = materialize(common.scored_customers_with_loss(spark, data_dir))
    seg = rk.quadrants_relative(df, risk_quantile=0.8, risk_out="risk_segment")
    return seg.select("customerID", "churn_probability", "clv", "expected_loss", "risk_segment", "quadrant_segment")


def quadrant_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total expected loss and customers per relative risk-value segment."""
    df = materialize(common.scored_customers_with_loss(spark, data_dir))
    seg = rk.quadrants_relative(df, risk_quantile=0.8)
    return sg.quadrant_loss(seg)


def scores_with_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current score with the customer's charge and tenure; unmatched ids flagged."""
    scores = common.baseline_scores(spark, data_dir).select("customerID", "churn_probability", "CLV")
    cust = common.clean_customers(spark, data_dir).select(
        "customerID", nan_to_null("MonthlyCharges").alias("MonthlyCharges"), "tenure"
    )
    out = attach_value(scores, cust, cols=("MonthlyCharges", "tenure"), flag="matched")
    return out.select("customerID", "churn_probability", "CLV", "MonthlyCharges", "tenure", "matched")


def high_risk_customers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The retention team's working list: the record of every customer in the riskiest fifth
    by forest score, as it stands in the extract, with score and rank. Ties at the cut all
    belong."""
    customers = dedupe(common.subscribers(spark, data_dir))
    scores = common.baseline_scores(spark, data_dir, model=FOREST_MODEL)
    scored = materialize(customers.join(scores.select("customerID", F.col("churn_probability").alias("predicted_churn_probability")), "customerID"))
    (cut,) = rk.exact_quantiles(scored, "predicted_churn_probability", [0.8])
    listed = rk.risk_rank(scored.filter(F.col("predicted_churn_probability") >= F.lit(cut)), prob="predicted_churn_probability")
    if output_dir:
        export_results(listed, os.path.join(output_dir, "high_risk_customers"), order_by=["risk_rank"])
    return listed


def _proxy_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = common.clean_customers(spark, data_dir)
    scores = common.baseline_scores(spark, data_dir).select("customerID", "churn_probability")
    joined = cust.select("customerID", "Churn", "MonthlyCharges", "tenure").join(scores, "customerID", "left")
    # Read for the cut between low and high values, and again for the labels.
    return materialize(joined.withColumn(
        "proxy_clv", nan_to_null("MonthlyCharges") * F.col("tenure").cast("double")
    ).withColumn("risk_value_score", F.col("churn_probability") * F.col("proxy_clv")))


def _fixed_quadrants(df: DataFrame) -> DataFrame:
    population = df.filter(F.col("churn_probability").isNotNull())
    return rk.quadrants_fixed(
        df, prob="churn_probability", value="proxy_clv", risk_thr=0.5,
        threshold_from=population,
    )


def quadrant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed risk-value quadrant of every customer (NULL without a score or value)."""
    q = _fixed_quadrants(_proxy_value_customers(spark, data_dir))
    return q.select("customerID", "churn_probability", "proxy_clv", "risk_value_score", "quadrant")


def quadrant_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Customers per fixed quadrant, the NULL quadrant included; written largest first."""
    counts = sg.quadrant_counts(_fixed_quadrants(_proxy_value_customers(spark, data_dir)))
    if output_dir:
        export_results(counts, os.path.join(output_dir, "quadrant_counts"), order_by=[F.col("customers").desc()])
    return counts


def clv_risk_quadrants(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The 200 highest-priority high-risk, high-value customers by ``p x proxy_clv``."""
    df = _proxy_value_customers(spark, data_dir)
    complete = df.filter(F.col("churn_probability").isNotNull() & F.col("proxy_clv").isNotNull())
    q = rk.quadrants_fixed(df, value="proxy_clv", threshold_from=complete)
    top = rk.priority_customers(
        q,
        n=200,
        keep=("customerID", "Churn", "MonthlyCharges", "tenure", "proxy_clv", "churn_probability", "risk_value_score"),
    )
    top = top.withColumn("priority_rank", F.col("priority_rank").cast("int"))
    if output_dir:
        export_results(sg.quadrant_counts(q), os.path.join(output_dir, "quadrant_counts"),
                       order_by=[F.col("customers").desc()])
        export_results(top, os.path.join(output_dir, "priority_customers"), order_by=["priority_rank"])
    return top


def risk_rank(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Unique rank of every scored id by current score, riskiest first."""
    scores = common.baseline_scores(spark, data_dir).select("customerID", "churn_probability")
    ranked = rk.risk_rank(scores)
    if output_dir:
        export_results(ranked, os.path.join(output_dir, "risk_rank"), order_by=["risk_rank"])
    return ranked


def top_risk_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, output_dir: str | None = None
) -> DataFrame:
    """Exactly ``ceil(N x fraction)`` riskiest scored ids, tagged as the top bucket."""
    scores = common.baseline_scores(spark, data_dir).select("customerID", "churn_probability")
    top = rk.top_fraction(scores, fraction=fraction)
    if output_dir:
        export_results(top, os.path.join(output_dir, "top_risk"), order_by=["risk_rank"])
    return top


def ranked_forest_predictions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Customers ranked by their forest score with an 80th-percentile high-risk flag."""
    cust = common.clean_customers(spark, data_dir).select("customerID", "Churn")
    scores = common.baseline_scores(spark, data_dir, model=FOREST_MODEL).select("customerID", "churn_probability")
    joined = materialize(cust.join(scores, "customerID", "inner"))
    seg = rk.risk_segment(joined, top=0.2, other="Lower Risk")
    ranked = rk.risk_rank(seg).select("customerID", "Churn", "churn_probability", "risk_rank", "risk_segment")
    if output_dir:
        export_results(ranked, os.path.join(output_dir, "ranked_forest_predictions"), order_by=["risk_rank"])
    return ranked


HIGH_RISK_FEATURES = (
    "Contract", "PaymentMethod", "InternetService", "TechSupport", "OnlineSecurity",
    "PaperlessBilling", "SeniorCitizen",
)


def high_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each feature level's scored customers that are high risk."""
    cust = common.clean_customers(spark, data_dir)
    scores = common.baseline_scores(spark, data_dir).select("customerID", "churn_probability")
    joined = materialize(cust.select("customerID", *HIGH_RISK_FEATURES).join(scores, "customerID", "inner"))
    seg = rk.risk_segment(joined, top=0.2, out="_seg")
    flagged = seg.withColumn("high_risk", F.col("_seg") == "High Risk")
    return sg.high_risk_profile(flagged, HIGH_RISK_FEATURES)


def survival_customer_values(spark: SparkSession, data_dir: str, months: int = 12, output_dir: str | None = None) -> DataFrame:
    """Value of each staying customer over the months they can be expected to stay.

    Each contract term has a retention curve: the share of customers still there after each
    tenure, from those who left and those who were at risk of it. A customer's expected months
    follow from the curve beyond their own tenure, and are worked out once for each tenure.
    """
    customers = materialize(common.labelled_customers(spark, data_dir).filter(F.col("tenure").isNotNull()).select(
        "customerID", F.lower("Contract").alias("contract"), "tenure", nan_to_null("MonthlyCharges").alias("charge"), "churn"))
    counts = customers.groupBy("contract", "tenure").agg(F.count(F.lit(1)).alias("customers"), F.sum("churn").alias("left"))
    term = Window.partitionBy("contract").orderBy("tenure")
    at_risk = counts.withColumn("at_risk", F.sum("customers").over(term.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    curve = materialize(at_risk.withColumn("survival", F.product(1 - F.col("left") / F.col("at_risk")).over(term)))
    if output_dir:
        export_results(curve, os.path.join(output_dir, "retention_curves"), order_by=["contract", "tenure"])
    # One row for each tenure in months, so a contract's curve is short.
    whole = curve.groupBy(F.col("contract").alias("term")).agg(F.array_sort(F.collect_list(F.struct("tenure", "survival"))).alias("steps"))

    def after(month: Column) -> Column:
        return F.element_at(F.filter("steps", lambda s: s["tenure"] <= F.col("tenure") + month), -1)["survival"]

    ahead = F.aggregate(F.sequence(F.lit(1), F.lit(months)), F.lit(0.0), lambda total, month: total + after(month))
    expected = curve.join(whole, F.col("contract").eqNullSafe(F.col("term"))).filter("survival > 0").select(
        "term", F.col("tenure").alias("term_tenure"), "survival", (ahead / F.col("survival")).alias("expected_months"))
    staying = customers.filter("churn = 0").join(expected, F.col("contract").eqNullSafe(F.col("term")) & (F.col("tenure") == F.col("term_tenure")))
    return staying.select("customerID", "contract", "tenure", "survival", "expected_months", (F.col("charge") * F.col("expected_months")).alias("expected_value"))
