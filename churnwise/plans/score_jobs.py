"""Score-table jobs: ingestion, validation, monitoring and de-duplication.

The score table is the largest input and one monitoring id holds a large share of its
rows, so every job here aggregates with map-side partial aggregation; no job sends a
whole customer's or run's rows to one task.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.text import is_number, is_valid_probability, nan_to_null
from churnwise.operators.lineage import materialize
from churnwise.operators.ranking import running_totals, with_neighbours
from churnwise.operators.scores import (
    BASELINE_MODEL,
    PROBE_ID,
    dedupe_score_rows,
    distinct_score_rows,
    latest_per_key,
    score_validity_flags,
    valid_score_rows,
    validity_counts,
)
from churnwise.plans import common
from churnwise.sources.sinks import export_results


class InvalidScoresError(ValueError):
    """Strict validation found missing or out-of-range probabilities."""


def ingest_risk_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest valid score per (customer, model) with the number of distinct valid rows.

    Invalid rows (probability missing or outside [0, 1], value missing) are
    quarantined; a negative value is valid. With ``output_dir`` the rows are read once: the
    log counts what arrived and what is wrong with it while they are.
    """
    scores = common.risk_scores(spark, data_dir)
    if output_dir:
        arrived, once = Observation(), Observation()
        scores = distinct_score_rows(scores.observe(arrived, F.count(F.lit(1)).alias("rows_in")))
        scores = materialize(scores.observe(once, *validity_counts()))
        logging.getLogger(__name__).info("scores: %s", {**arrived.get, **once.get})
    else:
        scores = distinct_score_rows(scores)
    valid_cond = is_valid_probability("churn_probability") & is_number("CLV")
    valid = scores.filter(valid_cond)
    latest = valid.groupBy("customerID", "model").agg(
        F.max(F.struct("scored_at", "score_id", "run_id", "churn_probability", "CLV")).alias("_b"),
        F.count(F.lit(1)).alias("n_valid_rows"),
    )
    out = latest.select(
        "customerID", "model",
        F.col("_b.score_id").alias("score_id"), F.col("_b.run_id").alias("run_id"),
        F.col("_b.churn_probability").alias("churn_probability"), F.col("_b.CLV").alias("CLV"),
        F.col("_b.scored_at").alias("scored_at"), "n_valid_rows",
    )
    if output_dir:
        counts = scores.groupBy("model").agg(
            *[F.count_if(c).alias(k) for k, c in score_validity_flags().items()]
        )
        export_results(counts, os.path.join(output_dir, "validation_counts"), order_by=["model"])
        export_results(scores.filter(~valid_cond), os.path.join(output_dir, "quarantine"), format="parquet")
        export_results(out, os.path.join(output_dir, "latest_scores"), format="parquet")
    return out


def score_quality_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Per model: rows, missing or out-of-range probabilities, missing or negative
    values, and distinct ids unknown to the customer table."""
    scores = distinct_score_rows(common.risk_scores(spark, data_dir))
    flags = score_validity_flags()
    counts = scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in flags.items()]
    )
    known = common.subscribers(spark, data_dir).select("customerID").distinct()
    ids = scores.select("model", "customerID").distinct()
    unknown = ids.join(known, "customerID", "left_anti").groupBy("model").agg(
        F.count(F.lit(1)).alias("unknown_customers")
    )
    out = counts.join(unknown, "model", "left").select(
        "model", "rows", *flags.keys(),
        F.coalesce(F.col("unknown_customers"), F.lit(0)).cast("long").alias("unknown_customers"),
    )
    if strict:
        bad = out.agg(F.sum(F.col("missing_probability") + F.col("invalid_probability"))).collect()[0][0]
        if bad:
            raise InvalidScoresError(f"{bad} score rows have a missing or out-of-range probability")
    return out


def dedup_score_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per score id, columns unchanged, with the number of copies delivered."""
    out = dedupe_score_rows(common.risk_scores(spark, data_dir))
    if output_dir:
        export_results(out, os.path.join(output_dir, "risk_scores_dedup"), format="parquet")
    return out


def approx_risk_threshold(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 80th percentile of valid scores per run and model (exact row counts).

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side; its rank
    error is about ``rows / accuracy``.
    """
    scores = valid_score_rows(distinct_score_rows(common.risk_scores(spark, data_dir)))
    return scores.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("churn_probability", 0.8, accuracy).alias("threshold"),
    )


def approx_scored_customers(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Exact distinct score ids and a HyperLogLog++ estimate of distinct customers per
    run and model.

    Repeated deliveries are dropped first (copies share their run and model), so the
    row count is a plain count and the sketch is built once per group, not once per
    distinct score id as a mixed distinct/approximate aggregate would.
    """
    scores = distinct_score_rows(common.risk_scores(spark, data_dir))
    return scores.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customerID", rsd).alias("approx_customers"),
    )


APPROX_QUANTILES = (0.25, 1 / 3, 0.5, 2 / 3, 0.75)


def approx_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and tertiles of monthly charge and historical value."""
    cust = common.clean_customers(spark, data_dir)
    m = nan_to_null("MonthlyCharges")
    measures = cust.select(
        F.explode(
            F.array(
                F.struct(F.lit("monthly_charges").alias("measure"), m.alias("v")),
                F.struct(F.lit("historical_clv").alias("measure"), (m * F.col("tenure").cast("double")).alias("v")),
            )
        ).alias("_m")
    ).select("_m.measure", "_m.v").filter(F.col("v").isNotNull())
    agg = measures.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(APPROX_QUANTILES), accuracy).alias("_vals"),
    )
    qs = F.array(*[F.lit(float(q)) for q in APPROX_QUANTILES])
    return agg.select(
        "measure", "n", F.explode(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("value"))).alias("_z")
    ).select("measure", F.col("_z.q").alias("q"), "n", F.col("_z.value").alias("value"))


def late_score_report(spark: SparkSession, data_dir: str, late_after_seconds: int = 86400) -> DataFrame:
    """Per run and model: rows arriving more than a day late, their share, the longest
    delay and the arrival window."""
    scores = distinct_score_rows(common.risk_scores(spark, data_dir))
    delay_us = F.unix_micros("received_at") - F.unix_micros("scored_at")
    return scores.withColumn("_delay_us", delay_us).groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay_us") > late_after_seconds * 1_000_000).alias("late_rows"),
        F.max("_delay_us").alias("_max_us"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).select(
        "run_id", "model", "rows", "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        "first_received_at", "last_received_at",
    )


def score_drift_between_runs(spark: SparkSession, data_dir: str, current_run: int = 1006) -> DataFrame:
    """Change of each customer's baseline score from their previous scored run to the
    latest run."""
    scores = valid_score_rows(common.risk_scores(spark, data_dir).filter(F.col("model") == BASELINE_MODEL))
    per_run = latest_per_key(scores, ["customerID", "run_id"], fields=("score_id", "churn_probability", "scored_at"))
    current = per_run.filter(F.col("run_id") == current_run).select(
        "customerID", F.col("churn_probability").alias("current_probability")
    )
    previous = (
        per_run.filter(F.col("run_id") < current_run)
        .groupBy("customerID")
        .agg(F.max(F.struct("run_id", "churn_probability")).alias("_p"))
        .select("customerID", F.col("_p.run_id").alias("previous_run_id"),
                F.col("_p.churn_probability").alias("previous_probability"))
    )
    change = F.col("current_probability") - F.col("previous_probability")
    return current.join(previous, "customerID", "inner").select(
        "customerID", "current_probability", "previous_run_id", "previous_probability",
        change.alias("change"),
        F.when(change > 0, F.lit("up")).when(change < 0, F.lit("down")).otherwise(F.lit("same")).alias("direction"),
    )


def clv_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-to-run change of the customer value (CLV) the scoring runs carry, per customer
    and model, beside the change of the churn score: do value estimates move with the
    scores, and by how much.

    A run's value for a customer and model is the latest row of that run (``scored_at``,
    then ``score_id``) with a usable value (not NULL or NaN, not negative); its score is
    that row's probability when valid. Each run is paired with the customer's previous
    run of the same model. Only subscribers are kept: the monitoring line and unknown ids
    are not customers. ``clv_change_pct`` is NULL when the previous value is 0.

    Each (customer, model, run) is first reduced to one row by an aggregate, so the
    monitoring line's many rows shrink on the map side; the window then spans one
    customer's runs only.
    """
    rows = common.risk_scores(spark, data_dir)
    usable = rows.filter(F.col("CLV").isNotNull() & ~F.isnan("CLV") & (F.col("CLV") >= 0))
    per_run = latest_per_key(
        usable, ["customerID", "model", "run_id"], fields=("score_id", "CLV", "churn_probability", "scored_at")
    )
    per_run = per_run.join(common.subscribers(spark, data_dir).select("customerID"), "customerID", "left_semi")
    prob = F.when(is_valid_probability("churn_probability"), F.col("churn_probability"))
    w = Window.partitionBy("customerID", "model").orderBy("run_id")
    paired = per_run.select(
        "customerID", "model", "run_id", F.col("CLV").alias("clv"), prob.alias("churn_probability")
    ).select(
        "*",
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag("clv").over(w).alias("previous_clv"),
        F.lag("churn_probability").over(w).alias("previous_probability"),
    )
    change = F.col("clv") - F.col("previous_clv")
    return paired.filter(F.col("previous_run_id").isNotNull()).select(
        "customerID", "model", "run_id", "previous_run_id", "clv", "previous_clv",
        change.alias("clv_change"),
        F.when(F.col("previous_clv") != 0, F.lit(100.0) * change / F.col("previous_clv")).alias("clv_change_pct"),
        "churn_probability", "previous_probability",
        (F.col("churn_probability") - F.col("previous_probability")).alias("probability_change"),
    )


def probe_monitor(spark: SparkSession, data_dir: str, probe_id: str = PROBE_ID) -> DataFrame:
    """Counts and spread of the monitoring line's scores per run and model."""
    rows = distinct_score_rows(common.risk_scores(spark, data_dir).filter(F.col("customerID") == probe_id))
    ok = is_valid_probability("churn_probability")
    p = F.when(ok, F.col("churn_probability"))
    return rows.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~ok).alias("invalid_rows"),
        F.min(p).alias("min_probability"),
        F.max(p).alias("max_probability"),
        F.avg(p).alias("mean_probability"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in only one of the customer table and the score table."""
    cust_ids = common.subscribers(spark, data_dir).select("customerID").distinct().withColumn("_c", F.lit(True))
    score_ids = common.risk_scores(spark, data_dir).groupBy("customerID").agg(
        F.count_distinct("score_id").alias("score_rows"), F.max("scored_at").alias("last_scored_at")
    )
    both = cust_ids.join(score_ids, "customerID", "full_outer")
    only = both.filter(F.col("_c").isNull() | F.col("score_rows").isNull())
    return only.select(
        "customerID",
        F.when(F.col("_c").isNotNull(), F.lit("unscored")).otherwise(F.lit("unknown")).alias("side"),
        F.coalesce(F.col("score_rows"), F.lit(0)).cast("long").alias("score_rows"),
        "last_scored_at",
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which score was in force for a customer and model, from when to when, and since when it
    could be known. Equal scores in a row share a period; of scores computed at the same time the
    one with the largest id counts. The monitoring line's many scores are spread over tasks."""
    valid = valid_score_rows(distinct_score_rows(common.risk_scores(spark, data_dir)))
    keys, score = ["customerID", "model"], F.struct("score_id", "churn_probability", "received_at")
    rows = valid.groupBy(*keys, "scored_at").agg(F.max(score).alias("s")).select(*keys, "scored_at", "s.churn_probability", "s.received_at")
    near = with_neighbours(rows, [("scored_at", False)], keys, "churn_probability", "scored_at")
    starts = (F.col("churn_probability_before").isNull() | (F.col("churn_probability_before") != F.col("churn_probability"))).cast("long")
    periods = running_totals(near.withColumn("start", starts), [("scored_at", False)], ["start"], by=keys)
    out = periods.groupBy(*keys, "cum_start").agg(
        F.min("scored_at").alias("valid_from"), F.max_by("scored_at_after", "scored_at").alias("valid_to"),
        F.first("churn_probability").alias("churn_probability"), F.count(F.lit(1)).alias("scores"), F.min("received_at").alias("known_from"))
    return out.drop("cum_start")
