"""Targeting jobs: which offer each customer should get, and how many to target.

All of them rank or price customers with a current baseline score and a monthly
charge, valued at 12 months of charge (``clv``) with expected loss ``L = p x clv``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.text import is_number
from churnwise.operators import targeting as tg
from churnwise.operators.lineage import materialize
from churnwise.operators.prepare import attach_value
from churnwise.operators.ranking import global_rank, quadrants_relative, running_totals
from churnwise.operators.scores import BASELINE_MODEL, current_scores
from churnwise.plans import common
from churnwise.sources.sinks import export_results
from churnwise.sources.tables import require_columns


def offer_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and offer: expected loss, cost, rate, saved revenue and profit."""
    df = common.scored_customers_with_loss(spark, data_dir)
    out = tg.offer_economics(df, common.offers(spark, data_dir))
    return out.select(
        "customerID", "offer_name", "expected_loss", "cost", "success_rate",
        "expected_saved_revenue", "expected_profit",
    )


def best_offer_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most profitable offer per customer, even when it loses money."""
    df = common.scored_customers_with_loss(spark, data_dir)
    out = tg.best_offer_forced(df, common.offers(spark, data_dir))
    return out.select(
        "customerID", "expected_loss", "forced_best_option", "forced_best_profit",
        "forced_best_cost", "forced_best_success_rate", "forced_best_expected_saved_revenue",
    )


def best_offer_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most profitable offer when it makes money, else no intervention."""
    df = common.scored_customers_with_loss(spark, data_dir)
    out = tg.best_offer_optional(df, common.offers(spark, data_dir))
    return out.select(
        "customerID", "expected_loss", "best_retention_option", "best_retention_profit",
        "best_retention_cost", "best_retention_success_rate", "best_expected_saved_revenue",
    )


def offer_choice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, cost and profit per profit-only offer choice, every option present."""
    offers = common.offers(spark, data_dir)
    df = tg.best_offer_optional(common.scored_customers_with_loss(spark, data_dir), offers)
    return tg.offer_choice_counts(df, offers)


def _wide_curve(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    offers = common.offers(spark, data_dir)
    df = common.scored_customers_with_loss(spark, data_dir)
    return tg.strategy_curve(df, offers), offers


def strategy_curve(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Wide profit curve over 100 target rates, ranking by expected loss."""
    curve, offers = _wide_curve(spark, data_dir)
    out = curve.drop("cumulative_profit")
    if output_dir:
        export_results(out, os.path.join(output_dir, "strategy_curve"), order_by=["target_rate_pct"])
    return out


def marginal_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit added by each further percent targeted under the forced offer mix."""
    curve, _ = _wide_curve(spark, data_dir)
    return tg.marginal_profit(curve)


def strategy_curve_long(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The profit curve in long form: the forced mix and each single offer."""
    curve, offers = _wide_curve(spark, data_dir)
    out = tg.strategy_curve_long(curve, offers)
    if output_dir:
        export_results(out, os.path.join(output_dir, "strategy_curve_long"),
                       order_by=["target_rate_pct", "strategy_curve"])
    return out


def best_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most profitable target rate per strategy (lowest rate among ties)."""
    curve, offers = _wide_curve(spark, data_dir)
    long = tg.strategy_curve_long(curve, offers)
    best = tg.best_target_rate(long, "incremental_profit_value", by=["strategy_curve"])
    return best.select(
        F.col("strategy_curve").alias("strategy"),
        F.col("target_rate_pct").alias("best_target_rate_pct"),
        "customers_targeted",
        F.col("incremental_profit_value").alias("profit"),
    )


def best_target_rate_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most profitable target rate of the forced offer mix from each scoring run's own
    scores, to see whether the campaign size should change between runs."""
    offers = common.offers(spark, data_dir)
    charges = common.clean_customers(spark, data_dir).filter(is_number("MonthlyCharges")).select("customerID", "MonthlyCharges")
    scores = current_scores(common.risk_scores(spark, data_dir), keys=("run_id", "customerID"), fields=("churn_probability",))
    loss = F.col("churn_probability") * 12.0 * F.col("MonthlyCharges")
    priced = tg.best_offer_forced(scores.join(charges, "customerID").withColumn("expected_loss", loss), offers)
    kept = priced.select("run_id", "customerID", "expected_loss", F.col("forced_best_profit").alias("profit"))
    ranked = running_totals(kept, [("expected_loss", True), ("customerID", False)], ["profit"], by=["run_id"])
    sizes = ranked.groupBy("run_id").agg(F.max("cum_rows").alias("customers_scored"))
    targets = sizes.select("*", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("best_target_rate_pct")).withColumn(
        "cum_rows", F.greatest(F.lit(1), F.expr("customers_scored * best_target_rate_pct div 100")))
    curve = targets.join(ranked.select("run_id", "cum_rows", F.col("cum_profit").alias("profit")), ["run_id", "cum_rows"])
    best = tg.best_target_rate(curve, "profit", step="best_target_rate_pct", by=["run_id"])
    return best.select("run_id", "customers_scored", "best_target_rate_pct", F.col("cum_rows").alias("customers_targeted"), "profit")


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign's expected profit per target rate beside the profit that the customers
    who did leave would have brought with the same offers."""
    labels = common.labelled_customers(spark, data_dir).select("customerID", F.col("churn").cast("long").alias("churn"))
    priced = tg.best_offer_forced(common.scored_customers_with_loss(spark, data_dir).join(labels, "customerID"), common.offers(spark, data_dir))
    observed = F.col("churn") * F.col("clv") * F.col("forced_best_success_rate") - F.col("forced_best_cost")
    ranked = global_rank(priced.withColumn("observed_profit", observed), [("expected_loss", True), ("customerID", False)])
    sums = {"churners_targeted": F.col("churn"), "expected_profit": F.col("forced_best_profit"), "observed_profit": F.col("observed_profit")}
    totals = tg.prefix_totals(ranked, ranked.count(), sums, rule="floor_min1")
    churners = F.max("churners_targeted").over(Window.partitionBy())  # 100 rows; the last has all churners
    return totals.select(
        F.col("k").alias("target_rate_pct"), F.col("n_k").alias("customers_targeted"), F.col("churners_targeted").cast("long").alias("churners_targeted"),
        F.try_divide(F.col("churners_targeted").cast("double"), churners.cast("double")).alias("churner_share"), "expected_profit", "observed_profit")


def _budget_steps(spark: SparkSession, data_dir: str, offers: Sequence[tg.Offer]) -> tuple[DataFrame, DataFrame, float]:
    """Each customer's sensible options, the steps between them with running totals in the order
    in which a budget takes them, and what it costs to take all steps.

    Moving a customer from one sensible option to the next dearer one brings less profit a
    dollar each time, so taking all customers' steps by profit a dollar respects their order.
    """
    scored = common.scored_customers_with_loss(spark, data_dir).select("customerID", "expected_loss")
    priced = [F.struct(F.lit(float(o.cost)).alias("cost"), (F.col("expected_loss") * o.success_rate - o.cost).alias("profit"), F.lit(i).alias("offer"))
              for i, o in enumerate(offers)]
    none = F.struct(F.lit(0.0).alias("cost"), F.lit(0.0).alias("profit"), F.lit(-1).alias("offer"))

    def gain(a: Column, b: Column) -> Column:
        return (b["profit"] - a["profit"]) / (b["cost"] - a["cost"])

    # Options on the upper hull of profit over cost: no step brings more a dollar than the one before.
    options = F.array_sort(F.array(none, *priced))
    better = F.filter("options", lambda o: ~F.exists("options", lambda x: (x["cost"] <= o["cost"]) & (
        (x["profit"] > o["profit"]) | ((x["profit"] == o["profit"]) & ((x["cost"] < o["cost"]) | (x["offer"] < o["offer"]))))))
    hull = F.filter("better", lambda o: ~F.exists("better", lambda a: (a["cost"] < o["cost"]) & F.exists(
        "better", lambda b: (b["cost"] > o["cost"]) & (gain(a, b) >= gain(a, o)))))
    plans = materialize(scored.withColumn("options", options).withColumn("better", better).withColumn("hull", hull).drop("options", "better"))
    full = plans.agg(F.sum(F.element_at("hull", -1)["cost"])).first()[0] or 0.0
    pair = F.posexplode(F.zip_with(F.slice("hull", F.lit(1), F.size("hull") - 1), F.slice("hull", F.lit(2), F.size("hull") - 1), lambda a, b: F.struct(
        (b["cost"] - a["cost"]).alias("spent"), gain(a, b).alias("rate")))).alias("step", "s")
    steps = plans.filter(F.size("hull") > 1).select("customerID", pair).select("customerID", "step", "s.spent", "s.rate")
    steps = steps.withColumns({"gained": F.col("spent") * F.col("rate"), "first": (F.col("step") == 0).cast("long")})
    return plans, running_totals(steps, [("rate", True), ("customerID", False), ("step", False)], ["spent", "gained", "first"]), full


def budget_offer_plan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Who gets which offer, or none, so that expected profit is highest within a budget.

    The budget is half of what it would cost to give everyone the most profitable offer.
    Moving a customer from one sensible option to the next dearer one brings less profit a
    dollar each time, so the steps of all customers are taken in the order of profit a
    dollar until the money is spent. The plan falls short of the best possible one by less
    than a single step's profit.
    """
    offers = common.offers(spark, data_dir)
    plans, steps, full = _budget_steps(spark, data_dir, offers)
    budget = full / 2
    taken = steps.filter(F.col("cum_spent") <= budget)
    reached = taken.groupBy("customerID").agg(F.max("step").alias("step"))
    option = F.get("hull", F.coalesce(F.col("step") + 1, F.lit(0)))
    names = F.array(*[F.lit(o.name) for o in offers])
    plan = plans.join(reached, "customerID", "left").withColumn("o", option).select(
        "customerID", "expected_loss", F.when(F.col("o.offer") >= 0, F.get(names, F.col("o.offer"))).otherwise(tg.NO_INTERVENTION).alias("option"),
        "o.cost", (F.col("o.cost") + F.col("o.profit")).alias("expected_saved_revenue"), F.col("o.profit").alias("expected_profit"))
    if output_dir:
        spent = plan.agg(F.lit(budget).alias("budget"), F.sum("cost").alias("spent"), F.sum("expected_profit").alias("expected_profit"))
        export_results(spent, os.path.join(output_dir, "budget_summary"))
        export_results(plan, os.path.join(output_dir, "offer_plan"), order_by=["customerID"])
    return plan


def offer_plan_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total expected profit of the best offer plan for budgets of 10 to 100 percent of what all
    profitable offers cost, and what each further dollar of budget brought."""
    _, steps, full = _budget_steps(spark, data_dir, common.offers(spark, data_dir))
    shares = spark.range(10, 101, 10).select(F.col("id").cast("int").alias("budget_pct"), (F.lit(full) * F.col("id") / 100).alias("budget"))
    # A step counts for each budget that reaches it: ten rows a task go into the shuffle.
    reached = F.explode(F.filter(F.sequence(F.lit(10), F.lit(100), F.lit(10)), lambda pct: F.col("cum_spent") <= F.lit(full) * pct / 100))
    best = steps.select(reached.alias("budget_pct"), "cum_spent", "cum_gained", "cum_first").groupBy("budget_pct").agg(
        F.max(F.struct("cum_spent", "cum_first", "cum_gained")).alias("t"))
    plans = shares.join(best, "budget_pct", "left").select(
        "budget_pct", "budget", F.coalesce("t.cum_spent", F.lit(0.0)).alias("total_cost"),
        F.coalesce("t.cum_first", F.lit(0)).cast("long").alias("customers_with_offer"), F.coalesce("t.cum_gained", F.lit(0.0)).alias("total_expected_profit"))
    before = Window.orderBy("budget_pct")  # ten rows
    more = [F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0.0)) for c in ("total_expected_profit", "budget")]
    return plans.withColumn("profit_per_extra_dollar", F.try_divide(*more))


def quadrant_offer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative risk-value segment against profit-only offer choice."""
    offers = common.offers(spark, data_dir)
    df = materialize(common.scored_customers_with_loss(spark, data_dir))
    seg = quadrants_relative(df, prob="churn_probability", value="clv", risk_quantile=0.8)
    choice = tg.best_offer_optional(seg, offers)
    return choice.groupBy(
        "quadrant_segment", F.col("best_retention_option").alias("option")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("best_retention_cost").alias("total_cost"),
        F.sum("best_retention_profit").alias("total_profit"),
    )


def retention_roi_curve(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Single-offer curve at cost 50 and success rate 0.25 over the scores' own value.

    With ``output_dir``: the validation counts of the baseline scores, the curve as CSV
    and the best target rate as text."""
    scores = common.risk_scores(spark, data_dir)
    require_columns(scores, ["customerID", "churn_probability", "CLV", "model", "scored_at", "score_id"])
    cur = current_scores(scores, model=BASELINE_MODEL, require_value=True).select(
        "customerID", "churn_probability", "CLV"
    )
    curve = tg.roi_curve(cur, prob="churn_probability", value="CLV", cost=50.0, success_rate=0.25)
    if output_dir:
        from churnwise.operators.scores import score_validity_flags

        base = scores.filter(F.col("model") == BASELINE_MODEL).dropDuplicates(["score_id"])
        counts = base.agg(*[F.count_if(c).alias(k) for k, c in score_validity_flags().items()])
        export_results(counts, os.path.join(output_dir, "score_validation"))
        export_results(curve, os.path.join(output_dir, "retention_roi_curve"), order_by=["target_pct"])
        best = curve.filter("is_best").select(
            F.format_string("best target rate %s%%: %d customers, profit %.2f", F.col("target_pct"),
                            F.col("n_targeted"), F.col("total_expected_profit")).alias("value")
        )
        export_results(best, os.path.join(output_dir, "best_target_rate"), format="text")
    return curve


def roi_sensitivity(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profit and ROI at 100 target rates for save probabilities 0.1, 0.2 and 0.3 at cost 60."""
    cust = common.clean_customers(spark, data_dir)
    scores = common.baseline_scores(spark, data_dir).select("customerID", "churn_probability")
    joined = attach_value(scores, cust, cols=("MonthlyCharges",), flag=None)
    joined = joined.filter(is_number("MonthlyCharges")).withColumn(
        "clv", F.lit(12.0) * F.col("MonthlyCharges")
    )
    out = tg.roi_sensitivity(joined, save_probs=(0.1, 0.2, 0.3), cost=60.0, value="clv")
    if output_dir:
        export_results(out, os.path.join(output_dir, "roi_sensitivity"), order_by=["save_prob", "target_rate"])
    return out


def offer_uplift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profit-only offer plan per contract term and per payment method: customers,
    customers given an offer, cost, expected saved revenue and profit, for budgeting a
    campaign segment by segment. A NULL segment value is its own level."""
    offers = common.offers(spark, data_dir)
    scored = common.scored_customers_with_loss(spark, data_dir)
    segs = common.clean_customers(spark, data_dir).select("customerID", "Contract", "PaymentMethod")
    plan = tg.best_offer_optional(scored.join(segs, "customerID", "inner"), offers)
    long = plan.select(
        F.explode(
            F.array(
                F.struct(F.lit("Contract").alias("segment"), F.col("Contract").alias("level")),
                F.struct(F.lit("PaymentMethod").alias("segment"), F.col("PaymentMethod").alias("level")),
            )
        ).alias("_s"),
        "best_retention_option", "best_retention_cost", "best_expected_saved_revenue", "best_retention_profit",
    ).select("_s.segment", "_s.level", "*").drop("_s")
    return long.groupBy("segment", "level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("best_retention_option") != tg.NO_INTERVENTION).alias("targeted"),
        F.sum("best_retention_cost").alias("total_cost"),
        F.sum("best_expected_saved_revenue").alias("total_expected_saved_revenue"),
        F.sum("best_retention_profit").alias("total_profit"),
    )
