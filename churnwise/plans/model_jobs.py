"""Model jobs: feature preparation, training, evaluation, explanation and scoring.

Training runs distributed over the whole table; only fitted statistics and models reach
the driver. Logistic models are fitted to their exact penalised optimum by distributed
Newton steps; forests grow their trees in parallel. Presets:

- campaign: complete rows, strict label, unscaled numbers and drop-first indicators,
  fitted on every row with the penalty ``||w||^2 / 2``;
- baseline / fallback: impute, full indicators, stratified 75% split;
- comparison: impute, z-scored numbers, full indicators, stratified 80% split, and a
  class-weighted forest refitted on all labelled rows.
"""

from __future__ import annotations

import logging
import os
import uuid
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.text import nan_to_null, parse_plain_number, read_churn_label, strict_churn_label
from churnwise.operators import evaluate as ev
from churnwise.operators import features as ft
from churnwise.operators import models as md
from churnwise.operators import ranking as rk
from churnwise.operators import targeting as tg
from churnwise.operators.churn_model import ChurnModel
from churnwise.operators.forest import fit_forest
from churnwise.operators.lineage import materialize
from churnwise.operators.prepare import NUMERIC_FEATURES, clean_subscribers, resolve_aliases, standardize, string_columns
from churnwise.operators.wide_model import fit_wide_logistic
from churnwise.plans import common
from churnwise.sources.sinks import export_results
from churnwise.sources.tables import MissingColumnError, columns_by_header, read_customers

ID = "customerID"


def numeric_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers with ``TotalCharges`` parsed and NaN as NULL."""
    cust = common.clean_customers(spark, data_dir)
    return cust.withColumns(
        {
            "TotalCharges": nan_to_null(parse_plain_number("TotalCharges")),
            "MonthlyCharges": nan_to_null("MonthlyCharges"),
        }
    )


def text_features(df: DataFrame, exclude=(ID, "Churn", "TotalCharges")) -> list[str]:
    return [c for c in string_columns(df) if c not in exclude]


# ---------------------------------------------------------------- feature tables


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gaps filled with the column median, text gaps with the most frequent value.

    The cleaned table is read by the median, mode and output passes, so it is computed
    once (``materialize``) rather than deduplicated again for each pass."""
    cust = materialize(numeric_customers(spark, data_dir))
    text = text_features(cust)
    imp = ft.Imputer.fit(cust, NUMERIC_FEATURES, text)
    return imp.transform(cust).select(ID, *NUMERIC_FEATURES, *text)


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features median-imputed then z-scored with the population deviation."""
    cust = materialize(numeric_customers(spark, data_dir).select(ID, *NUMERIC_FEATURES))
    filled = ft.Imputer.fit(cust, NUMERIC_FEATURES, []).transform(cust)
    scaled = ft.StandardScaler.fit(filled, NUMERIC_FEATURES).transform(filled)
    return scaled.select(ID, *NUMERIC_FEATURES)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long indicator table: one ``column_level`` row per customer and non-NULL text cell."""
    cust = common.clean_customers(spark, data_dir)
    text = text_features(cust)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in text]))
    return (
        cust.select(ID, pairs.alias("_p"))
        .filter(F.col("_p.v").isNotNull())
        .select(ID, F.concat(F.col("_p.c"), F.lit("_"), F.col("_p.v")).alias("feature"))
    )


def stratified_split(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labelled customers split 75/25 with exact per-class quotas (seed 42)."""
    labelled = materialize(common.labelled_customers(spark, data_dir).select(ID, "churn"))
    out = ft.stratified_split(labelled, test_size=0.25, seed=42)
    if output_dir:
        summary = out.groupBy("side").agg(F.count(F.lit(1)).alias("rows"), F.avg("churn").alias("churn_rate"))
        export_results(summary, os.path.join(output_dir, "split_summary"), order_by=["side"])
    return out


# ---------------------------------------------------------------- campaign model


def campaign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete customers with a strict Yes/No label, the campaign model's training rows."""
    cust = numeric_customers(spark, data_dir).withColumn("churn", strict_churn_label("Churn"))
    cust = cust.filter(F.col("churn").isNotNull())
    return cust.dropna(how="any")


def _campaign_fit(spark: SparkSession, data_dir: str):
    rows = materialize(campaign_rows(spark, data_dir))
    text = text_features(rows)
    plan = ft.fit_feature_plan(rows, NUMERIC_FEATURES, text, impute=False, drop_first=True)
    fit = md.fit_logistic_newton(rows, label="churn", C=1.0, plan=plan)
    return rows, plan, fit


def _campaign_scores(rows: DataFrame, plan: ft.FeaturePlan, fit: md.LogitFit, keep) -> DataFrame:
    z = plan.linear(fit.intercept, fit.weights.tolist())
    return plan.prepared(rows).select(*keep, (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("churn_probability"))


def fit_campaign_logistic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Coefficients of the campaign's penalised logistic model, intercept first."""
    _, plan, fit = _campaign_fit(spark, data_dir)
    terms = [(md.INTERCEPT, fit.intercept)] + list(zip(plan.names(), map(float, fit.weights)))
    out = spark.createDataFrame(terms, "term string, coefficient double")
    if output_dir:
        export_results(out, os.path.join(output_dir, "coefficients"))
    return out


def campaign_fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete customer scored by the campaign model fitted on those customers."""
    rows, plan, fit = _campaign_fit(spark, data_dir)
    return _campaign_scores(rows, plan, fit, keep=(ID, F.col("churn").cast("int").alias("churn")))


def cross_fitted_scores(spark: SparkSession, data_dir: str, folds: int = 5, output_dir: str | None = None) -> DataFrame:
    """Every complete customer scored by a campaign model fitted without them: customers are
    dealt to ``folds`` by class, and each fold is scored by the model of the others. The area
    under the ROC curve and the average precision of these scores are logged, or written."""
    # A sort across partitions reads its input twice, so the customers are cleaned before it.
    rows = materialize(campaign_rows(spark, data_dir)).withColumn("_h", F.xxhash64(F.lit(42), ID))
    ranked = rk.global_rank(rows, [("churn", False), ("_h", False), (ID, False)], out="_r").drop("_h")
    # Neighbours in the ranking go to different folds; the classes stand one after the other.
    rows = materialize(ranked.withColumn("fold", (F.col("_r") % folds + 1).cast("int")).drop("_r"))
    text = text_features(rows)
    plan = ft.fit_feature_plan(rows, NUMERIC_FEATURES, text, impute=False, drop_first=True)
    present = [r.fold for r in rows.select("fold").distinct().collect()]
    # Customers without any other fold to learn from get no score.
    fits = md.fit_logistic_by_fold(rows, present, C=1.0, plan=plan) if len(present) > 1 else {}
    z = plan.linear_by_model({f: (fit.intercept, fit.weights.tolist()) for f, fit in fits.items()}, "fold") if fits else F.lit(None)
    chance = (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("churn_probability")
    out = materialize(rows.filter(F.col("fold").isin(list(fits))).select(ID, "fold", F.col("churn").cast("int").alias("churn"), chance))
    metrics = ev.ranking_metrics(out.withColumn("model", F.lit(CAMPAIGN_MODEL)))
    if output_dir:
        export_results(metrics, os.path.join(output_dir, "cross_fitted_metrics"), format="json")
    else:
        logging.getLogger(__name__).info("cross-fitted: %s", metrics.toJSON().collect())
    return out


def retention_strategy_campaign(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flagship: fit the campaign model on complete customers, score them, value them at
    12 months of charge, price the offers and total profit over 100 target rates."""
    rows, plan, fit = _campaign_fit(spark, data_dir)
    scored = _campaign_scores(rows, plan, fit, keep=(ID, "MonthlyCharges"))
    valued = scored.withColumn("clv", F.lit(12.0) * F.col("MonthlyCharges")).withColumn(
        "expected_loss", F.col("churn_probability") * F.col("clv")
    )
    offers = common.offers(spark, data_dir)
    curve = tg.strategy_curve(valued, offers)
    if output_dir:
        export_results(curve, os.path.join(output_dir, "strategy_curve"), order_by=["target_rate_pct"])
        export_results(tg.strategy_curve_long(curve, offers), os.path.join(output_dir, "strategy_curve_long"),
                       order_by=["target_rate_pct"])
    return tg.marginal_profit(curve).join(curve.drop("customers_targeted", "cumulative_profit"), "target_rate_pct")


# ---------------------------------------------------------------- stored coefficients


CAMPAIGN_MODEL = "logit_campaign"


def _stored(spark: SparkSession, data_dir: str) -> md.StoredLogit:
    return md.StoredLogit.from_table(common.model_coefficients(spark, data_dir), CAMPAIGN_MODEL)


def score_with_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn probability from the stored model's coefficients."""
    model = _stored(spark, data_dir)
    cust = numeric_customers(spark, data_dir)
    return cust.select(ID, model.probability().alias("churn_probability"))


def _scorable(spark: SparkSession, data_dir: str, model: md.StoredLogit) -> DataFrame:
    cust = numeric_customers(spark, data_dir)
    return cust.dropna(how="any", subset=list(model.numeric))


def score_csv_extract(spark: SparkSession, data_dir: str, csv_path: str, output_dir: str | None = None) -> DataFrame:
    """From a customer CSV extract to scores: ``customerID, churn_probability, CLV`` by the
    stored logistic model. Customers without one of the four numbers are left out and counted."""
    model = _stored(spark, data_dir)
    needed = [ID, *NUMERIC_FEATURES, *model.levels]
    text = clean_subscribers(read_customers(spark, csv_path, required=needed).select(*dict.fromkeys(needed)))
    numbers = materialize(text.withColumns({c: parse_plain_number(c) for c in NUMERIC_FEATURES}))
    complete = numbers.dropna(subset=list(NUMERIC_FEATURES))
    logging.getLogger(__name__).info("left out for a missing number: %d", numbers.count() - complete.count())
    scored = complete.select(ID, model.probability().alias("churn_probability"), (12.0 * F.col("MonthlyCharges")).alias("CLV"))
    if output_dir:
        export_results(scored, os.path.join(output_dir, "scores"), order_by=[F.col("churn_probability").desc(), ID])
    return scored


SHARED_NUMBERS = ("tenure", "MonthlyCharges", "TotalCharges")
SHARED_LEVELS = ("Contract", "PaymentMethod")


def _shared_features(raw: DataFrame) -> DataFrame:
    """The columns that current and legacy extracts share: numbers parsed, levels in lower case."""
    wanted = (ID, *SHARED_NUMBERS, *SHARED_LEVELS, "Churn")
    tidy = standardize(resolve_aliases(raw, wanted).select(*wanted), keep=()).dropDuplicates([ID])
    numbers = {c: parse_plain_number(F.col(c).cast("string")) for c in SHARED_NUMBERS}
    return tidy.withColumns({**numbers, **{c: F.lower(c) for c in SHARED_LEVELS}, "label": read_churn_label("Churn")})


def score_legacy_customers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Churn scores for the legacy regional customers, by a logistic model fitted to the
    current customers on the columns that both extracts share."""
    train = _shared_features(common.subscribers(spark, data_dir))
    train = materialize(train.filter(F.col("label").isNotNull()))
    plan = ft.fit_feature_plan(train, SHARED_NUMBERS, SHARED_LEVELS, impute=True)
    fit = md.fit_logistic_newton(train, label="label", C=1.0, plan=plan)
    legacy = _shared_features(common.legacy_subscribers(spark, data_dir)).withColumn("CLV", 12.0 * F.col("MonthlyCharges"))
    scores = _logit_scores(legacy, plan, fit, keep=(ID, "CLV")).select(ID, "churn_probability", "CLV")
    if output_dir:
        export_results(scores, os.path.join(output_dir, "legacy_scores"), order_by=[F.col("churn_probability").desc(), ID])
    return scores


def marginal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average marginal effect ``coefficient x mean(p (1 - p))`` of each stored term."""
    model = _stored(spark, data_dir)
    p = model.probability()
    m = _scorable(spark, data_dir, model).agg(F.avg(p * (F.lit(1.0) - p)).alias("m"))
    terms = spark.createDataFrame(model.terms(), "feature string, coefficient double")
    eff = terms.crossJoin(F.broadcast(m)).select(
        "feature", "coefficient", (F.col("coefficient") * F.col("m")).alias("marginal_effect")
    )
    w = Window.orderBy(F.abs(F.col("marginal_effect")).desc(), F.col("feature").asc())
    return eff.withColumn("abs_rank", F.row_number().over(w).cast("int"))


def scenario_overrides() -> dict[str, dict]:
    """What-if scenarios as column overrides on trimmed cells."""
    c, ts, ob, sec, pm = (F.col(x) for x in ("Contract", "TechSupport", "OnlineBackup", "OnlineSecurity", "PaymentMethod"))
    two_year = F.when(c.isNotNull(), F.lit("Two year")).otherwise(c)
    pay = F.when(pm == "Electronic check", F.lit("Credit card (automatic)")).otherwise(pm)
    support = F.when(ts == "No", F.lit("Yes")).otherwise(ts)
    return {
        "Baseline": {},
        "Switch_to_One_Year_Contract": {"Contract": F.when(c == "Month-to-month", F.lit("One year")).otherwise(c)},
        "Switch_to_Two_Year_Contract": {"Contract": two_year},
        "Add_Online_Security": {"OnlineSecurity": F.when(sec == "No", F.lit("Yes")).otherwise(sec)},
        "Add_Tech_Support": {"TechSupport": support},
        "Add_Online_Backup": {"OnlineBackup": F.when(ob == "No", F.lit("Yes")).otherwise(ob)},
        "Switch_from_Electronic_Check_to_Credit_Card": {"PaymentMethod": pay},
        "Retention_Bundle_Contract_Support_Payment": {
            "Contract": two_year,
            "TechSupport": support,
            "PaymentMethod": pay,
        },
    }


def scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and scenario: baseline and what-if probability and their change."""
    model = _stored(spark, data_dir)
    cust = _scorable(spark, data_dir, model)
    base = model.probability()
    arms = [
        F.struct(F.lit(name).alias("scenario"), model.probability(ov).alias("p"))
        for name, ov in scenario_overrides().items()
    ]
    return cust.select(ID, base.alias("baseline_probability"), F.explode(F.array(*arms)).alias("_s")).select(
        ID,
        F.col("_s.scenario").alias("scenario"),
        "baseline_probability",
        F.col("_s.p").alias("predicted_churn_probability"),
        (F.col("_s.p") - F.col("baseline_probability")).alias("delta"),
    )


def scenario_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean probability per scenario with absolute and relative change from baseline."""
    model = _stored(spark, data_dir)
    cust = _scorable(spark, data_dir, model)
    means = cust.agg(
        *[F.avg(model.probability(ov)).alias(name) for name, ov in scenario_overrides().items()]
    )
    names = list(scenario_overrides())
    long = means.select(
        F.col("Baseline").alias("_b"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("scenario"), F.col(f"`{n}`").alias("p")) for n in names])).alias("_s"),
    )
    out = long.select(
        F.col("_s.scenario").alias("scenario"),
        F.col("_s.p").alias("predicted_churn_probability"),
        (F.col("_s.p") - F.col("_b")).alias("absolute_change"),
        F.try_divide(F.col("_s.p") - F.col("_b"), F.col("_b")).alias("relative_change"),
    )
    if output_dir:
        export_results(out, os.path.join(output_dir, "scenario_summary"), order_by=["predicted_churn_probability"])
    return out


# What can be changed for a customer: column, the level it applies to (None: any other), new level.
CHANGES = {
    "Switch_to_Two_Year_Contract": ("Contract", None, "Two year"),
    "Add_Online_Security": ("OnlineSecurity", "No", "Yes"),
    "Add_Tech_Support": ("TechSupport", "No", "Yes"),
    "Add_Online_Backup": ("OnlineBackup", "No", "Yes"),
    "Switch_from_Electronic_Check_to_Credit_Card": ("PaymentMethod", "Electronic check", "Credit card (automatic)"),
}


def fewest_changes_to_low_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer with a churn probability of one half or more, the fewest changes that
    bring it below, by the stored model; NULL where all of them are not enough.

    Each change moves the model's sum by an amount of its own, so the strongest ones are taken
    first, and the smallest sufficient set is also the one with the lowest probability.
    """
    model = _stored(spark, data_dir)
    moves = []
    for i, (column, old, new) in enumerate(CHANGES.values()):
        applies = F.col(column) == old if old else F.col(column) != new
        gain = model.level_weight(column, F.lit(new)) - model.level_weight(column, F.col(column))
        moves.append(F.struct(F.when(applies, gain).otherwise(0.0).alias("gain"), F.lit(i).alias("place")))
    risky = _scorable(spark, data_dir, model).select(ID, model.logit().alias("z"), model.probability().alias("baseline_probability"), F.array_sort(
        F.filter(F.array(*moves), lambda m: m["gain"] < 0)).alias("moves")).filter("baseline_probability >= 0.5")
    start = F.struct(F.col("z").alias("z"), F.array().cast("array<int>").alias("taken"))

    def chance(z: Column) -> Column:
        return 1 / (1 + F.exp(-z))

    reached = F.aggregate("moves", start, lambda s, m: F.when(chance(s["z"]) < 0.5, s).otherwise(
        F.struct((s["z"] + m["gain"]).alias("z"), F.array_append(s["taken"], m["place"]).alias("taken"))))
    after = risky.withColumn("r", reached).withColumn("p", chance(F.col("r.z")))
    names = F.array(*map(F.lit, CHANGES))
    return after.select(ID, "baseline_probability", F.when(F.col("p") < 0.5, F.transform(F.array_sort("r.taken"), lambda i: F.get(names, i))).alias("changes"),
                        F.when(F.col("p") < 0.5, F.col("p")).alias("predicted_churn_probability"))


def stored_model_offer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers without any missing cell with the stored campaign model, value them
    at 12 months of charge and choose the profit-only offer for each."""
    model = _stored(spark, data_dir)
    cust = numeric_customers(spark, data_dir).dropna(how="any")
    scored = cust.select(ID, model.probability().alias("churn_probability"), "MonthlyCharges").withColumn(
        "clv", F.lit(12.0) * F.col("MonthlyCharges")
    ).withColumn("expected_loss", F.col("churn_probability") * F.col("clv"))
    plan = tg.best_offer_optional(scored, common.offers(spark, data_dir))
    return plan.select(
        ID, "churn_probability", "clv", "expected_loss", "best_retention_option", "best_retention_profit",
        "best_retention_cost", "best_retention_success_rate", "best_expected_saved_revenue",
    )


# ---------------------------------------------------------------- trained models


def _labelled_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = numeric_customers(spark, data_dir).withColumn("churn", read_churn_label("Churn"))
    # Read by several fits and scorings in one job: clean once, keep the result.
    return materialize(cust.filter(F.col("churn").isNotNull()))


def _fit_logistic(train: DataFrame, scale: bool) -> ChurnModel:
    text = text_features(train, exclude=(ID, "Churn", "TotalCharges", "side"))
    plan = ft.fit_feature_plan(train, NUMERIC_FEATURES, text, impute=True, scale=scale)
    return ChurnModel(plan, md.fit_logistic_newton(train, label="churn", C=1.0, plan=plan))


def _split_fit_logistic(labelled: DataFrame, test_size: float, scale: bool):
    split = materialize(ft.stratified_split(labelled, test_size=test_size, seed=42))
    model = _fit_logistic(split.filter(F.col("side") == "train"), scale)
    return split, model.plan, model.fitted


def _logit_scores(df: DataFrame, plan: ft.FeaturePlan, fit: md.LogitFit, keep) -> DataFrame:
    z = plan.linear(fit.intercept, fit.weights.tolist())
    return plan.prepared(df).select(*keep, (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("churn_probability"))


def _fit_terms(plan: ft.FeaturePlan, fit: md.LogitFit) -> list[tuple[str, float]]:
    return list(zip(plan.names(), map(float, fit.weights)))


def _held_out_metrics(test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per model: ranking metrics with confusion counts, and the report per class."""
    confusion = ev.confusion_counts(test)
    return ev.ranking_metrics(test).join(confusion, "model"), ev.classification_report(confusion)


def holdout_class_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Precision, recall and F1 per class of a newly trained logistic model on the quarter
    of the labelled customers held out from its training. 0/0 counts as 0."""
    split, plan, fit = _split_fit_logistic(_labelled_numeric(spark, data_dir), 0.25, scale=False)
    test = materialize(_logit_scores(split.filter("side = 'test'"), plan, fit, keep=("churn",)))
    if output_dir:
        metrics, report = _held_out_metrics(test.withColumn("model", F.lit("logistic")))
        export_results(metrics, os.path.join(output_dir, "metrics"), format="json")
        export_results(report, os.path.join(output_dir, "class_report"), format="json")
    guess = (F.col("churn_probability") >= 0.5).cast("int")
    classes = F.explode(F.array(F.lit(0), F.lit(1))).alias("class")
    counts = test.select(F.col("churn").alias("truth"), guess.alias("guess"), classes).groupBy(F.col("class").alias("churn")).agg(
        F.count_if(F.col("truth") == F.col("class")).alias("support"), F.count_if(F.col("guess") == F.col("class")).alias("predicted"),
        F.count_if((F.col("truth") == F.col("class")) & (F.col("guess") == F.col("class"))).alias("correct"))

    def share(of: str) -> Column:
        return F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col(of).cast("double")), F.lit(0.0))

    rated = counts.withColumns({"precision": share("predicted"), "recall": share("support")})
    both = F.col("precision") + F.col("recall")
    return rated.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), both), F.lit(0.0)))


COMBINED = ("tenure", "Contract", "PaymentMethod", "InternetService")


def combined_level_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of the quarter of the labelled customers held out from training, by
    a logistic model that also weighs every combination of month of tenure, contract, payment
    method and internet service. It finds risks that lie in a combination alone, such as new
    fibre customers who pay by check."""
    labelled = _labelled_numeric(spark, data_dir)
    text = text_features(labelled)
    groups = [group for size in range(2, len(COMBINED) + 1) for group in combinations(COMBINED, size)]
    # A combination with a missing part is missing itself.
    crossed = {"_".join(group): F.to_json(F.array(*[F.col(c).cast("string") for c in group])) for group in groups}
    whole = {name: F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in group]), crossed[name])
             for name, group in zip(crossed, groups)}
    split = materialize(ft.stratified_split(labelled, test_size=0.25).withColumns(whole))
    model = fit_wide_logistic(split.filter("side = 'train'"), NUMERIC_FEATURES, [*text, *whole], C=0.1)
    return model.score(split.filter("side = 'test'"), [ID, "churn"])


def train_evaluate_score(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train on a stratified 75%, evaluate on the rest, score everyone, flag the riskiest 20%.

    Returns every customer's score and rank, with ``in_top_fraction`` and ``side``.
    """
    # Clean once for the fit and the scores; the ranking reads the scores twice.
    customers = materialize(numeric_customers(spark, data_dir).withColumn("churn", read_churn_label("Churn")))
    split, plan, fit = _split_fit_logistic(customers.filter(F.col("churn").isNotNull()), 0.25, scale=False)
    ranked = rk.risk_rank(_logit_scores(customers, plan, fit, keep=(ID,)))
    n = ranked.count()
    top_n = rk.exact_count(n, 0.2, "ceil")
    ranked = ranked.withColumn("in_top_fraction", F.col("risk_rank") <= top_n)
    out = materialize(ranked.join(split.select(ID, "churn", "side"), ID, "left"))
    metrics, report = _held_out_metrics(out.filter(F.col("side") == "test").withColumn("model", F.lit("logistic")))
    logging.getLogger(__name__).info("held-out metrics: %s", metrics.toJSON().collect())
    if output_dir:
        export_results(metrics, os.path.join(output_dir, "metrics"), format="json")
        export_results(report, os.path.join(output_dir, "class_report"), format="json")
        export_results(out, os.path.join(output_dir, "customer_scores"), order_by=["risk_rank"])
        export_results(out.filter("in_top_fraction"), os.path.join(output_dir, "top_risk"), order_by=["risk_rank"])
    return out


def _fit_forest(train: DataFrame, trees: int) -> ChurnModel:
    """The class-weighted forest, fitted on all rows of ``train``."""
    plan = _forest_plan(train)
    return ChurnModel(plan, fit_forest(train, trees=trees, min_leaf=5, plan=plan))


def _rank_by_forest(labelled: DataFrame, trees: int, output_dir: str | None) -> DataFrame:
    """Fit the forest on labelled customers, score each of them once, rank and segment."""
    scored = materialize(_fit_forest(labelled, trees).score(labelled, keep=(ID, "churn")))
    seg = rk.risk_segment(scored, top=0.2, other="Lower Risk")
    out = rk.risk_rank(seg).select(ID, F.col("churn").cast("int"), "churn_probability", "risk_rank", "risk_segment")
    if output_dir:
        export_results(out, os.path.join(output_dir, "ranked_predictions"), order_by=["risk_rank"])
        export_results(out.filter("risk_segment = 'High Risk'"), os.path.join(output_dir, "high_risk"), order_by=["risk_rank"])
    return out


def _forest_plan(labelled: DataFrame) -> ft.FeaturePlan:
    text = text_features(labelled, exclude=(ID, "Churn", "TotalCharges", "side"))
    return ft.fit_feature_plan(labelled, NUMERIC_FEATURES, text, impute=True, scale=False)


def forest_ranked_customers(
    spark: SparkSession, data_dir: str, trees: int = 400, output_dir: str | None = None
) -> DataFrame:
    """Class-weighted forest refitted on all labelled customers; everyone ranked with an
    80th-percentile high-risk flag."""
    return _rank_by_forest(_labelled_numeric(spark, data_dir), trees, output_dir)


def model_comparison(
    spark: SparkSession, data_dir: str, trees: int = 400, output_dir: str | None = None
) -> DataFrame:
    """Logistic (z-scored) against a class-weighted forest on an 80/20 split: hold-out
    AUC, average precision and confusion counts per model. With ``output_dir``, metrics and
    explanations are written, the forest is refitted on all labelled customers, and everyone
    is ranked, with the high-risk list apart."""
    labelled = _labelled_numeric(spark, data_dir)
    split, plan, logit = _split_fit_logistic(labelled, 0.2, scale=True)
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    forest = _fit_forest(train, trees)
    s1 = _logit_scores(test, plan, logit, keep=(ID, "churn"))
    s2 = forest.score(test, keep=(ID, "churn"))
    rows = materialize(s1.withColumn("model", F.lit("logistic_regression")).unionByName(
        s2.withColumn("model", F.lit("random_forest_balanced"))
    ))
    metrics = ev.ranking_metrics(rows).join(ev.confusion_counts(rows), "model")
    if output_dir:
        export_results(metrics, os.path.join(output_dir, "metrics_summary"), order_by=["model"])
        coefs = spark.createDataFrame(_fit_terms(plan, logit), "feature string, coefficient double")
        export_results(coefs.withColumn("abs_coefficient", F.abs("coefficient")),
                       os.path.join(output_dir, "logistic_coefficients"), order_by=[F.col("abs_coefficient").desc()])
        imp = _forest_importances(spark, forest)
        export_results(imp, os.path.join(output_dir, "forest_importances"), order_by=[F.col("importance").desc()])
        _rank_by_forest(labelled, trees, output_dir)
    return metrics


def holdout_roc_curve(spark: SparkSession, data_dir: str, trees: int = 400, output_dir: str | None = None) -> DataFrame:
    """ROC points of the logistic model and the class-weighted forest, both trained on the
    same 80% of labelled customers, on the other 20%."""
    labelled = _labelled_numeric(spark, data_dir)
    split, plan, logit = _split_fit_logistic(labelled, 0.2, scale=True)
    train, test = (split.filter(F.col("side") == side) for side in ("train", "test"))
    by_forest = _fit_forest(train, trees).score(test, keep=("churn",))
    scores = materialize(_logit_scores(test, plan, logit, keep=("churn",)).withColumn("model", F.lit("Logistic Regression")).unionByName(
        by_forest.withColumn("model", F.lit("Random Forest"))))
    sides = split.groupBy("side").agg(F.count("*").alias("customers"), F.avg("churn").alias("churn_rate"))
    logging.getLogger(__name__).info("sides: %s", sides.toJSON().collect())
    if output_dir:
        metrics, report = _held_out_metrics(scores)
        export_results(metrics, os.path.join(output_dir, "metrics"), order_by=["model"])
        export_results(report, os.path.join(output_dir, "class_report"), order_by=["model", "row_label"])
    steps = materialize(ev.threshold_table(scores))
    points = steps.select("model", F.col("point").cast("long").alias("point"), "threshold", F.col("cum_pos").alias("true_positives"),
                          F.col("cum_neg").alias("false_positives"), (F.col("cum_pos") / F.col("P")).alias("tpr"), (F.col("cum_neg") / F.col("Q")).alias("fpr"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("double")
    starts = steps.select("model").distinct().select("model", zero, none, zero, zero, F.lit(0.0), F.lit(0.0))
    return starts.toDF(*points.columns).union(points)


def logistic_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the z-scored comparison logistic model, largest magnitude first;
    numeric coefficients are per standard deviation."""
    labelled = _labelled_numeric(spark, data_dir)
    _, plan, logit = _split_fit_logistic(labelled, 0.2, scale=True)
    terms = _fit_terms(plan, logit)
    df = spark.createDataFrame(terms, "feature string, coefficient double")
    return df.withColumn("abs_coefficient", F.abs("coefficient")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("abs_coefficient").desc(), F.col("feature")))
    )


def _forest_importances(spark: SparkSession, forest: ChurnModel) -> DataFrame:
    rows = list(zip(forest.plan.names(), forest.fitted.importances().tolist()))
    return spark.createDataFrame(rows, "feature string, importance double")


def forest_drivers(spark: SparkSession, data_dir: str, trees: int = 400) -> DataFrame:
    """Impurity-based importances of the class-weighted forest, summing to one."""
    labelled = _labelled_numeric(spark, data_dir)
    split = ft.stratified_split(labelled, test_size=0.2, seed=42)
    train = materialize(split.filter(F.col("side") == "train"))
    df = _forest_importances(spark, _fit_forest(train, trees))
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature"))))


RELEASED = {"Logistic Regression": "logistic_probability", "Random Forest": "forest_probability"}


def release_best_model(spark: SparkSession, data_dir: str, trees: int = 400, output_dir: str | None = None) -> DataFrame:
    """Fit the logistic model and the class-weighted forest on 80% of the labelled customers,
    choose by the area under the ROC curve on the other 20% (ties to the logistic model), refit
    the winner on all labelled customers and store it. Every customer, labelled or not, is scored
    from the stored model.

    The model goes to ``output_dir``, with the metrics that decided, or to the shared state folder.
    """
    folder = output_dir or common.scratch_dir(spark, "released-model")
    customers = materialize(numeric_customers(spark, data_dir).withColumn("churn", read_churn_label("Churn")))
    labelled = customers.filter(F.col("churn").isNotNull())
    split, plan, logit = _split_fit_logistic(labelled, 0.2, scale=True)
    candidates = {"Logistic Regression": ChurnModel(plan, logit), "Random Forest": _fit_forest(split.filter("side = 'train'"), trees)}
    scored = customers.select(ID, "churn").join(split.select(ID, (F.col("side") == "test").alias("held_out")), ID, "left")
    for name, column in RELEASED.items():
        scored = scored.join(candidates[name].score(customers, keep=(ID,), out=column), ID)
    scored = materialize(scored)

    metrics = ev.compare_models(scored.filter("held_out"), score_cols=list(RELEASED.values())).collect()
    areas = {r.model: r.roc_auc or 0.0 for r in metrics}
    best = max(RELEASED, key=lambda name: areas.get(RELEASED[name], 0.0))
    export_results(spark.createDataFrame(metrics), os.path.join(folder, "held_out_metrics"), format="json")
    if best == "Random Forest":
        released = _fit_forest(labelled, trees)
    else:
        released = _fit_logistic(labelled, scale=True)
    path = os.path.join(folder, f"model-{uuid.uuid4().hex}")
    released.save(spark, path)
    final = ChurnModel.load(spark, path).score(customers, keep=(ID,))
    return scored.select(ID, "churn", "held_out", *RELEASED.values(), F.lit(best).alias("released_model")).join(final, ID)


# Headers under which score files carry the churn probability.
PROBABILITY_NAMES = (
    "churn_prob", "churn_probability", "pred_prob", "pred_probability", "y_prob", "p_churn", "prob_churn",
    "probability",
)


def ensure_scores(df: DataFrame, prob: str | None = None) -> tuple[DataFrame, str]:
    """Use an existing probability column, else train the fallback logistic model on a
    stratified 75% of labelled rows and score every row. Returns (scores, path taken)."""
    found = columns_by_header(df, [prob] if prob else PROBABILITY_NAMES)
    if len(found) > 1 or prob and not found:
        raise MissingColumnError(f"one score column is needed, found: {sorted(found.values())}")
    for column in found.values():
        return df.select(ID, nan_to_null(column).alias("churn_probability")), f"column:{column}"
    prepared = df.withColumns(
        {
            "TotalCharges": nan_to_null(parse_plain_number("TotalCharges")),
            "MonthlyCharges": nan_to_null("MonthlyCharges"),
        }
    )
    labelled = prepared.withColumn("churn", read_churn_label("Churn")).filter(F.col("churn").isNotNull())
    _, plan, fit = _split_fit_logistic(labelled, 0.25, scale=False)
    scored = _logit_scores(prepared, plan, fit, keep=(ID,))
    return scored, "trained:fallback_logistic"


def fallback_scores(spark: SparkSession, data_dir: str, prob: str | None = None) -> DataFrame:
    """A churn probability for every customer, training a baseline model when the table
    carries no score column. ``prob`` names a score column that must exist; the path
    taken is logged."""
    cust = materialize(common.clean_customers(spark, data_dir))
    scores, path = ensure_scores(cust, prob=prob)
    logging.getLogger(__name__).info("fallback scores: %s", path)
    return scores
