"""Campaign, list and hold-out jobs against plain pandas versions on the small tables."""

import glob
import os

import numpy as np
import pandas as pd
import pytest

from churnwise.plans import exploration_jobs, model_jobs, risk_jobs, targeting_jobs
from churnwise.plans.common import offers as read_offers

YES, NO = {"yes", "y", "true", "1"}, {"no", "n", "false", "0"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tables(folder):
    customers = pd.read_parquet(os.path.join(folder, "subscribers.parquet")).drop_duplicates("customerID")
    scores = pd.read_parquet(os.path.join(folder, "risk_scores.parquet"))
    scores = scores[scores["churn_probability"].between(0, 1)].sort_values(["scored_at", "score_id"])
    return customers, scores


def priced(rows, offers):
    """Expected loss and the most profitable offer of each customer, by descending loss."""
    rows = rows[rows["MonthlyCharges"].notna()].copy()
    rows["loss"] = rows["churn_probability"] * 12 * rows["MonthlyCharges"]
    profits = np.array([rows["loss"] * o.success_rate - o.cost for o in offers])
    best = profits.argmax(axis=0)
    rows["profit"], rows["rate"] = profits.max(axis=0), np.array([o.success_rate for o in offers])[best]
    rows["cost"] = np.array([o.cost for o in offers])[best]
    return rows.sort_values(["loss", "customerID"], ascending=[False, True])


def test_best_target_rate_by_run(spark, folder, tables):
    customers, scores = tables
    offers, expected = read_offers(spark, folder), {}
    latest = scores[scores["model"] == "logit_baseline"].drop_duplicates(["run_id", "customerID"], keep="last")
    for run, rows in latest.merge(customers[["customerID", "MonthlyCharges"]]).groupby("run_id"):
        profit = priced(rows, offers)["profit"].cumsum().to_numpy()
        sizes = [max(1, len(profit) * k // 100) for k in range(1, 101)]
        best = int(np.argmax(np.round([profit[n - 1] for n in sizes], 6)))
        expected[run] = (len(profit), best + 1, sizes[best], pytest.approx(profit[sizes[best] - 1]))
    found = {r[0]: tuple(r[1:]) for r in targeting_jobs.best_target_rate_by_run(spark, folder).collect()}
    assert found == expected


def test_strategy_backtest(spark, folder, tables):
    customers, scores = tables
    labels = customers["Churn"].str.strip().str.lower()
    known = customers.assign(y=labels.isin(YES).astype(int))[labels.isin(YES | NO)]
    latest = scores[scores["model"] == "logit_baseline"].drop_duplicates("customerID", keep="last")
    rows = priced(latest.merge(known[["customerID", "MonthlyCharges", "y"]]), read_offers(spark, folder))
    rows["observed"] = rows["y"] * 12 * rows["MonthlyCharges"] * rows["rate"] - rows["cost"]
    totals = rows[["y", "profit", "observed"]].cumsum().to_numpy()
    found = targeting_jobs.strategy_backtest(spark, folder).toPandas().sort_values("target_rate_pct")
    sizes = [max(1, len(rows) * k // 100) for k in range(1, 101)]
    assert list(found["customers_targeted"]) == sizes
    assert np.allclose(found[["churners_targeted", "expected_profit", "observed_profit"]], totals[np.array(sizes) - 1])
    assert np.allclose(found["churner_share"], found["churners_targeted"] / rows["y"].sum())


def test_budget_plan_is_near_the_best_possible(spark, folder, tables):
    customers, scores = tables
    offers = read_offers(spark, folder)
    latest = scores[scores["model"] == "logit_baseline"].drop_duplicates("customerID", keep="last")
    rows = priced(latest.merge(customers[["customerID", "MonthlyCharges"]]), offers)
    budget = rows.loc[rows["profit"] > 0, "cost"].sum() / 2
    plan = targeting_jobs.budget_offer_plan(spark, folder).toPandas()
    assert sorted(plan["customerID"]) == sorted(rows["customerID"]) and plan["cost"].sum() <= budget
    assert np.allclose(plan["expected_profit"], plan["expected_saved_revenue"] - plan["cost"])
    by_name = {o.name: o for o in offers}
    for r in plan.itertuples():
        offer = by_name.get(r.option)
        assert (r.cost, r.expected_saved_revenue) == ((offer.cost, pytest.approx(r.expected_loss * offer.success_rate)) if offer else (0, 0))
    # For any price on money, what customers would choose at that price bounds every plan.
    options = np.array([np.zeros(len(rows)), *[rows["loss"] * o.success_rate - o.cost for o in offers]])
    costs = np.array([0.0, *[o.cost for o in offers]])[:, None]
    bound = min((options - price * costs).max(axis=0).sum() + price * budget for price in np.linspace(0, 20, 2001))
    assert plan["expected_profit"].sum() >= bound - rows["profit"].max() - 1e-3 * bound


def test_high_risk_list_keeps_the_record_and_all_ties(spark, folder, tables, tmp_path):
    customers, scores = tables
    latest = scores[scores["model"] == "forest_balanced"].drop_duplicates("customerID", keep="last")
    rows = customers.merge(latest[["customerID", "churn_probability"]])
    rows = rows[rows["churn_probability"] >= rows["churn_probability"].quantile(0.8)]
    rows = rows.sort_values(["churn_probability", "customerID"], ascending=[False, True])
    found = risk_jobs.high_risk_customers(spark, folder, output_dir=str(tmp_path)).toPandas().sort_values("risk_rank")
    assert list(found["customerID"]) == list(rows["customerID"]) and list(found["risk_rank"]) == list(range(1, len(rows) + 1))
    for column in customers.columns:
        assert list(found[column].fillna("?").astype(str)) == list(rows[column].astype(found[column].dtype).fillna("?").astype(str))
    written = pd.concat(pd.read_csv(f) for f in sorted(glob.glob(f"{tmp_path}/high_risk_customers/*.csv")))
    assert list(written["risk_rank"]) == list(found["risk_rank"])


def test_holdout_report_has_exact_quotas(spark, folder, tables):
    labels = tables[0]["Churn"].str.strip().str.lower()
    sizes = np.array([labels.isin(NO).sum(), labels.isin(YES).sum()])
    found = model_jobs.holdout_class_report(spark, folder).toPandas().sort_values("churn")
    held = -(-sizes.sum() // 4)
    assert found["support"].sum() == found["predicted"].sum() == held and (found["support"] - sizes // 4).between(0, 1).all()
    assert np.allclose(found["recall"], found["correct"] / found["support"])
    assert found["precision"].iloc[1] > sizes[1] / sizes.sum()


def test_written_counts_and_heatmaps(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    counts = risk_jobs.quadrant_counts(spark, d, output_dir=str(tmp_path)).toPandas()
    written = pd.concat(pd.read_csv(f) for f in sorted(glob.glob(f"{tmp_path}/quadrant_counts/*.csv")))
    assert list(written["customers"]) == sorted(counts["customers"], reverse=True) and written["quadrant"].isna().sum() == 1
    risk_jobs.clv_risk_quadrants(spark, d, output_dir=str(tmp_path / "job"))
    written = pd.concat(pd.read_csv(f) for f in glob.glob(f"{tmp_path}/job/quadrant_counts/*.csv"))
    assert written["quadrant"].isna().sum() == 1
    exploration_jobs.churn_heatmaps(spark, d, output_dir=str(tmp_path))
    heat = pd.concat(pd.read_csv(f) for f in glob.glob(f"{tmp_path}/heatmap_tenure_charge/*.csv"))
    assert list(heat.columns) == ["row_level", "0-35", "35-70", "70-100", "100+"]


def test_model_comparison_writes_explanations_and_the_ranking(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    metrics = model_jobs.model_comparison(spark, d, trees=8, output_dir=str(tmp_path)).toPandas()
    assert len(metrics) == 2 and (metrics["roc_auc"] > 0.55).all()
    read = lambda name: pd.concat(pd.read_csv(f) for f in sorted(glob.glob(f"{tmp_path}/{name}/*.csv")))
    ranked, high = read("ranked_predictions"), read("high_risk")
    assert list(ranked["risk_rank"]) == list(range(1, len(ranked) + 1))
    assert list(high["customerID"]) == list(ranked["customerID"][: len(high)]) and len(high) >= len(ranked) // 5
    assert read("forest_importances")["importance"].sum() == pytest.approx(1)


def test_csv_extract_scores_equal_those_of_the_table(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(d, "subscribers.parquet"))
    raw.select(*sorted(raw.columns)).write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/in")
    found = model_jobs.score_csv_extract(spark, d, f"{tmp_path}/in", output_dir=str(tmp_path)).toPandas().set_index("customerID")
    known = model_jobs.score_with_coefficients(spark, d).dropna().toPandas().set_index("customerID")
    assert len(found) == len(known) > 0
    assert np.allclose(found["churn_probability"], known["churn_probability"][found.index])
    written = pd.concat(pd.read_csv(f) for f in sorted(glob.glob(f"{tmp_path}/scores/*.csv")))
    assert written["churn_probability"].is_monotonic_decreasing and len(written) == len(found)


def test_legacy_customers_are_scored_at_the_optimum(spark, folder):
    found = model_jobs.score_legacy_customers(spark, folder).toPandas().set_index("customerID")

    def tidy(name, renames):
        rows = pd.read_parquet(os.path.join(folder, name)).rename(columns=renames)
        text = rows[["customerID", "Contract", "PaymentMethod", "Churn"]].apply(lambda c: c.str.strip())
        rows = rows.assign(**text).drop_duplicates("customerID").set_index("customerID")
        plain = {c: rows[c].astype(str).str.strip().str.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?") for c in ("tenure", "MonthlyCharges", "TotalCharges")}
        return rows.assign(**{c: pd.to_numeric(rows[c].where(ok), errors="coerce") for c, ok in plain.items()}, **{
            c: rows[c].str.lower() for c in ("Contract", "PaymentMethod", "Churn")})

    train = tidy("subscribers.parquet", {})
    train = train[train["Churn"].isin(YES | NO)]
    legacy = tidy("legacy_subscribers.parquet", {"customer_id": "customerID", "Payment_Method": "PaymentMethod", "Monthly_Charges": "MonthlyCharges"})
    levels = {c: sorted(train[c].dropna().unique()) for c in ("Contract", "PaymentMethod")}

    def design(rows):
        numbers = [rows[c].fillna(train[c].median()) for c in ("tenure", "MonthlyCharges", "TotalCharges")]
        marks = [(rows[c].fillna(train[c].mode().min()) == level).astype(float) for c in levels for level in levels[c]]
        return np.column_stack([np.ones(len(rows)), *numbers, *marks]).astype(float)

    x, y = design(train), train["Churn"].isin(YES).to_numpy(float)
    penalty, w = np.eye(x.shape[1]), np.zeros(x.shape[1])
    penalty[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    expected = pd.Series(1 / (1 + np.exp(-design(legacy) @ w)), legacy.index)
    assert sorted(found.index) == sorted(expected.index)
    assert np.allclose(found["churn_probability"], expected[found.index], atol=1e-6)
    assert np.allclose(found["CLV"], 12 * legacy["MonthlyCharges"][found.index], equal_nan=True)


def test_holdout_curves_end_at_one(spark, data_root):
    curve = model_jobs.holdout_roc_curve(spark, os.path.join(data_root, "sf0.001"), trees=8).toPandas().sort_values(["model", "point"])
    for _, points in curve.groupby("model"):
        assert list(points["point"]) == list(range(len(points))) and points["threshold"].iloc[1:].is_monotonic_decreasing
        assert tuple(points[["tpr", "fpr"]].iloc[0]) == (0, 0) and tuple(points[["tpr", "fpr"]].iloc[-1]) == (1, 1)
        assert np.trapezoid(points["tpr"], points["fpr"]) > 0.55
