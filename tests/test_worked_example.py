"""A ten-customer table whose results follow by hand from the formulas."""

import pytest
from pyspark.sql import functions as F
from churnwise.operators import segments as sg
from churnwise.operators import targeting as tg
from churnwise.operators.prepare import customer_value, encode_label, expected_loss

ROWS = [
    ("c01", 1, 100.0, "Month-to-month", "Yes", 0.9),
    ("c02", 3, 70.0, "Month-to-month", "No", 0.8),
    ("c03", 4, 35.0, "Month-to-month", "Yes", 0.8),
    ("c04", 12, 110.0, "Month-to-month", "Yes", 0.6),
    ("c05", 13, 50.0, "One year", "No", 0.5),
    ("c06", 24, 80.0, "Month-to-month", "No", 0.4),
    ("c07", 0, 20.0, "Two year", "No", 0.3),
    ("c08", 48, 60.0, "One year", "Yes", 0.2),
    ("c09", 61, 25.0, "Two year", "No", 0.1),
    ("c10", 72, 90.0, "Two year", "No", 0.02),
]
SCHEMA = "customerID string, tenure bigint, MonthlyCharges double, Contract string, Churn string, churn_probability double"


@pytest.fixture(scope="module")
def ten(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    df = encode_label(df, tolerant=False)
    df = customer_value(df, basis="forward", months=12, out="clv")
    return expected_loss(df)


def by_id(df, col):
    return [r[col] for r in df.orderBy("customerID").collect()]


def test_overall_and_by_contract(ten):
    o = sg.overall_churn(ten).collect()[0]
    assert (o.customers, o.churners, o.churn_rate) == (10, 4, 0.4)
    rows = {r.level: (r.churners, r.customers) for r in sg.churn_by_segment(ten, "Contract").collect()}
    assert rows == {"Month-to-month": (3, 5), "One year": (1, 2), "Two year": (0, 3)}


def test_expected_loss(ten):
    assert by_id(ten, "expected_loss") == pytest.approx([1080, 672, 336, 792, 300, 384, 72, 144, 30, 21.6])


def test_offer_choices(ten):
    forced = tg.best_offer_forced(ten, tg.DEFAULT_OFFERS)
    assert [o[0] for o in by_id(forced, "forced_best_option")] == list("CCBCBBAAAA")
    opt = tg.best_offer_optional(ten, tg.DEFAULT_OFFERS)
    names = by_id(opt, "best_retention_option")
    assert names[-2:] == ["No Intervention", "No Intervention"]
    assert [n[0] for n in names[:-2]] == list("CCBCBBAA")


def test_single_offer_curve(ten):
    curve = tg.roi_curve(ten, value="clv", cost=50, success_rate=0.25)
    rows = curve.orderBy("target_pct").collect()
    assert len(rows) == 91
    per_n = {r.n_targeted: r.total_expected_profit for r in rows}
    assert [per_n[n] for n in range(1, 11)] == pytest.approx([220, 338, 372, 520, 545, 591, 559, 545, 502.5, 457.9])
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].target_pct == 60 and best[0].total_expected_profit == pytest.approx(591)


def test_sensitivity_curve(ten):
    out = tg.roi_sensitivity(ten, cost=60.0, value="clv")
    assert out.count() == 300
    at_half = {r.save_prob: r.profit for r in out.filter(F.col("target_rate") == 0.5).collect()}
    assert [at_half[s] for s in (0.1, 0.2, 0.3)] == pytest.approx([18, 336, 654])


def test_strategy_curve_and_best_rates(ten):
    curve = tg.strategy_curve(ten, tg.DEFAULT_OFFERS)
    rows = curve.orderBy("target_rate_pct").collect()
    assert len(rows) == 100
    assert all(r.customers_targeted == 1 for r in rows[:19])
    per_n = {r.customers_targeted: r.incremental_profit for r in rows}
    expected = [274, 461.6, 613.2, 679.2, 733.2, 778.2, 787.6, 789.8, 787.8, 784.96]
    assert [per_n[n] for n in range(1, 11)] == pytest.approx(expected)
    long = tg.strategy_curve_long(curve, tg.DEFAULT_OFFERS)
    best = {r.strategy_curve: (r.target_rate_pct, r.incremental_profit_value)
            for r in tg.best_target_rate(long, "incremental_profit_value", by=["strategy_curve"]).collect()}
    assert best["Best Mixed Strategy"][0] == 80 and best["Best Mixed Strategy"][1] == pytest.approx(789.8)
    assert best["A Only"][0] == 80 and best["A Only"][1] == pytest.approx(338)
    assert best["B Only"][0] == 70 and best["B Only"][1] == pytest.approx(717)
    assert best["C Only"][0] == 60 and best["C Only"][1] == pytest.approx(769.2)
    marginal = tg.marginal_profit(curve).orderBy("target_rate_pct").collect()
    assert sum(r.marginal_profit for r in marginal) == pytest.approx(marginal[-1].cumulative_profit)


def test_marginal_effect_scale(ten):
    m = ten.agg(F.avg(F.col("churn_probability") * (1 - F.col("churn_probability")))).collect()[0][0]
    assert m == pytest.approx(0.16196)
