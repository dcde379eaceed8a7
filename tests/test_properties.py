"""Properties that hold for any customer table, checked on small generated tables."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from churnwise.operators import segments as sg
from churnwise.operators import targeting as tg

CONTRACTS = st.sampled_from(["Month-to-month", "One year", "Two year", None])

# Small made-up customer rows: contract, label, churn score on a coarse grid (many ties), charge.
rows = st.lists(
    st.tuples(
        CONTRACTS,
        st.integers(0, 1),
        st.integers(0, 20).map(lambda v: v / 20),
        st.integers(-5, 120).map(float),
    ),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, data):
    tagged = [(f"id{i:03d}", c, y, p, m) for i, (c, y, p, m) in enumerate(data)]
    df = spark.createDataFrame(
        tagged, "customerID string, Contract string, churn int, churn_probability double, MonthlyCharges double"
    )
    return df.withColumn("clv", F.lit(12.0) * F.col("MonthlyCharges")).withColumn(
        "expected_loss", F.col("churn_probability") * F.col("clv")
    )


@SETTINGS
@given(data=rows)
def test_segment_counts_sum_to_customers(spark, data):
    df = frame(spark, data)
    rates = sg.churn_by_segment(df, "Contract").collect()
    assert sum(r.customers for r in rates) == len(data)
    assert sum(r.churners for r in rates) == sum(y for _, y, _, _ in data)


@SETTINGS
@given(data=rows)
def test_curve_properties(spark, data):
    df = frame(spark, data)
    curve = tg.strategy_curve(df, tg.DEFAULT_OFFERS)
    rows_ = curve.orderBy("target_rate_pct").collect()
    marginal = tg.marginal_profit(curve).collect()
    assert sum(r.marginal_profit for r in marginal) == pytest.approx(rows_[-1].cumulative_profit, abs=1e-6)
    for r in rows_:
        for letter in "ABC":
            assert r.cumulative_profit >= r[f"incremental_profit_{letter}_only"] - 1e-6
    again = tg.strategy_curve(df.repartition(3), tg.DEFAULT_OFFERS).orderBy("target_rate_pct").collect()
    assert [x.cumulative_profit for x in again] == pytest.approx([x.cumulative_profit for x in rows_], abs=1e-6)


@SETTINGS
@given(data=rows)
def test_optional_profit_never_negative(spark, data):
    opt = tg.best_offer_optional(frame(spark, data), tg.DEFAULT_OFFERS)
    assert opt.filter(F.col("best_retention_profit") < 0).count() == 0


@SETTINGS
@given(data=rows)
def test_overall_churn_is_partition_invariant(spark, data):
    df = frame(spark, data)
    a = sg.overall_churn(df).first()
    b = sg.overall_churn(df.repartition(4)).first()
    assert (a.customers, a.churners) == (b.customers, b.churners)
