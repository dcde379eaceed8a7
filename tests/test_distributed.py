"""Distributed operators agree with their plain single-partition definitions."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import features as ft
from churnwise.operators import models as md
from churnwise.operators.forest import fit_forest
from churnwise.plans import model_jobs, score_jobs


def test_stratified_split_quotas_and_stability(spark, data_root):
    from churnwise.plans import common

    labelled = common.labelled_customers(spark, os.path.join(data_root, "sf0.001")).select("customerID", "churn")
    a = ft.stratified_split(labelled, test_size=0.25, seed=42)
    b = ft.stratified_split(labelled.repartition(5).orderBy(F.rand(1)), test_size=0.25, seed=42)
    counts = {(r.churn, r.side): r["count"] for r in a.groupBy("churn", "side").count().collect()}
    n0 = counts.get((0, "test"), 0) + counts.get((0, "train"), 0)
    n1 = counts.get((1, "test"), 0) + counts.get((1, "train"), 0)
    q = ft.split_quotas(n0, n1, 0.25)
    assert counts[(0, "test")] == q[0] and counts[(1, "test")] == q[1]
    assert q[0] + q[1] == math.ceil((n0 + n1) / 4)
    diff = a.join(b.withColumnRenamed("side", "side_b").drop("churn"), "customerID").filter("side <> side_b")
    assert diff.count() == 0


def test_split_quota_rule():
    assert ft.split_quotas(7, 5, 0.25) == {0: 2, 1: 1}
    assert ft.split_quotas(6, 6, 0.25) == {0: 1, 1: 2}


def _newton(x, y, iters=50):
    # Unpenalised intercept, penalty ||w||^2 / 2 on the weights.
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1)
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (p - y) + pen @ beta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_fit_matches_newton(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = np.column_stack([rng.normal(size=n), rng.uniform(0, 70, size=n), rng.integers(0, 2, size=n)])
    logit = -0.5 + 0.8 * x[:, 0] - 0.03 * x[:, 1] + 0.6 * x[:, 2]
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, churn int")
    plan = ft.FeaturePlan(["a", "b", "c"], ft.Indicators({}))
    model = md.fit_logistic(plan.transform(df, keep=("churn",)), C=1.0)
    want = _newton(x, y)
    got = np.array([model.intercept, *model.coefficients.toArray()])
    assert np.allclose(got, want, rtol=1e-4, atol=1e-5)


def test_campaign_fit_scores_are_probabilities(spark, data_root):
    out = model_jobs.campaign_fit_scores(spark, os.path.join(data_root, "sf0.001"))
    stats = out.agg(F.min("churn_probability"), F.max("churn_probability"), F.count("*")).collect()[0]
    assert 0 < stats[0] <= stats[1] < 1 and stats[2] > 0


def test_small_forest_importances_sum_to_one(spark, data_root):
    labelled = model_jobs._labelled_numeric(spark, os.path.join(data_root, "sf0.001"))
    plan = model_jobs._forest_plan(labelled)
    forest = fit_forest(plan.transform(labelled, keep=("customerID", "churn")), trees=10, min_leaf=5)
    assert sum(forest.importances()) == pytest.approx(1.0)
    assert len(plan.names()) == len(forest.importances())


def test_approximate_queries_meet_their_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from churnwise.plans import common

    scores = common.risk_scores(spark, d).dropDuplicates(["score_id"])
    approx = {(r.run_id, r.model): r for r in score_jobs.approx_scored_customers(spark, d).collect()}
    exact = {(r.run_id, r.model): r[2] for r in scores.groupBy("run_id", "model").agg(
        F.count_distinct("customerID")).collect()}
    for k, v in exact.items():
        assert abs(approx[k].approx_customers - v) <= 0.05 * v
    thr = {(r.run_id, r.model): r.threshold for r in score_jobs.approx_risk_threshold(spark, d).collect()}
    valid = scores.filter((F.col("churn_probability") >= 0) & (F.col("churn_probability") <= 1))
    for (run, model), t in thr.items():
        vals = sorted(r[0] for r in valid.filter((F.col("run_id") == run) & (F.col("model") == model))
                      .select("churn_probability").collect())
        n = len(vals)
        target = math.ceil(0.8 * n)
        slack = max(1, math.ceil(0.001 * n))
        ranks = [i + 1 for i, v in enumerate(vals) if v == t]
        assert any(abs(r - target) <= slack for r in ranks)


def test_campaign_coefficients_are_the_exact_optimum(spark, data_root):
    from pyspark.ml.functions import vector_to_array

    rows, plan, fit = model_jobs._campaign_fit(spark, os.path.join(data_root, "sf0.001"))
    pdf = plan.transform(rows, keep=("churn",)).select(vector_to_array("features").alias("x"), "churn").toPandas()
    x = np.array(pdf.x.tolist())
    want = _newton(x, pdf.churn.to_numpy(dtype=float), iters=100)
    got = np.array([fit.intercept, *fit.weights])
    assert np.allclose(got, want, rtol=1e-9, atol=1e-10)
    assert fit.passes < 20


def test_approx_value_quantiles_meet_their_bound(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from churnwise.plans import common

    cust = common.clean_customers(spark, d)
    m = F.nanvl(F.col("MonthlyCharges"), F.lit(None).cast("double"))
    vals = {
        "monthly_charges": sorted(r[0] for r in cust.select(m).dropna().collect()),
        "historical_clv": sorted(r[0] for r in cust.select(m * F.col("tenure")).dropna().collect()),
    }
    for r in score_jobs.approx_value_quantiles(spark, d).collect():
        v = vals[r.measure]
        assert r.n == len(v)
        target, slack = math.ceil(r.q * r.n), max(1, math.ceil(0.001 * r.n))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert any(abs(k - target) <= slack for k in ranks)


def test_forest_ranking_agrees_with_its_probabilities(spark, data_root):
    out = model_jobs.forest_ranked_customers(spark, os.path.join(data_root, "sf0.001"), trees=8).toPandas()
    assert out.churn_probability.between(0, 1).all()
    ordered = out.sort_values(["churn_probability", "customerID"], ascending=[False, True])
    assert list(ordered.risk_rank) == list(range(1, len(out) + 1))
    thr = np.quantile(out.churn_probability.to_numpy(), 0.8)
    high = out.churn_probability >= thr - 1e-15
    assert ((out.risk_segment == "High Risk") == high).all()


def test_both_sides_of_a_split_are_spread_over_the_partitions(spark):
    rows = spark.range(0, 4000, numPartitions=4).select(F.col("id").alias("customerID"), (F.col("id") % 4 == 0).cast("int").alias("churn"))
    split = ft.stratified_split(rows, test_size=0.25)
    assert {(r.churn, r.side): r["count"] for r in split.groupBy("churn", "side").count().collect()} == {
        (0, "test"): 750, (0, "train"): 2250, (1, "test"): 250, (1, "train"): 750}
    parts = split.filter("side = 'test'").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] > 200 for r in parts) == 4
