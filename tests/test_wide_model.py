"""The logistic model for text features with very many levels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import wide_model
from churnwise.operators.features import fit_feature_plan
from churnwise.operators.models import fit_logistic_newton
from churnwise.operators.wide_model import fit_wide_logistic
from churnwise.plans import model_jobs


def test_scores_match_the_exact_optimum(spark):
    draw = np.random.default_rng(5)
    rows = [(i, float(draw.normal(50, 20)), str(draw.choice(list("abcd"))), str(draw.choice(["x y", "", "é"]))) for i in range(600)]
    rows = [(*r, int(draw.random() < (0.7 if r[2] == "a" else 0.3))) for r in rows]
    train = spark.createDataFrame(rows, "id long, n double, t string, u string, churn int")
    plan = fit_feature_plan(train, ["n"], ["t", "u"], scale=True)
    exact = fit_logistic_newton(plan.transform(train, keep=("churn",)))
    z = plan.linear(exact.intercept, exact.weights.tolist())
    wanted = {r.id: r.p for r in plan.prepared(train).select("id", (1 / (1 + F.exp(-z))).alias("p")).collect()}
    found = fit_wide_logistic(train, ["n"], ["t", "u"], tol=1e-12).score(train, ["id"]).collect()
    assert {r.id for r in found} == set(wanted)
    assert max(abs(r.churn_probability - wanted[r.id]) for r in found) < 1e-5


def test_a_hundred_thousand_levels_fit_and_odd_rows_are_scored(spark):
    train = spark.range(200_000).select(
        F.concat(F.lit("level "), F.col("id") % 100_000).alias("t"), (F.col("id") % 7).cast("double").alias("n"),
        F.when(F.col("id") > 10, (F.col("id") % 100_000 < 30_000).cast("int")).alias("churn"))
    model = fit_wide_logistic(train, ["n"], ["t"], tol=1e-4)
    assert model.fitted.numFeatures == 100_001
    odd = spark.createDataFrame([(1, "level 20000", 3.0), (2, "level 90000", 3.0), (3, None, None), (4, "new", 3.0)], "id int, t string, n double")
    found = {r.id: r.churn_probability for r in model.score(odd, ["id"]).collect()}
    assert found[1] > found[3] > found[2]
    assert found[4] == pytest.approx(found[3])


def test_combined_levels_score_every_held_out_customer(spark, data_root):
    scored = model_jobs.combined_level_scores(spark, f"{data_root}/sf0.001").toPandas()
    split = model_jobs.stratified_split(spark, f"{data_root}/sf0.001").filter("side = 'test'").toPandas()
    assert sorted(scored.customerID) == sorted(split.customerID)
    assert scored.churn_probability.between(0, 1).all()
    assert scored[scored.churn == 1].churn_probability.mean() > scored[scored.churn == 0].churn_probability.mean() + 0.1


def test_levels_inside_levels_take_few_passes(spark, monkeypatch):
    draw = np.random.default_rng(7)
    rows = [(int(a), int(b), float(draw.normal())) for a, b in draw.integers(0, 30, (3000, 2))]
    rows = [(i, f"a{a}", f"b{b}" if b else None, f"a{a} b{b}", n, int(draw.random() < (a + b + 1) / 62)) for i, (a, b, n) in enumerate(rows)]
    train = spark.createDataFrame(rows, "id int, a string, b string, both string, n double, churn int")

    def fitted():
        model = fit_wide_logistic(train, ["n"], ["a", "b", "both"], tol=1e-10)
        return model.fitted.passes, np.array([r.churn_probability for r in model.score(train, ["id"]).orderBy("id").collect()])

    passes, found = fitted()
    assert passes <= 12
    monkeypatch.setattr(wide_model, "MAX_PAIRS", 0)
    more, wanted = fitted()
    assert more > passes
    assert np.abs(found - wanted).max() < 1e-3


def test_numbers_alone_fit_too(spark):
    train = spark.range(200).select("id", F.col("id").cast("double").alias("n"), (F.col("id") % 10 < F.col("id") / 20).cast("int").alias("churn"))
    found = [r.churn_probability for r in fit_wide_logistic(train, ["n"], []).score(train, ["id"]).orderBy("id").collect()]
    assert found == sorted(found) and found[0] < 0.2 < 0.8 < found[-1]
