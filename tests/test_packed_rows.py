"""Packed feature rows, and the feature arrays that go into them."""

import numpy as np
from pyspark.sql import functions as F

from churnwise.operators.features import fit_feature_plan
from churnwise.operators.forest import Forest, fit_forest
from churnwise.operators.models import fit_logistic_by_fold, fit_logistic_newton


def test_feature_arrays_hold_an_indicator_for_each_level(spark):
    rows = spark.createDataFrame([(1.0, "b", "x"), (2.0, "a", None), (3.0, "c", "y"), (4.0, None, "x")], "n double, t string, u string")
    for drop_first in (False, True):
        plan = fit_feature_plan(rows, ["n"], ["t", "u"], impute=False, drop_first=drop_first)
        wanted = rows.select(F.array("n", *plan.indicators.columns()).alias("x"), plan.linear(0.5, range(1, len(plan.names()) + 1)).alias("z"))
        pairs = [(list(r.x), r.z) for r in wanted.collect()]
        assert [list(r.features) for r in plan.arrays(rows).collect()] == [x for x, _ in pairs]
        assert all(z == 0.5 + sum(w * v for w, v in enumerate(x, 1)) for x, z in pairs)


def test_feature_plans_do_not_grow_with_the_levels(spark):
    def size(levels):
        rows = spark.range(600).select((F.col("id") % 7).alias("n"), F.format_string("%03d", F.col("id") % levels).alias("t"))
        return len(fit_feature_plan(rows, ["n"], ["t"]).arrays(rows)._jdf.queryExecution().optimizedPlan().toString())

    assert size(500) < size(2) + 100


def test_a_forest_makes_its_features_once(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 500, numPartitions=2).select(
        F.col("id").alias("customerID"), (F.col("id") % 3 == 0).cast("int").alias("churn"),
        F.array(F.col("id") / 7, (F.col("id") % 2).cast("double")).alias("features"))
    forest = fit_forest(rows.mapInArrow(count, rows.schema), trees=3)
    assert made.value == 500
    assert len(forest.edges[0]) > 30 and len(forest.edges[1]) == 1


def test_fits_by_fold_make_their_features_once(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 600, numPartitions=2).select(
        (F.col("id") % 3 + 1).cast("int").alias("fold"), (F.col("id") * 7 % 10 < 4).cast("int").alias("churn"),
        F.array(F.col("id") % 11 / 5, (F.col("id") % 2).cast("double")).alias("features"))
    fits = fit_logistic_by_fold(rows.mapInArrow(count, rows.schema), [1, 2, 3])
    assert made.value == 600
    for fold, fit in fits.items():
        alone = fit_logistic_newton(rows.filter(F.col("fold") != fold))
        assert np.allclose([fit.intercept, *fit.weights], [alone.intercept, *alone.weights], atol=1e-9)


def test_a_tree_is_walked_as_deep_as_it_is():
    trees = [{"feature": [0], "bin": [64], "left": [0], "probability": [0.5]},
             {"feature": [1, 0, 0, 0, 0], "bin": [0, 64, 1, 64, 64], "left": [1, 1, 3, 3, 4], "probability": [0.0, 0.1, 0.0, 0.3, 0.9]}]
    forest = Forest([np.array([1.0, 2.0, 3.0]), np.zeros(1)], [{name: np.array(v) for name, v in t.items()} for t in trees])
    assert [levels for _, levels in forest._questions] == [0, 2]
    found = forest.probability(np.array([[9.0, 0.0], [2.0, 1.0], [2.5, 1.0]]))
    assert np.allclose(found, [0.3, 0.4, 0.7])
