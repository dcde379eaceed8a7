"""Jobs whose results plain pandas or NumPy versions can check on the small tables."""

import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from churnwise.plans import model_jobs, targeting_jobs
from churnwise.plans.common import offers as read_offers


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def test_offer_plans_for_ten_budgets(spark, folder):
    found = targeting_jobs.offer_plan_by_budget(spark, folder).toPandas().sort_values("budget_pct").reset_index(drop=True)
    loss = targeting_jobs.best_offer_forced(spark, folder).toPandas()["expected_loss"].to_numpy()
    options = np.array([[0.0, 0.0]] + [[o.cost, o.success_rate] for o in read_offers(spark, folder)])
    profit = loss[:, None] * options[:, 1] - options[:, 0]
    full = options[profit.argmax(axis=1), 0].sum()
    assert found["budget_pct"].tolist() == list(range(10, 101, 10))
    assert np.allclose(found["budget"], full * found["budget_pct"] / 100) and (found["total_cost"] <= found["budget"] + 1e-6).all()
    assert found["total_expected_profit"].iloc[-1] == pytest.approx(profit.max(axis=1).sum())
    for row in found.itertuples():
        # At any price of a dollar, no plan within the budget earns more than this bound.
        bound = min((profit - price * options[:, 0]).max(axis=1).sum() + price * row.budget for price in np.linspace(0, 5, 400))
        assert bound - profit.max() <= row.total_expected_profit <= bound + 1e-6
    gained = found["total_expected_profit"].diff().fillna(found["total_expected_profit"])
    assert (gained >= 0).all() and np.allclose(found["profit_per_extra_dollar"], gained / found["budget"].diff().fillna(found["budget"]))


def test_fewest_changes_match_a_search_of_all_sets(spark, folder):
    found = {r.customerID: r for r in model_jobs.fewest_changes_to_low_risk(spark, folder).collect()}
    model = model_jobs._stored(spark, folder)
    customers = model_jobs._scorable(spark, folder, model).toPandas()
    names, risky = list(model_jobs.CHANGES), 0

    def chance(row):
        z = model.intercept + sum(w * row[c] for c, w in model.numeric.items()) + sum(w.get(row[c], 0) for c, w in model.levels.items())
        return 1 / (1 + np.exp(-z))

    for row in customers.to_dict("records"):
        start = chance(row)
        if start < 0.5:
            assert row["customerID"] not in found
            continue
        risky, best = risky + 1, (None, None)
        for size in range(1, len(names) + 1):
            tried = []
            for chosen in combinations(range(len(names)), size):
                changed = dict(row)
                for column, old, new in (model_jobs.CHANGES[names[i]] for i in chosen):
                    if changed[column] is not None and (old is None or changed[column] == old):
                        changed[column] = new
                tried.append((round(chance(changed), 12), chosen))
            if min(tried)[0] < 0.5:
                best = min(tried)
                break
        result = found[row["customerID"]]
        assert result.baseline_probability == pytest.approx(start)
        assert result.changes == (best[1] and [names[i] for i in best[1]])
        assert result.predicted_churn_probability == (best[0] and pytest.approx(best[0]))
    assert risky == len(found) > 10


def test_cross_fitted_scores_come_from_the_other_folds(spark, data_root):
    from churnwise.operators import features as ft
    from churnwise.operators import models as md

    folder = os.path.join(data_root, "sf0.001")
    found = model_jobs.cross_fitted_scores(spark, folder)
    out = found.toPandas()
    rows = model_jobs.campaign_rows(spark, folder)
    assert sorted(out.customerID) == sorted(r.customerID for r in rows.select("customerID").collect())
    sizes = out.groupby(["churn", "fold"]).size().unstack()
    assert list(sizes.columns) == [1, 2, 3, 4, 5] and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    plan = ft.fit_feature_plan(rows, model_jobs.NUMERIC_FEATURES, model_jobs.text_features(rows), impute=False, drop_first=True)
    others = rows.join(found.filter("fold <> 2").select("customerID"), "customerID")
    fit = md.fit_logistic_newton(plan.transform(others, keep=("churn",)), label="churn", C=1.0)
    own = rows.join(found.filter("fold = 2").select("customerID"), "customerID")
    expected = model_jobs._campaign_scores(own, plan, fit, keep=("customerID",)).toPandas().set_index("customerID")["churn_probability"]
    scores = out[out.fold == 2].set_index("customerID")["churn_probability"]
    assert len(expected) == len(scores) and np.allclose(scores, expected[scores.index], atol=1e-8)


@pytest.mark.parametrize("job, source", [("cross_fitted_scores", "campaign_rows"), ("train_evaluate_score", "numeric_customers")])
def test_customers_are_cleaned_once(spark, data_root, monkeypatch, job, source):
    cleaned, clean = spark.sparkContext.accumulator(0), getattr(model_jobs, source)

    def count(batches):
        for batch in batches:
            cleaned.add(batch.num_rows)
            yield batch

    def counted(*args):
        rows = clean(*args)
        return rows.mapInArrow(count, rows.schema)

    folder = os.path.join(data_root, "sf0.001")
    expected = clean(spark, folder).count()
    monkeypatch.setattr(model_jobs, source, counted)
    assert getattr(model_jobs, job)(spark, folder).count() == cleaned.value == expected
