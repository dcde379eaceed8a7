"""The forest, the store for fitted models, and the release of the better one."""

import glob
import os

import numpy as np
import pandas as pd
import pytest

from churnwise.operators import forest as fo
from churnwise.operators.churn_model import ChurnModel
from churnwise.operators.features import FeaturePlan, Indicators, split_quotas
from churnwise.plans import model_jobs


def area(label, score):
    rank, positive = pd.Series(score).rank().to_numpy(), np.asarray(label) == 1
    return (rank[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())


def gini(labels, weights):
    mass = np.array([weights[0] * (labels == 0).sum(), weights[1] * (labels == 1).sum()], float)
    return mass.sum() - (mass**2).sum() / max(mass.sum(), 1e-12)


def test_a_tree_takes_the_best_split_and_keeps_its_leaves_large():
    draw = np.random.default_rng(3)
    x = draw.integers(0, 20, (500, 1)).astype(np.uint8)
    y, weights = (draw.random(500) < np.where((x[:, 0] > 7) & (x[:, 0] < 15), 0.8, 0.2)).astype(np.uint8), (0.7, 1.6)
    tree = fo.grow_tree(x, y, weights, 25, np.random.default_rng(0))
    cost = {cut: gini(y[x[:, 0] <= cut], weights) + gini(y[x[:, 0] > cut], weights) for cut in range(19)
            if min((x[:, 0] <= cut).sum(), (x[:, 0] > cut).sum()) >= 25}
    assert tree["bin"][0] == min(cost, key=cost.get)
    node = np.zeros(500, int)
    for _ in range(40):
        node = tree["left"][node] + (x[:, 0] > tree["bin"][node])
    leaves, sizes = np.unique(node, return_counts=True)
    assert sizes.min() >= 25 and set(leaves) == set(np.flatnonzero(tree["bin"] == fo.BINS))
    for leaf in leaves:
        own = y[node == leaf]
        assert tree["probability"][leaf] == pytest.approx(1.6 * own.sum() / (1.6 * own.sum() + 0.7 * (1 - own).sum()))


def test_a_tree_has_a_bounded_number_of_leaves():
    draw = np.random.default_rng(4)
    tree = fo.grow_tree(draw.integers(0, 64, (30_000, 6)).astype(np.uint8), draw.integers(0, 2, 30_000).astype(np.uint8), (1, 1), 5, draw)
    assert (tree["bin"] == fo.BINS).sum() == fo.MAX_LEAVES


@pytest.fixture(scope="module")
def noisy(spark):
    """Rows whose label depends on two numbers together, and a rare class."""
    draw = np.random.default_rng(5)
    a, b = draw.random((2, 4000))
    label = (draw.random(4000) < np.where((a > 0.5) == (b > 0.5), 0.3, 0.02)).astype(int)
    rows = pd.DataFrame({"customerID": [f"c{i}" for i in range(4000)], "a": a, "b": b, "churn": label})
    frame = spark.createDataFrame(rows)
    plan = FeaturePlan(["a", "b"], Indicators({}))
    return frame, plan, plan.transform(frame, keep=("customerID", "churn"))


def test_forest_learns_from_all_rows_and_repeats_itself(spark, noisy):
    frame, plan, data = noisy
    forest = fo.fit_forest(data.filter("a < 0.8"), trees=40, tree_rows=400, min_leaf=20)
    scores = forest.score(data.filter("a >= 0.8"), ("customerID", "churn")).toPandas()
    assert len(forest.trees) == 40 and area(scores.churn, scores.churn_probability) > 0.65
    again = fo.fit_forest(data.filter("a < 0.8"), trees=40, tree_rows=400, min_leaf=20)
    assert all((a[c] == b[c]).all() for a, b in zip(forest.trees, again.trees) for c in ("feature", "left"))
    # Few trees and short samples: still every row is in a tree, so each tree has its share.
    few = fo.fit_forest(data, trees=4, tree_rows=10, min_leaf=300)
    assert all(len(t["left"]) > 1 for t in few.trees)
    with pytest.raises(ValueError):
        fo.fit_forest(data.limit(0))


@pytest.mark.parametrize("kind", ["forest", "logistic"])
def test_a_loaded_model_gives_the_same_scores(spark, data_root, tmp_path, kind):
    customers = model_jobs._labelled_numeric(spark, os.path.join(data_root, "odd"))
    model = model_jobs._fit_forest(customers, trees=7) if kind == "forest" else model_jobs._fit_logistic(customers, scale=True)
    model.save(spark, f"{tmp_path}/model")
    loaded = ChurnModel.load(spark, f"{tmp_path}/model")
    scores = [sorted(m.score(customers, keep=("customerID",)).collect()) for m in (model, loaded)]
    assert scores[0] == scores[1] and len(scores[0]) == customers.count()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_release_of_the_better_model(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    out = model_jobs.release_best_model(spark, folder, trees=20, output_dir=str(tmp_path)).toPandas()
    raw = pd.read_parquet(os.path.join(folder, "subscribers.parquet")).drop_duplicates("customerID").set_index("customerID")
    label = raw["Churn"].str.strip().str.lower().map({**dict.fromkeys(["yes", "y", "true", "1"], 1), **dict.fromkeys(["no", "n", "false", "0"], 0)})
    assert sorted(out.customerID) == sorted(raw.index)
    churn = out.set_index("customerID")["churn"]
    assert churn.fillna(-1).astype(int).to_dict() == label.fillna(-1).astype(int).to_dict()
    assert (out.held_out.isna() == out.churn.isna()).all()
    held = out[out.held_out == True]  # the column also has missing values
    assert held.churn.value_counts().to_dict() == split_quotas((label == 0).sum(), (label == 1).sum(), 0.2)
    chances = out[["logistic_probability", "forest_probability", "churn_probability"]]
    assert chances.notna().all().all() and chances.min().min() >= 0 and chances.max().max() <= 1
    areas = [area(held.churn, held[c]) for c in ("logistic_probability", "forest_probability")]
    assert set(out.released_model) == {"Logistic Regression" if areas[0] >= areas[1] else "Random Forest"}
    (stored,) = glob.glob(f"{tmp_path}/model-*")
    customers = model_jobs.numeric_customers(spark, folder)
    scores = ChurnModel.load(spark, stored).score(customers, keep=("customerID",)).toPandas().set_index("customerID")["churn_probability"]
    assert scores.to_dict() == out.set_index("customerID")["churn_probability"].to_dict()
    written = pd.concat(pd.read_json(f, lines=True) for f in glob.glob(f"{tmp_path}/held_out_metrics/*.json") if os.path.getsize(f))
    assert sorted(written.roc_auc) == pytest.approx(sorted(areas))
