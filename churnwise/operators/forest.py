"""A class-weighted random forest whose trees grow in parallel, each on a sample of its own.

Every row goes to at least one tree, so all rows take part, and to more trees where there are
few rows. One shuffle brings each tree its rows as small integers: the rows of one tree fit
in a task, and a tree is grown there level by level. The number of leaves is bounded, so the
forest has a size that does not depend on the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.lineage import materialize
from churnwise.operators.packed_rows import feature_array, matrix, pack_features, unpack

if TYPE_CHECKING:
    from churnwise.operators.features import FeaturePlan

BINS = 64
MAX_LEAVES = 1024
TREE = "tree int, feature array<int>, bin array<int>, left array<int>, probability array<double>, importance array<double>"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(28))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """For each feature of each row, how many of its edges the value exceeds."""
    out = np.empty(features.shape, np.uint8)
    for i, e in enumerate(edges):
        out[:, i] = features[:, i] > e[0] if len(e) == 1 else np.searchsorted(e, features[:, i], "left")
    return out


def grow_tree(x: np.ndarray, y: np.ndarray, weights: tuple[float, float], min_leaf: int, draw: np.random.Generator) -> dict[str, np.ndarray]:
    """Grow a tree on binned features ``x`` and labels ``y`` (0 or 1), all nodes of a level at once.

    A node tries a random handful of features, the square root of their number, and splits
    where the Gini impurity falls most. Node 0 is the root; a node's children are ``left`` and
    ``left + 1``, and a leaf is its own left child, with a bin that no value exceeds.
    """
    count, width = x.shape
    tries = int(np.ceil(width**0.5))
    feature, cut, left, probability = ([np.zeros(1, t)] for t in (np.int32, np.int32, np.int32, float))
    importance = np.zeros(width)
    rows, node, first, nodes, leaves = np.arange(count), np.zeros(count, np.int64), 0, 1, 1
    while nodes:
        tried = np.argsort(draw.random((nodes, width)), axis=1)[:, :tries]
        key = (node[:, None] * tries + np.arange(tries)) * BINS + x[rows[:, None], tried[node]]
        shape, size = (nodes, tries, BINS), nodes * tries * BINS
        below = np.bincount(key.ravel(), minlength=size).reshape(shape).cumsum(axis=2)
        ones = np.bincount(key.ravel(), np.repeat(y[rows], tries), size).reshape(shape).cumsum(axis=2)
        total, total_ones = below[:, :, -1:], ones[:, :, -1:]

        def purity(n: np.ndarray, positive: np.ndarray) -> np.ndarray:
            a, b = weights[0] * (n - positive), weights[1] * positive
            return (a * a + b * b) / np.maximum(a + b, 1e-12)

        whole = purity(total, total_ones)
        gain = purity(below, ones) + purity(total - below, total_ones - ones) - whole
        gain[(below < min_leaf) | (total - below < min_leaf)] = 0
        best = gain.reshape(nodes, -1).argmax(axis=1)
        top = gain.reshape(nodes, -1)[np.arange(nodes), best]
        split = top > 1e-9 * (1 + whole[:, 0, 0])
        if leaves + split.sum() > MAX_LEAVES:  # the best splits of the last level
            split[np.argsort(-np.where(split, top, 0), kind="stable")[max(MAX_LEAVES - leaves, 0):]] = False
        leaves += int(split.sum())
        chosen, at = tried[np.arange(nodes), best // BINS], best % BINS
        np.add.at(importance, chosen[split], top[split])
        own = first + np.arange(nodes)
        child = first + nodes + 2 * (np.cumsum(split) - split)
        n, positive = total[:, 0, 0], total_ones[:, 0, 0]
        share = weights[1] * positive / np.maximum(weights[1] * positive + weights[0] * (n - positive), 1e-12)
        for column, values in ((feature, np.where(split, chosen, 0)), (cut, np.where(split, at, BINS)), (left, np.where(split, child, own)), (probability, share)):
            column.append(values)
        go = split[node]
        rows, node = rows[go], node[go]
        node = child[node] + (x[rows, chosen[node]] > at[node]) - first - nodes
        first, nodes = first + nodes, 2 * int(split.sum())
    columns = {"feature": feature, "bin": cut, "left": left, "probability": probability}
    return {name: np.concatenate(parts[1:]) for name, parts in columns.items()} | {"importance": importance / max(importance.sum(), 1e-12)}


@dataclass(frozen=True)
class Forest:
    """Fitted trees with the edges that cut each feature into bins."""

    edges: list[np.ndarray]
    trees: list[dict[str, np.ndarray]]

    def importances(self) -> np.ndarray:
        """Share of each feature in the fall of impurity, averaged over the trees; sums to one."""
        total = np.sum([t["importance"] for t in self.trees], axis=0)
        return total / max(total.sum(), 1e-12)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Mean of the trees' class shares, for each row of features."""
        x = _binned(features, self.edges)
        start, flat, out = np.arange(len(x)) * x.shape[1], x.ravel(), np.zeros(len(x))
        at, node, above = np.empty(len(x), np.int64), np.empty(len(x), np.int64), np.empty(len(x), bool)
        for tree, (questions, levels) in zip(self.trees, self._questions):
            node.fill(0)
            for _ in range(levels):
                asked = questions.take(node, mode="clip")
                np.right_shift(asked, 8, out=at)
                np.bitwise_and(at, 0xFFFFFF, out=at)
                np.add(at, start, out=at)
                np.greater(flat.take(at, mode="clip"), asked.astype(np.uint8), out=above)
                np.right_shift(asked, 32, out=node)
                np.add(node, above, out=node)
            out += tree["probability"].take(node)
        return out / len(self.trees)

    @cached_property
    def _questions(self) -> list[tuple[np.ndarray, int]]:
        """For each tree, its nodes and how many levels lie below the root. A node is one number,
        read at once: the left child above 32 bits, the feature above 8 bits, and the bin."""
        out = []
        for tree in self.trees:
            left, levels, last = tree["left"].astype(np.int64), 0, 0
            while (child := int(left[:last + 1].max())) > last:
                levels, last = levels + 1, child + 1
            out.append((left << 32 | tree["feature"].astype(np.int64) << 8 | tree["bin"], levels))
        return out

    def score(self, data: DataFrame, keep: Sequence[str], features: str = "features", out: str = "churn_probability",
              plan: FeaturePlan | None = None) -> DataFrame:
        """``keep`` and the probability of class 1 for every row of ``data``. With a ``plan``,
        ``data`` holds the plan's columns instead of ``features``."""
        forest = self

        def scored(batch: pa.RecordBatch, x: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([*[batch[c] for c in keep], pa.array(forest.probability(x))], [*keep, out])

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield scored(batch, matrix(batch[features]))

        kept = data if plan is None else plan.prepared(data)
        schema = ", ".join([*[f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in keep], f"`{out}` double"])
        if plan is not None:
            return plan.each(data, scored, schema, keep)
        return data.select(*keep, feature_array(data, features).alias(features)).mapInArrow(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, *[t[c].tolist() for c in ("feature", "bin", "left", "probability", "importance")]) for i, t in enumerate(self.trees)]
        spark.createDataFrame(rows, TREE).write.parquet(f"{path}/trees")
        spark.createDataFrame([(i, e.tolist()) for i, e in enumerate(self.edges)], "feature int, edges array<double>").write.parquet(f"{path}/edges")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        edges = [np.array(r.edges, float) for r in sorted(spark.read.parquet(f"{path}/edges").collect())]
        return cls(edges, _trees(spark.read.parquet(f"{path}/trees")))


def _trees(rows: DataFrame) -> list[dict[str, np.ndarray]]:
    """Trees in order of their number: as many as were asked for, of bounded size."""
    return [{c: np.array(r[c]) for c in ("feature", "bin", "left", "probability", "importance")} for r in sorted(rows.collect())]


def fit_forest(train: DataFrame, label: str = "churn", features: str = "features", id: str = "customerID",
               trees: int = 400, tree_rows: int = 5_000, min_leaf: int = 5, seed: int = 42,
               plan: FeaturePlan | None = None) -> Forest:
    """Fit ``trees`` trees on the rows of ``train``, both classes weighing equally in total.

    A row goes to one tree or more, picked by a hash of its ``id``, so that each tree has
    about ``tree_rows`` rows, or more where there are over ``trees * tree_rows`` rows in all.
    A leaf has at least ``min_leaf`` rows. With a ``plan``, ``train`` holds the plan's columns
    instead of ``features``.
    """
    # Making the features costs more than reading them, so all that follows reads the packed rows.
    data = materialize(pack_features(train, features, {"hash": F.xxhash64(F.lit(seed), id), "label": F.col(label).cast("int")}, plan))
    first = data.select("width").first()
    if first is None:
        raise ValueError("no training rows")
    width = first[0]

    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.frombuffer(b"".join(batch["label"].to_pylist()), np.int32)
            yield pa.record_batch([pa.array([len(labels)]), pa.array([int(np.count_nonzero(labels))])], ["total", "ones"])

    total, ones = data.select("label").mapInArrow(sizes, "total long, ones long").agg(F.sum("total"), F.sum("ones")).first()
    weights = tuple(total / (2 * n) if n else 1.0 for n in (total - ones, ones))
    cuts = [i / BINS for i in range(1, BINS)]
    # A feature that is only 0 or 1 has one edge; the others are cut at their quantiles.
    edges = [np.zeros(1)] * width
    wide = sorted(r[0] for r in data.select(F.explode("wide")).distinct().collect())

    def numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, order, _ in unpack(batches, label=np.int32):
            yield pa.record_batch([pa.array(x[:, i]) for i in np.argsort(order)[wide]], [f"x{i}" for i in wide])

    if wide:
        columns = data.mapInArrow(numbers, ", ".join(f"x{i} double" for i in wide))
        for i, q in zip(wide, columns.approxQuantile(columns.columns, cuts, 0.25 / BINS)):
            edges[i] = np.unique(q)
    copies = max(1.0, trees * tree_rows / total)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, order, h, labels in unpack(batches, hash=np.uint64, label=np.int32):
            times = int(copies) + (_mixed(h) % np.uint64(1 << 20) < (copies % 1) * (1 << 20))
            row = np.repeat(np.arange(len(h)), times)
            turn = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            tree = (_mixed(_mixed(h[row]) + turn.astype(np.uint64)) % np.uint64(trees)).astype(np.int32)
            data = np.column_stack([labels.astype(np.uint8), _binned(x[:, np.argsort(order)], edges)])
            by_tree = np.argsort(tree, kind="stable")
            heads = np.flatnonzero(np.diff(tree[by_tree], prepend=-1))
            packed = [data[rows].tobytes() for rows in np.split(row[by_tree], heads[1:])]
            yield pa.record_batch([pa.array(tree[by_tree][heads]), pa.array(packed, pa.binary())], ["tree", "rows"])

    def grow(table: pa.Table) -> pa.Table:
        number = table["tree"][0].as_py()
        data = np.frombuffer(b"".join(table["rows"].to_pylist()), np.uint8).reshape(-1, width + 1)
        tree = grow_tree(data[:, 1:], data[:, 0], weights, min_leaf, np.random.default_rng([seed, number]))
        kinds = {"feature": pa.int32(), "bin": pa.int32(), "left": pa.int32(), "probability": pa.float64(), "importance": pa.float64()}
        return pa.table({"tree": pa.array([number], pa.int32()), **{c: pa.array([tree[c]], pa.list_(t)) for c, t in kinds.items()}})

    bags = data.mapInArrow(deal, "tree int, rows binary")
    return Forest(edges, _trees(bags.groupBy("tree").applyInArrow(grow, TREE)))
