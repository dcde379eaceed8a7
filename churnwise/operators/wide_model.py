"""Logistic models over text features with very many levels.

Each row holds only the numbers of its levels. The solver takes Newton steps: levels that never
meet in a row have nothing in common in the matrix of second derivatives, so Spark sums only the
pairs that do meet, and a few passes reach the optimum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from churnwise.operators.features import FeaturePlan, fit_feature_plan, observed_levels
from churnwise.operators.lineage import materialize
from churnwise.operators.models import LogitFit, fit_logistic

MAX_LEVELS = 10_000_000
MAX_PAIRS = 10_000_000  # pairs of levels that meet, for which the driver solves; with more, no matrix is made
CHUNK = 200_000  # rows whose pairs are summed at once


@dataclass(frozen=True)
class Encoding:
    """Scaled numbers, and the known levels of each text column, which are counted through."""

    numbers: FeaturePlan
    levels: dict[str, list[str]]

    def rows(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` with the numbers and texts under names of their own."""
        return self.numbers.prepared(rows).select(
            *keep, *[F.col(c).cast("double").alias(f"_number_{i}") for i, c in enumerate(self.numbers.numeric)],
            *[F.col(c).alias(f"_text_{i}") for i, c in enumerate(self.levels)])

    def starts(self) -> np.ndarray:
        """The number of each text column's first level, and how many levels there are."""
        return np.cumsum([0, *map(len, self.levels.values())])

    def reader(self):
        """A function that gives a batch's numbers and the level numbers of its texts. Missing
        and unknown levels have the number after the last."""
        known, starts, count = [pa.array(v, pa.string()) for v in self.levels.values()], self.starts(), len(self.numbers.numeric)

        def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            x, places = np.empty((batch.num_rows, count)), np.empty((batch.num_rows, len(known)), np.int32)
            for i in range(count):
                x[:, i] = batch[f"_number_{i}"].to_numpy(zero_copy_only=False)
            for i, names in enumerate(known):
                place = pc.index_in(batch[f"_text_{i}"], value_set=names)
                places[:, i] = pc.fill_null(pc.add(place, int(starts[i])), int(starts[-1])).to_numpy(zero_copy_only=False)
            return x, places

        return read


@dataclass(frozen=True)
class WideLogit:
    """A fitted model with its preparation of numbers and its levels."""

    encoding: Encoding
    fitted: LogitFit

    def score(self, rows: DataFrame, keep: Sequence[str], out: str = "churn_probability") -> DataFrame:
        """The columns ``keep`` and the probability of label 1 for every row."""
        read, intercept, count = self.encoding.reader(), self.fitted.intercept, len(self.encoding.numbers.numeric)
        # Missing and unknown levels take the last place, which adds nothing.
        slopes, weights = self.fitted.weights[:count], np.append(self.fitted.weights[count:], 0.0)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, places = read(batch)
                z = intercept + x @ slopes + weights[places].sum(axis=1)
                yield pa.record_batch([*[batch[c] for c in keep], pa.array(1 / (1 + np.exp(-z)))], [*keep, out])

        rows = self.encoding.rows(rows, keep)
        types = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
        return rows.mapInArrow(run, ", ".join([*types, f"`{out}` double"]))


def _summed(key: np.ndarray, size: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys below ``size`` that occur, with the sum of their weights."""
    if size > 4 * len(key):
        found, key = np.unique(key, return_inverse=True)
        return found, np.bincount(key, weights)
    sums = np.bincount(key, weights, size)
    found = np.flatnonzero(sums)
    return found, sums[found]


def _sums(data: DataFrame, beta: np.ndarray, count: int, starts: np.ndarray) -> DataFrame:
    """One distributed pass at ``beta`` (intercept, numbers, levels): the second derivatives of the
    loss that are not zero under the keys ``row * len(beta) + column`` for ``row <= column``, and
    its gradient and the loss itself under the keys that follow."""
    k, own = len(beta), count + 1
    sizes = np.diff(starts)

    def sums(x: np.ndarray, places: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        z = x @ beta[:own] + np.append(beta[own:], 0.0)[places].sum(axis=1)
        p = 1 / (1 + np.exp(-z))
        weight = p * (1 - p)
        yield np.array([k * k + k]), np.array([np.sum(np.logaddexp(0, z) - y * z)])
        yield k * k + np.arange(own), (p - y) @ x
        for i, j in combinations_with_replacement(range(own), 2):
            yield np.array([i * k + j]), np.array([np.sum(weight * x[:, i] * x[:, j])])
        # Inside a column, levels count from 0, and a missing one is left out.
        inside = [(np.flatnonzero(places[:, i] < starts[-1]), places[:, i].astype(np.int64) - starts[i]) for i in range(len(sizes))]
        for i, (rows, place) in enumerate(inside):
            first = own + starts[i]
            found, total = _summed(place[rows], sizes[i], (p - y)[rows])
            yield k * k + first + found, total
            for a in range(own):
                found, total = _summed(place[rows], sizes[i], (weight * x[:, a])[rows])
                yield a * k + first + found, total
            found, total = _summed(place[rows], sizes[i], weight[rows])
            yield (first + found) * (k + 1), total
            for j in range(i + 1, len(sizes)):
                both = rows[places[rows, j] < starts[-1]]
                found, total = _summed(place[both] * sizes[j] + inside[j][1][both], sizes[i] * sizes[j], weight[both])
                yield (first + found // sizes[j]) * k + own + starts[j] + found % sizes[j], total

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        blocks = (block for batch in batches for block in batch.to_pylist())
        while True:
            block = next(blocks, None)
            if block:
                y = np.frombuffer(block["y"])
                held.append((np.frombuffer(block["x"]).reshape(len(y), own), np.frombuffer(block["places"], np.int32).reshape(len(y), -1), y))
                rows += len(y)
            if held and (block is None or rows >= CHUNK):
                keys, values = map(np.concatenate, zip(*sums(*map(np.concatenate, zip(*held)))))
                yield pa.record_batch([pa.array(keys), pa.array(values)], ["key", "value"])
                held, rows = [], 0
            if block is None:
                return

    return data.mapInArrow(run, "key long, value double").groupBy("key").agg(F.sum("value").alias("value"))


def _collected(sums: DataFrame, k: int) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """The loss, its gradient, and the keys and values of the second derivatives, for ``k`` weights."""
    table = sums.toArrow()
    keys, values = (table[c].to_numpy() for c in ("key", "value"))
    gradient, second = np.zeros(k + 1), keys < k * k
    gradient[keys[~second] - k * k] = values[~second]
    return gradient[k], gradient[:k], keys[second], values[second]


def _solved(keys: np.ndarray, values: np.ndarray, penalty: np.ndarray, right: np.ndarray, tol: float) -> np.ndarray:
    """Solve ``(matrix + penalty) x = right`` by conjugate gradients, for a symmetric matrix of
    which ``keys`` and ``values`` hold the upper half."""
    k = len(right)
    row, column = keys // k, keys % k
    off = row != column
    row, column, values = (np.concatenate(v) for v in (
        (row, column[off], np.arange(k)), (column, row[off], np.arange(k)), (values, values[off], penalty)))
    order = np.argsort(row, kind="stable")
    row, column, values = row[order], column[order], values[order]
    heads = np.flatnonzero(np.diff(row, prepend=-1))
    scale = np.bincount(row[row == column], values[row == column], k)
    x, rest = np.zeros(k), right.copy()
    scaled = rest / scale
    along, size = scaled, rest @ scaled
    goal = tol * tol * size
    for _ in range(10 * k):
        if size <= goal:
            break
        moved = np.add.reduceat(values * along[column], heads)
        step = size / (along @ moved)
        x, rest = x + step * along, rest - step * moved
        scaled = rest / scale
        before, size = size, rest @ scaled
        along = scaled + size / before * along
    return x


def _first_order(data: DataFrame, count: int, starts: np.ndarray, C: float, tol: float) -> LogitFit:
    """The same optimum without a matrix, in hundreds of passes."""
    size = count + int(starts[-1])

    def vectors(x: bytes, places: bytes, y: bytes) -> list:
        labels = np.frombuffer(y)
        numbers, levels = np.frombuffer(x).reshape(len(labels), -1)[:, 1:], np.frombuffer(places, np.int32).reshape(len(labels), -1)
        return [(float(label), Vectors.sparse(size, [*range(count), *(count + own[own < starts[-1]]).tolist()], [*n, *[1.0] * int((own < starts[-1]).sum())]))
                for label, n, own in zip(labels, numbers, levels)]

    spread = F.udf(vectors, ArrayType(StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])))
    fitted = fit_logistic(materialize(data.select(F.inline(spread("x", "places", "y")))), "label", "features", C=C, tol=tol)
    return LogitFit(fitted.intercept, fitted.coefficients.toArray(), fitted.summary.totalIterations)


def _newton(data: DataFrame, count: int, starts: np.ndarray, C: float, tol: float, max_passes: int = 100) -> LogitFit:
    """The optimum by damped Newton steps, each from one pass over the rows."""
    beta = np.zeros(1 + count + starts[-1])
    sums = materialize(_sums(data, beta, count, starts))
    if sums.count() > MAX_PAIRS:  # the same pairs meet in every pass
        return _first_order(data, count, starts, C, tol)
    penalty = np.ones(len(beta))
    penalty[0] = 0.0
    loss, gradient, keys, values = _collected(sums, len(beta))
    if loss == 0:
        raise ValueError("no training rows")
    if not np.isfinite(gradient).all():
        raise ValueError("a column of numbers has no values")
    passes = 1
    while passes < max_passes:
        value = C * loss + penalty @ beta**2 / 2
        slope = C * gradient + penalty * beta
        step = _solved(keys, C * values, penalty, slope, 1e-6)
        gain, t = slope @ step, 1.0
        while True:
            after = beta - t * step
            loss, gradient, keys, values = _collected(_sums(data, after, count, starts), len(beta))
            passes += 1
            if C * loss + penalty @ after**2 / 2 <= value + 1e-12 * max(1.0, value) or t < 1e-6:
                break
            t /= 2
        beta = after
        # The step just taken squares the error, so it is far below what the step could gain.
        if gain <= tol * max(1.0, value):
            break
    return LogitFit(float(beta[0]), beta[1:], passes)


def fit_wide_logistic(
    train: DataFrame, numeric: Sequence[str], text: Sequence[str], label: str = "churn", C: float = 1.0, tol: float = 1e-8,
) -> WideLogit:
    """Fit ``C x sum(log loss) + ||w||^2 / 2`` over scaled numbers and all levels of ``text``.

    Missing numbers take the training median. A missing level, or one that ``train`` does
    not have, adds nothing to a score. Rows without a label are left out.
    """
    train = train.filter(F.col(label).isNotNull())
    encoding = Encoding(fit_feature_plan(train, numeric, [], scale=True), observed_levels(train, text, MAX_LEVELS))
    read, starts = encoding.reader(), encoding.starts()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, places = read(batch)
                data = np.hstack([np.ones((len(x), 1)), x]), places, batch["_label"].to_numpy(zero_copy_only=False)
                yield pa.record_batch([pa.array([part.tobytes()], pa.binary()) for part in data], ["x", "places", "y"])

    rows = encoding.rows(train.withColumn("_label", F.col(label).cast("double")), ["_label"])
    data = materialize(rows.mapInArrow(blocks, "x binary, places binary, y binary"))
    return WideLogit(encoding, _newton(data, len(numeric), starts, C, tol))
