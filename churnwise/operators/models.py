"""Penalised logistic regression, trained distributed, and scoring with a stored
coefficient table as a plain column expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.packed_rows import pack_features, unpack
from churnwise.sources.tables import require_columns

if TYPE_CHECKING:
    from churnwise.operators.features import FeaturePlan

INTERCEPT = "(intercept)"
NUMERIC_TERMS = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")


def fit_logistic(
    train: DataFrame,
    label: str = "churn",
    features: str = "features",
    C: float = 1.0,
    max_iter: int = 2000,
    tol: float = 1e-10,
    n_rows: int | None = None,
) -> LogisticRegressionModel:
    """Binary logistic regression minimising ``C x sum(log loss) + ||w||^2 / 2`` with an
    unpenalised intercept.

    MLlib minimises ``mean(log loss) + regParam / 2 x ||w||^2``, so ``regParam`` is
    ``1 / (C n)``; ``standardization=False`` puts the penalty on the weights of the
    features as given (MLlib still conditions the optimiser internally).
    """
    n = n_rows if n_rows is not None else train.count()
    if n == 0:
        raise ValueError("no training rows")
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=1.0 / (C * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    return lr.fit(train.withColumn(label, F.col(label).cast("double")))


@dataclass
class LogitFit:
    """Intercept and weights of a fitted logistic model, with the passes it took."""

    intercept: float
    weights: np.ndarray
    passes: int

    @property
    def numFeatures(self) -> int:
        return len(self.weights)


def _newton_pass(data: DataFrame, beta: np.ndarray, C: float, without: int | None = None) -> tuple[np.ndarray, np.ndarray, float]:
    """One distributed pass: gradient, Hessian and loss of ``C x sum(log loss)`` at ``beta``,
    over the rows outside the fold ``without``.

    Each task sums its rows with NumPy and emits one vector; ``Summarizer`` adds the
    vectors with a tree aggregation, so the driver receives a single (d+1)^2 + d + 2 vector
    whatever the number of rows or partitions.
    """
    k = beta.size
    kinds = {"y": np.float64} if without is None else {"y": np.float64, "fold": np.int32}

    def partial(batches):
        g = np.zeros(k)
        h = np.zeros((k, k))
        loss = 0.0
        for features, order, y, *fold in unpack(batches, **kinds):
            counts = fold[0] != without if fold else np.ones(len(y), bool)
            x = np.hstack([np.ones((len(y), 1)), features])
            place = np.concatenate([[0], order + 1])
            z = x @ beta[place]
            p = 1.0 / (1.0 + np.exp(-z))
            g[place] += ((p - y) * counts) @ x
            loss += float(np.sum((np.logaddexp(0.0, z) - y * z) * counts))
            x *= np.sqrt(p * (1.0 - p) * counts)[:, None]
            h[np.ix_(place, place)] += x.T @ x
        yield pa.record_batch([pa.array([np.concatenate([g, h.ravel(), [loss]])], pa.list_(pa.float64()))], ["v"])

    parts = data.mapInArrow(partial, "v array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("v")).alias("s")).collect()[0]["s"].toArray()
    g, h, loss = total[:k], total[k:k + k * k].reshape(k, k), total[-1]
    return C * g, C * h, C * loss


def fit_logistic_newton(
    train: DataFrame,
    label: str = "churn",
    features: str = "features",
    C: float = 1.0,
    tol: float = 1e-12,
    max_passes: int = 50,
    plan: FeaturePlan | None = None,
) -> LogitFit:
    """The exact optimum of ``C x sum(log loss) + ||w||^2 / 2`` (intercept unpenalised)
    by damped Newton steps, each one distributed pass over the rows.

    The objective is strictly convex, so Newton converges quadratically: a few passes
    instead of the hundreds a first-order solver needs on badly scaled indicators. The
    training rows are packed and persisted once; only a (d+1)-square matrix reaches the driver.
    With a ``plan``, ``train`` holds the plan's columns instead of ``features``.
    """
    data = pack_features(train, features, {"y": F.col(label).cast("double")}, plan).persist(StorageLevel.MEMORY_AND_DISK)
    fit = _fit_packed(data, C, tol, max_passes)
    data.unpersist()
    return fit


def fit_logistic_by_fold(
    train: DataFrame,
    folds: Iterable[int],
    fold: str = "fold",
    label: str = "churn",
    features: str = "features",
    C: float = 1.0,
    tol: float = 1e-12,
    max_passes: int = 50,
    plan: FeaturePlan | None = None,
) -> dict[int, LogitFit]:
    """For each of ``folds``, the exact optimum over the rows of all other folds.

    The rows are packed once for all fits. The optimum over all rows lies close to each of
    theirs, so a fit that starts there takes two or three steps. With a ``plan``, ``train``
    holds the plan's columns instead of ``features``.
    """
    data = pack_features(train, features, {"y": F.col(label).cast("double"), "fold": F.col(fold).cast("int")}, plan).persist(StorageLevel.MEMORY_AND_DISK)
    whole = _fit_packed(data, C, tol, max_passes)
    start = np.concatenate([[whole.intercept], whole.weights])
    fits = {f: _newton(data, start, C, tol, max_passes, without=f) for f in folds}
    data.unpersist()
    return fits


def _fit_packed(data: DataFrame, C: float, tol: float, max_passes: int) -> LogitFit:
    # An aggregate packs all partitions side by side, where ``first`` would wait for one alone.
    (width,) = data.agg(F.max("width")).first()
    if width is None:
        raise ValueError("no training rows")
    return _newton(data, np.zeros(width + 1), C, tol, max_passes)


def _newton(data: DataFrame, beta: np.ndarray, C: float, tol: float, max_passes: int, without: int | None = None) -> LogitFit:
    """Damped Newton steps from ``beta``, over the rows outside the fold ``without``."""
    k = beta.size
    pen = np.eye(k)
    pen[0, 0] = 0.0
    g, h, loss = _newton_pass(data, beta, C, without)
    passes = 1
    while passes < max_passes:
        obj = loss + 0.5 * beta @ pen @ beta
        grad = g + pen @ beta
        step = np.linalg.solve(h + pen, grad)
        # Newton decrement: the improvement a full step would bring. Once it is at
        # machine precision relative to the objective, beta is the optimum.
        if grad @ step <= 1e-16 * max(1.0, abs(obj)):
            break
        t = 1.0
        while True:
            cand = beta - t * step
            g2, h2, loss2 = _newton_pass(data, cand, C, without)
            passes += 1
            if loss2 + 0.5 * cand @ pen @ cand <= obj + 1e-12 * max(1.0, abs(obj)) or t < 1e-6:
                break
            t /= 2.0
        beta, g, h, loss = cand, g2, h2, loss2
        if np.max(np.abs(t * step)) <= tol * max(1.0, np.max(np.abs(beta))):
            break
    return LogitFit(float(beta[0]), beta[1:], passes)


@dataclass
class StoredLogit:
    """A logistic model stored as ``term, coefficient`` rows."""

    intercept: float
    numeric: dict[str, float]
    levels: dict[str, dict[str, float]]

    @classmethod
    def from_table(cls, coefficients: DataFrame, model: str, max_terms: int = 10_000) -> "StoredLogit":
        require_columns(coefficients, ["model", "term", "coefficient"])
        rows = (
            coefficients.filter(F.col("model") == model)
            .select("term", "coefficient")
            .dropDuplicates(["term"])
            .limit(max_terms + 1)
            .collect()
        )
        if len(rows) > max_terms:
            raise ValueError(f"model {model!r} has more than {max_terms} terms")
        if not rows:
            raise ValueError(f"no coefficients for model {model!r}")
        return cls.from_terms({r.term: float(r.coefficient) for r in rows})

    @classmethod
    def from_terms(cls, terms: dict[str, float], columns: Sequence[str] | None = None) -> "StoredLogit":
        intercept = terms.get(INTERCEPT, 0.0)
        numeric, levels = {}, {}
        for term, coef in terms.items():
            if term == INTERCEPT:
                continue
            if term in NUMERIC_TERMS:
                numeric[term] = coef
                continue
            col, sep, level = term.partition("_")
            if not sep:
                numeric[term] = coef
                continue
            levels.setdefault(col, {})[level] = coef
        return cls(intercept, numeric, levels)

    def terms(self) -> list[tuple[str, float]]:
        out = [(n, c) for n, c in self.numeric.items()]
        for col, lv in self.levels.items():
            out += [(f"{col}_{level}", c) for level, c in lv.items()]
        return out

    def logit(self, overrides: dict[str, Column] | None = None) -> Column:
        """``z`` as a column expression: intercept + numeric terms + matching levels.

        A NULL numeric feature gives NULL; a NULL or unlisted level contributes 0.
        ``overrides`` replaces a column's value (for what-if scenarios).
        """
        overrides = overrides or {}

        def val(c: str) -> Column:
            return overrides.get(c, F.col(c))

        z = F.lit(self.intercept)
        for c, w in self.numeric.items():
            z = z + F.lit(w) * val(c).cast("double")
        for c, lv in self.levels.items():
            expr = None
            for level, w in lv.items():
                cond = val(c) == F.lit(level)
                expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
            z = z + F.coalesce(expr, F.lit(0.0))
        return z

    def level_weight(self, column: str, value: Column) -> Column:
        """What a level of ``column`` adds to ``z``: 0 for a missing or unlisted one."""
        weight = F.lit(0.0)
        for level, w in self.levels.get(column, {}).items():
            weight = F.when(value == F.lit(level), F.lit(w)).otherwise(weight)
        return weight

    def probability(self, overrides: dict[str, Column] | None = None) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(overrides)))

    def required_columns(self) -> list[str]:
        return list(self.numeric) + list(self.levels)
