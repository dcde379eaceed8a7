"""Feature preparation: imputation, scaling, indicator encoding and the stratified split.

Statistics (medians, modes, means, deviations, level lists) are learned from the
training rows only and applied to any frame, so test rows never leak into the fitted
preparation. Each statistic is one aggregate; only the small results (a few numbers,
the level lists) reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ranking import global_rank
from churnwise.sources.tables import require_columns

MAX_LEVELS = 10_000
SPLIT_BITS = 14  # ranges of hashes that a split counts


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count) of non-NULL values."""
    from churnwise.operators.ranking import exact_quantiles_by_column

    return {c: v[0] for c, v in exact_quantiles_by_column(df, cols, [0.5]).items()}


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column; ties to the smallest value."""
    if not cols:
        return {}
    row = df.agg(*[F.mode(F.col(c), True).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


@dataclass
class Imputer:
    """Fills numeric gaps with training medians and text gaps with training modes."""

    numeric: dict[str, float | None] = field(default_factory=dict)
    text: dict[str, str | None] = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> "Imputer":
        require_columns(train, [*numeric, *text])
        from churnwise.operators.ranking import quantiles_with_aggregates

        # Modes ride along with the first quantile pass: one read of the rows less.
        q, m = quantiles_with_aggregates(train, numeric, [0.5], [F.mode(F.col(c), True) for c in text])
        return cls(numeric={c: v[0] for c, v in q.items()}, text={c: m[f"x{i}"] for i, c in enumerate(text)})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c, m in self.numeric.items():
            cols[c] = F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
        for c, m in self.text.items():
            cols[c] = F.coalesce(F.col(c), F.lit(m).cast("string"))
        return df.withColumns(cols)


@dataclass
class StandardScaler:
    """``(x - mean) / population sd`` from training rows; a constant column is divided by 1."""

    stats: dict[str, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, cols: Sequence[str]) -> "StandardScaler":
        require_columns(train, cols)
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c)).alias(f"{c}__m"), F.stddev_pop(F.col(c)).alias(f"{c}__s")]
        row = train.agg(*aggs).collect()[0]
        stats = {}
        for c in cols:
            m, s = row[f"{c}__m"], row[f"{c}__s"]
            stats[c] = (m if m is not None else 0.0, s if s else 1.0)
        return cls(stats)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in self.stats.items()}
        )


def observed_levels(df: DataFrame, cols: Sequence[str], max_levels: int = MAX_LEVELS) -> dict[str, list[str]]:
    """Sorted distinct non-NULL levels per text column (code-point order), from one
    aggregate over the unpivoted columns; fails beyond ``max_levels`` levels in total."""
    if not cols:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols]))
    rows = (
        df.select(pairs.alias("_p"))
        .select("_p.c", "_p.v")
        .filter(F.col("v").isNotNull())
        .distinct()
        .limit(max_levels + 1)
        .collect()
    )
    if len(rows) > max_levels:
        raise ValueError(f"more than {max_levels} distinct levels across {list(cols)}")
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        out[r["c"]].append(r["v"])
    for c in out:
        out[c].sort(key=lambda s: [ord(ch) for ch in s])
    return out


@dataclass
class Indicators:
    """0/1 indicator per training level, named ``<column>_<level>``; an unseen level or
    NULL gives all zeros. ``drop_first`` omits each column's smallest level."""

    levels: dict[str, list[str]] = field(default_factory=dict)
    drop_first: bool = False

    @classmethod
    def fit(cls, train: DataFrame, cols: Sequence[str], drop_first: bool = False) -> "Indicators":
        return cls(observed_levels(train, cols), drop_first)

    def names(self) -> list[str]:
        out = []
        for c, levels in self.levels.items():
            keep = levels[1:] if self.drop_first else levels
            out += [f"{c}_{v}" for v in keep]
        return out

    def columns(self) -> list[Column]:
        return [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for c, levels in self.kept().items() for v in levels]

    def kept(self) -> dict[str, list[str]]:
        """The levels that have an indicator, per column that has any."""
        kept = {c: levels[1:] if self.drop_first else levels for c, levels in self.levels.items()}
        return {c: levels for c, levels in kept.items() if levels}

    def arrays(self) -> list[Column]:
        """The indicators of each column as one array. A lookup finds the level's place: a
        condition for each level would be more code than the JVM compiles."""
        out = []
        for c, levels in self.kept().items():
            place = F.coalesce(_looked_up(c, levels, list(range(len(levels)))), F.lit(len(levels)))
            # The 1 in the middle moves to the level's place, or out of the slice.
            zeros = [0.0] * len(levels)
            out.append(F.slice(F.lit([*zeros, 1.0, *zeros]), F.lit(len(levels) + 1) - place, F.lit(len(levels))))
        return out


def _looked_up(column: str, levels: Sequence[str], values: Sequence[float] | Sequence[list[float]]) -> Column:
    """The value that belongs to the column's level, NULL for another one."""
    return F.try_element_at(F.map_from_arrays(F.lit(list(levels)), F.lit(list(values))), F.col(column))


@dataclass
class FeaturePlan:
    """Fitted preparation: numeric columns first, then indicators, in a fixed order."""

    numeric: list[str]
    indicators: Indicators
    imputer: Imputer | None = None
    scaler: StandardScaler | None = None

    def names(self) -> list[str]:
        return list(self.numeric) + self.indicators.names()

    def prepared(self, df: DataFrame) -> DataFrame:
        out = df
        if self.imputer is not None:
            out = self.imputer.transform(out)
        if self.scaler is not None:
            out = self.scaler.transform(out)
        return out

    def linear(self, intercept: float, weights: Sequence[float]) -> Column:
        """``intercept + sum w_j x_j`` over the plan's features, as a column expression
        (apply to a frame passed through ``prepared``)."""
        if len(self.names()) != len(weights):
            raise ValueError("one weight per feature is needed")
        z, rest = F.lit(float(intercept)), [float(w) for w in weights]
        for c in self.numeric:
            weight = rest.pop(0)
            if weight != 0.0:
                z = z + F.lit(weight) * F.col(c).cast("double")
        for c, levels in self.indicators.kept().items():
            own, rest = rest[:len(levels)], rest[len(levels):]
            z = z + F.coalesce(_looked_up(c, levels, own), F.lit(0.0))
        return z

    def linear_by_model(self, models: dict[int, tuple[float, Sequence[float]]], model: str) -> Column:
        """``linear`` with the intercept and weights that ``models`` hold for the row's ``model``."""
        names = sorted(models)
        place = F.array_position(F.lit(names), F.col(model)).cast("int")

        def own(values: Sequence[float]) -> Column:
            return F.element_at(F.lit([float(v) for v in values]), place)

        z, weights = own([models[m][0] for m in names]), list(zip(*[models[m][1] for m in names], strict=True))
        for c, weight in zip(self.numeric, weights):
            z = z + own(weight) * F.col(c).cast("double")
        start = len(self.numeric)
        for c, levels in self.indicators.kept().items():
            by_level = _looked_up(c, levels, [[float(v) for v in w] for w in weights[start:start + len(levels)]])
            z = z + F.coalesce(F.element_at(by_level, place), F.lit(0.0))
            start += len(levels)
        return z

    def each(self, df: DataFrame, run: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: str, keep: Sequence[str] = ()) -> DataFrame:
        """What ``run`` makes of each batch of rows, given with its ``keep`` columns, and of the
        batch's features, a matrix with NaN where one is missing.

        Arrow looks up the levels of whole batches. As one column expression, the indicators
        are more code than the JVM compiles, and it would interpret them for each row."""
        count, width = len(self.numeric), len(self.names())
        levels = list(self.indicators.kept().items())
        known = [pa.array(names, pa.string()) for _, names in levels]

        def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = np.zeros((batch.num_rows, width))
                for i in range(count):
                    x[:, i] = batch[f"_number_{i}"].to_numpy(zero_copy_only=False)
                start = count
                for i, names in enumerate(known):
                    place = pc.index_in(batch[f"_text_{i}"], value_set=names).fill_null(-1).to_numpy(zero_copy_only=False)
                    row = np.flatnonzero(place >= 0)
                    x[row, start + place[row]] = 1.0
                    start += len(names)
                yield run(batch, x)

        rows = self.prepared(df).select(
            *keep, *[F.col(c).cast("double").alias(f"_number_{i}") for i, c in enumerate(self.numeric)],
            *[F.col(c).alias(f"_text_{i}") for i, (c, _) in enumerate(levels)])
        return rows.mapInArrow(features, schema)

    def arrays(self, df: DataFrame, out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
        """Add an array column of the features, keeping ``keep`` columns."""
        count = len(self.numeric)

        def run(batch: pa.RecordBatch, x: np.ndarray) -> pa.RecordBatch:
            missing = np.zeros(x.shape, bool)
            for i in range(count):
                missing[:, i] = batch[f"_number_{i}"].is_null().to_numpy(zero_copy_only=False)
            values = pa.array(x.ravel(), mask=missing.ravel() if missing.any() else None)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * np.int32(x.shape[1]))
            return pa.record_batch([*[batch[c] for c in keep], pa.ListArray.from_arrays(ends, values)], [*keep, out])

        types = [f"`{c}` {self.prepared(df).schema[c].dataType.simpleString()}" for c in keep]
        return self.each(df, run, ", ".join([*types, f"`{out}` array<double>"]), keep)

    def transform(self, df: DataFrame, out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
        """Add a vector column of the features, keeping ``keep`` columns. It is a column expression,
        so a later filter may still name the other columns of ``df``. ``arrays`` is faster."""
        numbers = F.array(*[F.col(c).cast("double") for c in self.numeric]).cast("array<double>")
        return self.prepared(df).select(*keep, array_to_vector(F.concat(numbers, *self.indicators.arrays())).alias(out))


def fit_feature_plan(
    train: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    impute: bool = True,
    scale: bool = False,
    drop_first: bool = False,
) -> FeaturePlan:
    """Fit imputation, optional z-scaling and indicator levels on the training rows."""
    imputer = Imputer.fit(train, numeric, text) if impute else None
    prepared = imputer.transform(train) if imputer else train
    scaler = StandardScaler.fit(prepared, numeric) if scale else None
    indicators = Indicators.fit(prepared, text, drop_first=drop_first)
    return FeaturePlan(list(numeric), indicators, imputer, scaler)


def split_quotas(n0: int, n1: int, test_size: float = 0.25) -> dict[int, int]:
    """Exact test rows per class: ``floor(N_c x size)`` each, and the rest of
    ``ceil(N x size)`` one per class by largest fractional part, ties to class 1."""
    from fractions import Fraction

    f = Fraction(str(test_size))
    total = math.ceil((n0 + n1) * f)
    base = {0: math.floor(n0 * f), 1: math.floor(n1 * f)}
    frac = {0: n0 * f - base[0], 1: n1 * f - base[1]}
    rest = total - base[0] - base[1]
    for c in sorted((1, 0), key=lambda c: (-frac[c], -c))[:rest]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame,
    label: str = "churn",
    id: str = "customerID",
    test_size: float = 0.25,
    seed: int = 42,
    out: str = "side",
) -> DataFrame:
    """Tag each labelled row ``train`` or ``test`` keeping class shares exactly by quota.

    Within a class, rows are ordered by a seeded hash of the id (ties by id), so the
    split does not depend on partitioning or row order. Counting the rows of each range of
    hashes shows the one range where a class is cut. Only its rows are sorted; the others stay
    where they are, so that both sides are spread over all partitions. ``df`` is read several times.
    """
    require_columns(df, [label, id])
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id)))
    span = F.shiftright("_h", 64 - SPLIT_BITS)
    sizes: dict[int, dict[int, int]] = defaultdict(dict)
    for value, place, count in hashed.groupBy(F.col(label).cast("int"), span).count().collect():
        sizes[value][place] = count
    quota = split_quotas(*[sum(sizes[c].values()) for c in (0, 1)], test_size)
    cut, rest = {}, {}
    for c in (0, 1):
        before = 0
        for place in sorted(sizes[c]):
            if before + sizes[c][place] > quota[c]:
                break
            before += sizes[c][place]
        else:
            place = 1 << SPLIT_BITS
        cut[c], rest[c] = place, quota[c] - before

    def by_class(values: dict[int, int]) -> Column:
        return F.when(F.col(label) == 1, F.lit(values[1])).otherwise(F.lit(values[0]))

    def side(test: Column) -> Column:
        return F.when(test, F.lit("test")).otherwise(F.lit("train"))

    clear = hashed.filter(span != by_class(cut)).withColumn(out, side(span < by_class(cut)))
    ranked = global_rank(hashed.filter(span == by_class(cut)), [(label, False), ("_h", False), (id, False)], out="_r")
    zeros = sizes[0].get(cut[0], 0)
    within = F.col("_r") - by_class({0: 0, 1: zeros})
    return clear.unionByName(ranked.withColumn(out, side(within <= by_class(rest))).drop("_r")).drop("_h")
