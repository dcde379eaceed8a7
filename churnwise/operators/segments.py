"""Churn rates overall, per segment, per bin pair, per quantile tier and per feature level.

Every summary is one hash aggregate (partial on the map side, final after one shuffle
on the group key). Tables over many features unpivot first, so all features share a
single aggregation instead of one job per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.bins import BinSpec, bin_label
from churnwise.sources.tables import require_columns

LABEL = "churn"


def _rate_aggs(label: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(label)).cast("long").alias("churners"),
        F.avg(F.col(label).cast("double")).alias("churn_rate"),
    ]


def overall_churn(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: ``customers, churners, churn_rate`` over labelled rows."""
    require_columns(df, [label])
    return df.filter(F.col(label).isNotNull()).agg(*_rate_aggs(label)).select(
        "customers",
        F.coalesce(F.col("churners"), F.lit(0)).cast("long").alias("churners"),
        "churn_rate",
    )


def churn_by_segment(df: DataFrame, segment: str, label: str = LABEL) -> DataFrame:
    """``level, customers, churners, churn_rate`` per segment value, highest rate first.

    A NULL segment value is its own level.
    """
    require_columns(df, [segment, label])
    return (
        df.groupBy(F.col(segment).alias("level"))
        .agg(*_rate_aggs(label))
        .orderBy(F.col("churn_rate").desc(), F.col("level").asc_nulls_last())
    )


def churn_by_bins(df: DataFrame, col: str, spec: BinSpec, label: str = LABEL) -> DataFrame:
    """Churn per right-closed bin of ``col``; every bin appears, empty ones with 0
    customers and NULL rate; rows without a bin are left out."""
    require_columns(df, [col, label])
    binned = df.select(bin_label(col, spec).alias("level"), F.col(label)).filter(F.col("level").isNotNull())
    agg = binned.groupBy("level").agg(*_rate_aggs(label))
    spark = df.sparkSession
    grid = spark.createDataFrame(list(zip(spec.labels, range(1, len(spec.labels) + 1))), "level string, bin_order int")
    return (
        F.broadcast(grid)
        .join(agg, "level", "left")
        .select(
            "level",
            "bin_order",
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
            F.coalesce(F.col("churners"), F.lit(0)).cast("long").alias("churners"),
            "churn_rate",
        )
    )


def churn_matrix(
    df: DataFrame,
    row: str | Column,
    col: str | Column,
    label: str = LABEL,
    row_order: Column | None = None,
    col_order: Column | None = None,
) -> DataFrame:
    """Long churn-percentage table per observed (row, col) pair: ``row_level, col_level,
    customers, churn_pct`` (100 x mean label). Pairs with a NULL key are dropped."""
    r = F.col(row) if isinstance(row, str) else row
    c = F.col(col) if isinstance(col, str) else col
    base = df.select(r.alias("row_level"), c.alias("col_level"), F.col(label)).filter(
        F.col("row_level").isNotNull() & F.col("col_level").isNotNull() & F.col(label).isNotNull()
    )
    return base.groupBy("row_level", "col_level").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.avg(F.col(label).cast("double")) * 100.0).alias("churn_pct"),
    )


def pivot_matrix(long: DataFrame, col_values: Sequence[str]) -> DataFrame:
    """Wide form of a churn matrix: one column per ``col_values`` entry; empty cells NULL."""
    return long.groupBy("row_level").pivot("col_level", list(col_values)).agg(F.first("churn_pct"))


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str], as_text: bool = True
) -> DataFrame:
    """One row per (row, feature): ``feature, level`` with the cell as text; NULL kept."""
    require_columns(df, [*features, *keep])
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), (F.col(f).cast("string") if as_text else F.col(f)).alias("level"))
            for f in features
        ]
    )
    return df.select(*keep, F.explode(pairs).alias("_fv")).select(*keep, "_fv.feature", "_fv.level")


def churn_by_feature(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """``feature, level, customers, churners, churn_rate`` for every level of every
    feature, in one aggregation over the unpivoted table."""
    long = unpivot_features(df, features, keep=[label])
    return long.groupBy("feature", "level").agg(*_rate_aggs(label))


def rank_levels(
    rates: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    out: str = "rank",
) -> DataFrame:
    """Rank summary rows (one per level, so the window sees few rows)."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return rates.withColumn(out, F.row_number().over(w))


def top_segments(
    df: DataFrame, segments: Sequence[str], label: str = LABEL, k: int = 3
) -> DataFrame:
    """The ``k`` highest-churn levels of each segment column; ties by more customers,
    then level ascending with NULL last."""
    rates = churn_by_feature(df, segments, label)
    ranked = rank_levels(
        rates,
        [F.col("churn_rate").desc(), F.col("customers").desc(), F.col("level").asc_nulls_last()],
        by=["feature"],
    )
    return ranked.filter(F.col("rank") <= k)


def tier_cuts(df: DataFrame, col: str, cuts: Sequence[float] = (1 / 3, 2 / 3)) -> DataFrame:
    """One row of exact, linearly interpolated quantile cuts ``c1, c2, ...``."""
    from churnwise.operators.ranking import quantiles

    return quantiles(df, col, cuts, prefix="_c").select(
        *[F.col(f"_c{i}").alias(f"c{i + 1}") for i in range(len(cuts))]
    )


TIERS = ("Low", "Mid", "High")


def churn_by_tier(
    df: DataFrame, col: str, label: str = LABEL, tiers: Sequence[str] = TIERS, mean_of: str | None = None
) -> DataFrame:
    """Churn per right-closed quantile tier of ``col`` (tertiles by default).

    Cuts are exact interpolated quantiles over the rows with a value; every tier
    appears, empty ones with NULL rate. Ties at a cut all fall in the lower tier,
    which ``ntile`` would split.
    """
    require_columns(df, [col, label])
    n = len(tiers)
    qs = [i / n for i in range(1, n)]
    valued = df.filter(F.col(col).isNotNull())
    cuts = tier_cuts(valued, col, qs)
    x = F.col(col)
    tier = None
    for i in range(n - 1):
        cond = x <= F.col(f"c{i + 1}")
        tier = F.when(cond, F.lit(i + 1)) if tier is None else tier.when(cond, F.lit(i + 1))
    tier = tier.otherwise(F.lit(n)) if tier is not None else F.lit(1)
    tagged = valued.crossJoin(F.broadcast(cuts)).withColumn("tier_order", tier)
    aggs = _rate_aggs(label)
    if mean_of:
        aggs.append(F.avg(F.col(mean_of)).alias("mean_clv"))
    agg = tagged.groupBy("tier_order").agg(*aggs)
    spark = df.sparkSession
    grid = spark.createDataFrame([(t, i + 1) for i, t in enumerate(tiers)], "tier string, tier_order int")
    bounds = []
    for i in range(n):
        lower = F.lit(None).cast("double") if i == 0 else F.col(f"c{i}")
        upper = F.lit(None).cast("double") if i == n - 1 else F.col(f"c{i + 1}")
        bounds.append((lower, upper))
    lower_expr = None
    upper_expr = None
    for i, (lo, hi) in enumerate(bounds):
        cond = F.col("tier_order") == i + 1
        lower_expr = F.when(cond, lo) if lower_expr is None else lower_expr.when(cond, lo)
        upper_expr = F.when(cond, hi) if upper_expr is None else upper_expr.when(cond, hi)
    out = (
        F.broadcast(grid)
        .crossJoin(F.broadcast(cuts))
        .join(agg, "tier_order", "left")
        .select(
            "tier",
            F.col("tier_order").cast("int").alias("tier_order"),
            lower_expr.cast("double").alias("lower_cut"),
            upper_expr.cast("double").alias("upper_cut"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
            F.coalesce(F.col("churners"), F.lit(0)).cast("long").alias("churners"),
            "churn_rate",
            *(["mean_clv"] if mean_of else []),
        )
    )
    return out


def value_by_outcome(
    df: DataFrame,
    value: str = "historical_clv",
    label: str = LABEL,
    charge: str = "MonthlyCharges",
    tenure: str = "tenure",
) -> DataFrame:
    """Per label value: customers, valued customers, mean value, mean charge, mean tenure."""
    require_columns(df, [value, label, charge, tenure])
    return df.filter(F.col(label).isNotNull()).groupBy(F.col(label).cast("int").alias(label)).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.col(value)).alias("valued_customers"),
        F.avg(F.col(value)).alias("mean_clv"),
        F.avg(F.col(charge)).alias("mean_monthly_charges"),
        F.avg(F.col(tenure).cast("double")).alias("mean_tenure"),
    )


def quadrant_counts(df: DataFrame, quadrant: str = "quadrant") -> DataFrame:
    """``quadrant, customers, share`` including the NULL quadrant, largest first."""
    require_columns(df, [quadrant])
    counts = df.groupBy(quadrant).agg(F.count(F.lit(1)).alias("customers"))
    total = counts.agg(F.sum("customers").alias("_all"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(quadrant, "customers", (F.col("customers") / F.col("_all")).alias("share"))
        .orderBy(F.col("customers").desc(), F.col(quadrant).asc_nulls_last())
    )


def quadrant_loss(
    df: DataFrame, segment: str = "quadrant_segment", loss: str = "expected_loss", clv: str = "clv"
) -> DataFrame:
    """Total expected loss, value and customers per segment, with each segment's share of loss."""
    require_columns(df, [segment, loss, clv])
    agg = df.groupBy(segment).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(loss).alias("total_expected_loss"),
        F.sum(clv).alias("total_clv"),
    )
    total = agg.agg(F.sum("total_expected_loss").alias("_all"))
    return agg.crossJoin(F.broadcast(total)).select(
        segment,
        "customers",
        "total_expected_loss",
        "total_clv",
        F.try_divide(F.col("total_expected_loss"), F.col("_all")).alias("share_of_loss"),
    )


def high_risk_profile(
    df: DataFrame, features: Sequence[str], flag: str = "high_risk"
) -> DataFrame:
    """Per (feature, level): customers, high-risk customers and their share of the level."""
    long = unpivot_features(df, features, keep=[flag])
    return long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(flag).cast("long")).alias("high_risk_customers"),
        F.avg(F.col(flag).cast("double")).alias("high_risk_share"),
    )
