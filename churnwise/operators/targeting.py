"""Retention targeting: offer pricing, offer choice and profit curves.

Profit curves total the top ``n_k`` customers for each target rate ``k`` on a 1% grid.
Instead of re-summing 100 prefixes, every ranked customer is assigned the first step
at which it is targeted; one aggregate groups customers by that step, and a running
sum over the 100-row grid turns step totals into prefix totals. Only that 100-row
table sees an unpartitioned window. Prefix sizes use exact integer arithmetic
(``N k div 100``), never float rates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.ranking import global_rank
from churnwise.sources.tables import require_columns

NO_INTERVENTION = "No Intervention"
MAX_OFFERS = 64


@dataclass(frozen=True)
class Offer:
    offer_id: int
    name: str
    cost: float
    success_rate: float

    @property
    def letter(self) -> str:
        return self.name[:1]


# The catalogue's default offers: name, cost per targeted customer, chance to keep a churner.
DEFAULT_OFFERS = (
    Offer(1, "A_Low_Cost", 5.0, 0.10),
    Offer(2, "B_Medium_Cost", 30.0, 0.25),
    Offer(3, "C_High_Cost", 50.0, 0.30),
)


def load_offers(offers: DataFrame, max_offers: int = MAX_OFFERS) -> list[Offer]:
    """The offer catalogue in ``offer_id`` order, checked to be a small bounded table."""
    require_columns(offers, ["offer_id", "offer_name", "cost", "success_rate"])
    rows = offers.orderBy("offer_id").limit(max_offers + 1).collect()
    if len(rows) > max_offers:
        raise ValueError(f"offer catalogue exceeds {max_offers} offers")
    if not rows:
        raise ValueError("offer catalogue is empty")
    return [Offer(int(r.offer_id), r.offer_name, float(r.cost), float(r.success_rate)) for r in rows]


def _offer_structs(offers: Sequence[Offer]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(o.offer_id).cast("long").alias("offer_id"),
                F.lit(o.name).alias("offer_name"),
                F.lit(o.cost).alias("cost"),
                F.lit(o.success_rate).alias("success_rate"),
            )
            for o in offers
        ]
    )


def offer_economics(
    df: DataFrame, offers: Sequence[Offer], loss: str = "expected_loss", wide: bool = False
) -> DataFrame:
    """Per customer and offer: cost, success rate, saved revenue ``L x rate`` and profit.

    Long form is one row per (customer, offer); ``wide`` adds ``<offer>_cost``,
    ``_success_rate``, ``_expected_saved_revenue`` and ``_expected_profit`` columns.
    """
    require_columns(df, [loss])
    L = F.col(loss)
    if wide:
        cols = {}
        for o in offers:
            saved = L * F.lit(o.success_rate)
            cols[f"{o.name}_cost"] = F.lit(o.cost)
            cols[f"{o.name}_success_rate"] = F.lit(o.success_rate)
            cols[f"{o.name}_expected_saved_revenue"] = saved
            cols[f"{o.name}_expected_profit"] = saved - F.lit(o.cost)
        return df.withColumns(cols)
    long = df.withColumn("_offer", F.explode(_offer_structs(offers)))
    saved = L * F.col("_offer.success_rate")
    return long.select(
        *[c for c in df.columns],
        F.col("_offer.offer_id").alias("offer_id"),
        F.col("_offer.offer_name").alias("offer_name"),
        F.col("_offer.cost").alias("cost"),
        F.col("_offer.success_rate").alias("success_rate"),
        saved.alias("expected_saved_revenue"),
        (saved - F.col("_offer.cost")).alias("expected_profit"),
    )


def _forced_choice(L: Column, offers: Sequence[Offer]) -> Column:
    """Struct of the most profitable offer; ties go to the lower offer id."""
    candidates = [
        F.struct(
            (L * F.lit(o.success_rate) - F.lit(o.cost)).alias("profit"),
            F.lit(-o.offer_id).alias("neg_id"),
            F.lit(o.name).alias("name"),
            F.lit(o.cost).alias("cost"),
            F.lit(o.success_rate).alias("rate"),
            (L * F.lit(o.success_rate)).alias("saved"),
        )
        for o in offers
    ]
    return candidates[0] if len(candidates) == 1 else F.greatest(*candidates)


def best_offer_forced(
    df: DataFrame, offers: Sequence[Offer], loss: str = "expected_loss", prefix: str = "forced_best"
) -> DataFrame:
    """The most profitable offer per customer, even at a loss; the first listed wins ties."""
    require_columns(df, [loss])
    best = _forced_choice(F.col(loss), offers)
    return (
        df.withColumn("_best", best)
        .withColumns(
            {
                f"{prefix}_option": F.col("_best.name"),
                f"{prefix}_profit": F.col("_best.profit"),
                f"{prefix}_cost": F.col("_best.cost"),
                f"{prefix}_success_rate": F.col("_best.rate"),
                f"{prefix}_expected_saved_revenue": F.col("_best.saved"),
            }
        )
        .drop("_best")
    )


def best_offer_optional(
    df: DataFrame, offers: Sequence[Offer], loss: str = "expected_loss"
) -> DataFrame:
    """The forced choice when its profit is strictly positive, else ``No Intervention``
    with zero profit, cost, rate and saved revenue."""
    require_columns(df, [loss])
    best = _forced_choice(F.col(loss), offers)
    take = F.col("_best.profit") > 0
    zero = F.lit(0.0)
    return (
        df.withColumn("_best", best)
        .withColumns(
            {
                "best_retention_option": F.when(take, F.col("_best.name")).otherwise(F.lit(NO_INTERVENTION)),
                "best_retention_profit": F.when(take, F.col("_best.profit")).otherwise(zero),
                "best_retention_cost": F.when(take, F.col("_best.cost")).otherwise(zero),
                "best_retention_success_rate": F.when(take, F.col("_best.rate")).otherwise(zero),
                "best_expected_saved_revenue": F.when(take, F.col("_best.saved")).otherwise(zero),
            }
        )
        .drop("_best")
    )


def offer_choice_counts(df: DataFrame, offers: Sequence[Offer]) -> DataFrame:
    """Customers, total cost, saved revenue and profit per optional choice.

    Every offer and ``No Intervention`` appear, empty ones with zeros.
    """
    require_columns(df, ["best_retention_option"])
    agg = df.groupBy(F.col("best_retention_option").alias("option")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("best_retention_cost").alias("total_cost"),
        F.sum("best_expected_saved_revenue").alias("total_expected_saved_revenue"),
    )
    spark = df.sparkSession
    names = [(o.name, i) for i, o in enumerate(offers)] + [(NO_INTERVENTION, len(offers))]
    grid = spark.createDataFrame(names, "option string, option_order int")
    out = F.broadcast(grid).join(agg, "option", "left")
    return out.select(
        "option",
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("total_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.col("total_expected_saved_revenue"), F.lit(0.0)).alias("total_expected_saved_revenue"),
        (
            F.coalesce(F.col("total_expected_saved_revenue"), F.lit(0.0))
            - F.coalesce(F.col("total_cost"), F.lit(0.0))
        ).alias("total_profit"),
        "option_order",
    ).orderBy("option_order").drop("option_order")


def entry_step(rank: str, n: int, steps: int = 100, rule: str = "floor") -> Column:
    """First grid step ``k`` (1..steps) whose prefix ``n_k`` holds the row of this rank.

    ``floor``: ``n_k = floor(N k / steps)``, so rank ``r`` enters at ``ceil(steps r / N)``.
    ``floor_min1``: ``n_k = max(1, floor(N k / steps))``; rank 1 enters at step 1.
    Integer division keeps the step exact at any N.
    """
    k = F.expr(f"(CAST({steps} AS BIGINT) * `{rank}` + {n - 1}) div {n}").cast("int")
    if rule == "floor_min1":
        return F.when(F.col(rank) == 1, F.lit(1)).otherwise(k)
    if rule == "floor":
        return k
    raise ValueError(f"unknown prefix rule: {rule}")


def prefix_size(n: int, k: int, steps: int = 100, rule: str = "floor") -> int:
    size = (n * k) // steps
    return max(1, size) if rule == "floor_min1" else size


def prefix_totals(
    ranked: DataFrame,
    n: int,
    sums: Mapping[str, Column],
    rank: str = "rank",
    steps: int = 100,
    rule: str = "floor",
) -> DataFrame:
    """Cumulative totals of the first ``n_k`` ranked rows for ``k = 1..steps``.

    Returns ``k, n_k`` and one cumulative column per entry of ``sums``. Empty prefixes
    carry zeros.
    """
    per_step = ranked.groupBy(entry_step(rank, n, steps, rule).alias("k")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(expr).alias(name) for name, expr in sums.items()]
    )
    spark = ranked.sparkSession
    grid = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("k"))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = grid.join(per_step, "k", "left")
    return joined.select(
        "k",
        F.sum(F.coalesce(F.col("_rows"), F.lit(0))).over(w).cast("long").alias("n_k"),
        *[
            F.sum(F.coalesce(F.col(name), F.lit(0))).over(w).alias(name)
            for name in sums
        ],
    )


def strategy_curve(
    df: DataFrame,
    offers: Sequence[Offer],
    loss: str = "expected_loss",
    clv: str = "clv",
    id: str = "customerID",
    steps: int = 100,
) -> DataFrame:
    """Wide profit curve ranking by expected loss: the forced offer mix against each
    single offer, for ``k = 1..steps`` with ``n_k = max(1, floor(N k / steps))``.

    ``incremental_profit`` is cumulative. ROI is saved / cost, NULL at zero cost.
    """
    require_columns(df, [loss, clv, id])
    forced = best_offer_forced(df, offers, loss=loss)
    ranked = global_rank(forced, [(loss, True), (id, False)], out="rank")
    n = ranked.count()
    if n == 0:
        raise ValueError("no customers to build a curve from")
    sums = {
        "total_clv": F.col(clv),
        "total_expected_loss": F.col(loss),
        "expected_saved_revenue": F.col("forced_best_expected_saved_revenue"),
        "total_retention_cost": F.col("forced_best_cost"),
        "cumulative_profit": F.col("forced_best_profit"),
    }
    for o in offers:
        sums[f"{o.name}_count"] = (F.col("forced_best_option") == o.name).cast("long")
    cur = prefix_totals(ranked, n, sums, steps=steps, rule="floor_min1")
    cols = [
        F.col("k").alias("target_rate_pct"),
        F.col("n_k").alias("customers_targeted"),
        "total_clv",
        "total_expected_loss",
        "expected_saved_revenue",
        "total_retention_cost",
        (F.col("expected_saved_revenue") - F.col("total_retention_cost")).alias("incremental_profit"),
        F.try_divide(F.col("expected_saved_revenue"), F.col("total_retention_cost")).alias("retention_roi"),
        *[F.col(f"{o.name}_count").cast("long").alias(f"{o.name}_count") for o in offers],
    ]
    for o in offers:
        saved = F.lit(o.success_rate) * F.col("total_expected_loss")
        cost = F.lit(o.cost) * F.col("n_k")
        cols += [
            (saved - cost).alias(f"incremental_profit_{o.letter}_only"),
            F.try_divide(saved, cost).alias(f"retention_roi_{o.letter}_only"),
        ]
    cols.append(F.col("cumulative_profit"))
    return cur.select(*cols)


def marginal_profit(curve: DataFrame) -> DataFrame:
    """Profit added by each further step; the first step keeps its own profit."""
    w = Window.orderBy("target_rate_pct")
    return curve.select(
        "target_rate_pct",
        "customers_targeted",
        "cumulative_profit",
        (F.col("cumulative_profit") - F.lag("cumulative_profit", 1, 0.0).over(w)).alias("marginal_profit"),
    )


MIXED_LABEL = "Best Mixed Strategy"


def strategy_curve_long(curve: DataFrame, offers: Sequence[Offer]) -> DataFrame:
    """The wide curve as ``target_rate_pct, strategy_curve, customers_targeted,
    incremental_profit_value``: the forced mix and one row per single offer."""
    parts = [F.struct(F.lit(MIXED_LABEL).alias("s"), F.col("cumulative_profit").alias("v"))]
    for o in offers:
        parts.append(
            F.struct(F.lit(f"{o.letter} Only").alias("s"), F.col(f"incremental_profit_{o.letter}_only").alias("v"))
        )
    return curve.select(
        "target_rate_pct", "customers_targeted", F.explode(F.array(*parts)).alias("_p")
    ).select(
        "target_rate_pct",
        F.col("_p.s").alias("strategy_curve"),
        "customers_targeted",
        F.col("_p.v").alias("incremental_profit_value"),
    )


def best_target_rate(
    curve: DataFrame,
    profit: str,
    step: str = "target_rate_pct",
    by: Sequence[str] = (),
) -> DataFrame:
    """The curve row with the highest profit per group; the lowest step wins ties."""
    w = Window.partitionBy(*by).orderBy(F.col(profit).desc(), F.col(step).asc()) if by else Window.orderBy(
        F.col(profit).desc(), F.col(step).asc()
    )
    return curve.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def roi_curve(
    df: DataFrame,
    prob: str = "churn_probability",
    value: str = "CLV",
    id: str = "customerID",
    cost: float = 50.0,
    success_rate: float = 0.25,
    steps: int = 100,
    rank_by: str | None = None,
) -> DataFrame:
    """Single-offer curve ranking by probability (or ``rank_by``): for ``k = 1..steps``
    target the first ``floor(N k / steps)``, skipping empty prefixes; ``is_best`` marks
    the highest profit, lowest rate among ties. An empty curve raises."""
    require_columns(df, [prob, value, id])
    key = rank_by or prob
    ranked = global_rank(df, [(key, True), (id, False)], out="rank")
    n = ranked.count()
    sums = {"saved": F.col(prob) * F.col(value) * F.lit(success_rate)}
    cur = prefix_totals(ranked, n, sums, steps=steps, rule="floor").filter(F.col("n_k") > 0)
    curve = cur.select(
        (F.col("k") / F.lit(steps)).alias("target_rate"),
        F.col("k").cast("int").alias("target_pct"),
        F.col("n_k").alias("n_targeted"),
        F.col("saved").alias("total_expected_saved_revenue"),
        (F.lit(cost) * F.col("n_k")).alias("total_retention_cost"),
    ).withColumn(
        "total_expected_profit", F.col("total_expected_saved_revenue") - F.col("total_retention_cost")
    ).withColumn(
        "avg_profit_per_targeted", F.col("total_expected_profit") / F.col("n_targeted")
    )
    w = Window.orderBy(F.col("total_expected_profit").desc(), F.col("target_pct").asc())
    out = curve.withColumn("is_best", F.row_number().over(w) == 1)
    if n == 0 or out.limit(1).count() == 0:
        raise ValueError("the profit curve is empty: too few customers for any target rate")
    return out


def roi_sensitivity(
    df: DataFrame,
    save_probs: Sequence[float] = (0.1, 0.2, 0.3),
    cost: float = 60.0,
    prob: str = "churn_probability",
    value: str = "clv",
    id: str = "customerID",
    steps: int = 100,
) -> DataFrame:
    """Profit and net ROI (profit / cost, 0 when nobody is targeted) of the top
    ``floor(N k / steps)`` customers by probability, per save probability."""
    require_columns(df, [prob, value, id])
    ranked = global_rank(df, [(prob, True), (id, False)], out="rank")
    n = ranked.count()
    cur = prefix_totals(ranked, n, {"pv": F.col(prob) * F.col(value)}, steps=steps, rule="floor")
    spark = df.sparkSession
    rates = spark.createDataFrame([(str(s), float(s)) for s in save_probs], "scenario string, save_prob double")
    spend = F.lit(cost) * F.col("n_k")
    profit = F.col("pv") * F.col("save_prob") - spend
    return (
        cur.crossJoin(F.broadcast(rates))
        .select(
            "scenario",
            "save_prob",
            (F.col("k") / F.lit(steps)).alias("target_rate"),
            F.col("n_k").alias("customers_targeted"),
            profit.alias("profit"),
            F.when(F.col("n_k") == 0, F.lit(0.0)).otherwise(profit / spend).alias("roi"),
        )
    )
