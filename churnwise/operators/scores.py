"""Operators over score tables: validation, de-duplication and the current score.

A score table carries many rows per customer (several runs and models, late and
repeated deliveries). "Latest" always means the greatest ``scored_at``, ties to the
greater ``score_id``; arrival order never matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.text import is_number, is_valid_probability
from churnwise.sources.tables import require_columns

PROB = "churn_probability"
VALUE = "CLV"
BASELINE_MODEL = "logit_baseline"
FOREST_MODEL = "forest_balanced"
PROBE_ID = "0000-PROBE"

SCORE_FIELDS = ("score_id", "run_id", PROB, VALUE, "scored_at")


def valid_score_rows(df: DataFrame, prob: str = PROB, value: str | None = None) -> DataFrame:
    """Rows whose probability is in [0, 1] and, when ``value`` is named, whose value is a number."""
    cond = is_valid_probability(prob)
    if value is not None:
        cond = cond & is_number(value)
    return df.filter(cond)


def score_validity_flags(prob: str = PROB, value: str = VALUE) -> dict:
    """Named 0/1-able conditions used by the validation reports."""
    p, v = F.col(prob), F.col(value)
    return {
        "missing_probability": p.isNull() | F.isnan(p),
        "invalid_probability": ~(p.isNull() | F.isnan(p)) & ((p < 0) | (p > 1)),
        "missing_value": v.isNull() | F.isnan(v),
        "negative_value": ~(v.isNull() | F.isnan(v)) & (v < 0),
    }


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str] = SCORE_FIELDS,
    order: Sequence[str] = ("scored_at", "score_id"),
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, keeping ``fields``.

    Written as ``max(struct(order..., fields...))``: an aggregate, so each map task
    keeps only its own best row per key before the shuffle. A key holding a large
    share of all rows (a monitoring id re-scored many times) is reduced on the map
    side instead of being sent whole to one reducer.
    """
    require_columns(df, [*keys, *order, *fields])
    carried = [f for f in fields if f not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def current_scores(
    scores: DataFrame,
    model: str | None = BASELINE_MODEL,
    require_value: bool = False,
    fields: Sequence[str] = SCORE_FIELDS,
    keys: Sequence[str] = ("customerID",),
) -> DataFrame:
    """Each customer's current score: the latest valid row of ``model``.

    Valid means a probability in [0, 1] (not NULL or NaN) and, with ``require_value``,
    a value that is a number. ``model=None`` keeps every model and adds it to the keys.
    """
    df = scores
    if model is not None:
        df = df.filter(F.col("model") == model)
    elif "model" not in keys:
        keys = (*keys, "model")
    df = valid_score_rows(df, value=VALUE if require_value else None)
    return latest_per_key(df, keys, fields=fields)


def dedupe_score_rows(scores: DataFrame, key: str = "score_id") -> DataFrame:
    """One row per score id with every column unchanged and ``copies`` = rows delivered.

    Copies are identical, so ``first`` of each column is the row itself; NaN is kept.
    """
    require_columns(scores, [key])
    others = [c for c in scores.columns if c != key]
    return (
        scores.groupBy(key)
        .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
        .select(*scores.columns, "copies")
    )


def distinct_score_rows(scores: DataFrame, key: str = "score_id") -> DataFrame:
    """Repeated deliveries once (rows equal in the score id are copies)."""
    return scores.dropDuplicates([key])


class InvalidScoreError(ValueError):
    """Strict validation found missing or out-of-range probabilities."""


def validity_counts(prob: str = PROB, value: str = VALUE) -> list[Column]:
    """Aggregates that count rows, missing and out-of-range probabilities, and missing and
    negative values: for a report, or to be observed while the rows are written."""
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(k) for k, c in score_validity_flags(prob, value).items()]]


def validate_scores(df: DataFrame, prob: str = PROB, value: str = VALUE, strict: bool = True) -> DataFrame:
    """One row of counts: rows, missing and out-of-range probabilities, missing and
    negative values (a negative value is allowed). With ``strict``, raise when any
    probability is missing or outside [0, 1]."""
    require_columns(df, [prob, value])
    counts = df.agg(*validity_counts(prob, value))
    if strict:
        row = counts.first()
        bad = row["missing_probability"] + row["invalid_probability"]
        if bad:
            raise InvalidScoreError(f"{bad} rows have a missing or out-of-range probability")
    return counts
