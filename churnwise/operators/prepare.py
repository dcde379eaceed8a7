"""Cleaning and preparation of customer tables.

Every operator is a ``DataFrame -> DataFrame`` transformation. Column names are
keyword arguments defaulting to the customer extract's names, and are checked
against the schema before anything runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.text import (
    is_plain_number,
    nan_to_null,
    parse_plain_number,
    read_churn_label,
    strict_churn_label,
    trim_ws,
)
from churnwise.sources.tables import MissingColumnError, columns_by_header, require_columns

ID = "customerID"
LABEL = "Churn"

# Numeric features of the customer extract (the rest of the non-key columns are text).
NUMERIC_FEATURES = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")

# Canonical spellings of the contract terms, matched case-blind after trimming.
CONTRACT_LEVELS = ("Month-to-month", "One year", "Two year")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def resolve_aliases(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Give the columns that stand for ``wanted`` these names; other names are trimmed.
    Headers may differ in case, spaces and punctuation. A missing one is an error."""
    found = columns_by_header(df, wanted)
    missing = [name for name in wanted if name not in found]
    if missing:
        raise MissingColumnError(f"no column for: {', '.join(missing)}")
    names = {column: name for name, column in found.items()}
    return df.select(*[F.col(f"`{c}`").alias(names.get(c, c.strip())) for c in df.columns])


def standardize(
    df: DataFrame,
    keep: Sequence[str] = (ID,),
) -> DataFrame:
    """Trim header names and every string cell of Unicode white space; NULL stays NULL.

    Columns in ``keep`` (the key, by default) are left exactly as stored, so joins on
    them remain exact-text matches.
    """
    cols = []
    for f in df.schema.fields:
        name = f.name.strip()
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType) and f.name not in keep:
            c = trim_ws(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def dedupe(df: DataFrame, key: Sequence[str] = (ID,)) -> DataFrame:
    """Keep one row per key. Rows equal in the key are copies, so any one will do.

    Planned as a partial hash aggregate: copies collapse on each map task before the
    shuffle, so a key repeated many times does not overload one reducer.
    """
    return df.dropDuplicates(list(key))


def clean_subscribers(df: DataFrame, key: str = ID) -> DataFrame:
    """Repeated lines once and text cells trimmed, case kept; the key is left untouched."""
    require_columns(df, [key], what="customer table")
    return standardize(dedupe(df, [key]), keep=(key,))


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Text columns to double: plain decimal numbers parse, anything else is NULL.

    Double columns only have NaN turned into NULL.
    """
    require_columns(df, cols)
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        if types[c] == "string":
            out[c] = nan_to_null(parse_plain_number(c))
        else:
            out[c] = nan_to_null(F.col(c))
    return df.withColumns(out)


class InvalidLabelError(ValueError):
    """A label value cannot be read as churned or stayed."""


def encode_label(
    df: DataFrame,
    col: str = LABEL,
    out: str = "churn",
    tolerant: bool = True,
    on_invalid: str = "null",
) -> DataFrame:
    """Add a 0/1 label column read from the raw label text.

    ``tolerant`` reads ``yes/y/true/1`` and ``no/n/false/0`` in any case; strict reads
    exactly ``Yes`` / ``No``. ``on_invalid`` is ``null`` (keep the row with a NULL
    label), ``drop`` (leave the row out) or ``error`` (raise, quoting up to ten distinct
    offending values).
    """
    require_columns(df, [col])
    label = read_churn_label(col) if tolerant else strict_churn_label(col)
    labelled = df.withColumn(out, label)
    if on_invalid == "null":
        return labelled
    if on_invalid == "drop":
        return labelled.filter(F.col(out).isNotNull())
    if on_invalid == "error":
        samples = invalid_label_samples(df, col, tolerant=tolerant)
        if samples:
            raise InvalidLabelError(f"unreadable {col} values, for example: {samples}")
        return labelled
    raise ValueError(f"on_invalid must be null, drop or error, not {on_invalid!r}")


def invalid_label_samples(
    df: DataFrame, col: str = LABEL, tolerant: bool = True, limit: int = 10
) -> list[str | None]:
    """Up to ``limit`` distinct raw values that do not read as a label."""
    label = read_churn_label(col) if tolerant else strict_churn_label(col)
    rows = df.filter(label.isNull()).select(col).distinct().limit(limit).collect()
    return sorted((r[0] for r in rows), key=lambda v: (v is None, v or ""))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any column, or in the named ones."""
    if subset:
        require_columns(df, subset)
    return df.dropna(how="any", subset=list(subset) if subset else None)


def canonical_contract(c: str | Column) -> Column:
    """Contract term in its canonical spelling, matched case-blind; other values NULL."""
    t = F.lower(trim_ws(c))
    out = None
    for level in CONTRACT_LEVELS:
        cond = t == level.lower()
        out = F.when(cond, F.lit(level)) if out is None else out.when(cond, F.lit(level))
    return out


def customer_value(
    df: DataFrame,
    basis: str = "historical",
    months: int = 12,
    charge: str = "MonthlyCharges",
    tenure: str = "tenure",
    column: str | None = None,
    out: str = "clv",
) -> DataFrame:
    """Customer lifetime value.

    ``historical``: monthly charge x tenure. ``forward``: monthly charge x ``months``.
    ``column``: an existing value column. NaN charge counts as NULL; any NULL input
    gives NULL; negative charges are kept.
    """
    if basis == "historical":
        require_columns(df, [charge, tenure])
        value = nan_to_null(charge) * F.col(tenure).cast("double")
    elif basis == "forward":
        require_columns(df, [charge])
        value = F.lit(float(months)) * nan_to_null(charge)
    elif basis == "column":
        if column is None:
            raise ValueError("basis='column' needs column=")
        require_columns(df, [column])
        value = nan_to_null(column)
    else:
        raise ValueError(f"unknown value basis: {basis}")
    return df.withColumn(out, value)


def expected_loss(
    df: DataFrame, prob: str = "churn_probability", value: str = "clv", out: str = "expected_loss"
) -> DataFrame:
    """Expected revenue loss ``L = p x value``."""
    require_columns(df, [prob, value])
    return df.withColumn(out, F.col(prob) * F.col(value))


def attach_value(
    scores: DataFrame,
    customers: DataFrame,
    id: str = ID,
    cols: Sequence[str] = ("MonthlyCharges", "tenure"),
    flag: str | None = "matched",
) -> DataFrame:
    """Left-join customer columns onto a score table by id, flagging scores with no customer.

    The join shuffles both sides on the id (sort-merge); Spark's adaptive execution
    turns it into a broadcast only when the customer side is measured small.
    """
    require_columns(scores, [id])
    require_columns(customers, [id, *cols])
    right = customers.select(id, *cols)
    if flag:
        right = right.withColumn(flag, F.lit(True))
    out = scores.join(right, on=id, how="left")
    if flag:
        out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def total_charges_outcome(c: str | Column) -> Column:
    """How a total-charges cell converts: ``null``, ``blank``, ``number`` or ``unparsable``."""
    t = trim_ws(c)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t == "", F.lit("blank"))
        .when(is_plain_number(t), F.lit("number"))
        .otherwise(F.lit("unparsable"))
    )
