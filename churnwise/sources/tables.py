"""Readers for the customer, score, offer and coefficient tables.

Tables are read with a declared schema, so a missing or mistyped column fails before
any job starts, and Parquet scans prune to the columns a query uses.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBSCRIBERS_SCHEMA = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("SeniorCitizen", T.LongType()),
        T.StructField("Partner", T.StringType()),
        T.StructField("Dependents", T.StringType()),
        T.StructField("tenure", T.LongType()),
        T.StructField("PhoneService", T.StringType()),
        T.StructField("MultipleLines", T.StringType()),
        T.StructField("InternetService", T.StringType()),
        T.StructField("OnlineSecurity", T.StringType()),
        T.StructField("OnlineBackup", T.StringType()),
        T.StructField("DeviceProtection", T.StringType()),
        T.StructField("TechSupport", T.StringType()),
        T.StructField("StreamingTV", T.StringType()),
        T.StructField("StreamingMovies", T.StringType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("PaperlessBilling", T.StringType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("MonthlyCharges", T.DoubleType()),
        T.StructField("TotalCharges", T.StringType()),
        T.StructField("Churn", T.StringType()),
    ]
)

RISK_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("customerID", T.StringType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("CLV", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LEGACY_SUBSCRIBERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("tenure", T.StringType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("Payment_Method", T.StringType()),
        T.StructField("Monthly_Charges", T.StringType()),
        T.StructField("TotalCharges", T.StringType()),
        T.StructField("Churn", T.StringType()),
    ]
)

OFFERS_SCHEMA = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("offer_name", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("success_rate", T.DoubleType()),
    ]
)

MODEL_COEFFICIENTS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)

SCHEMAS = {
    "subscribers": SUBSCRIBERS_SCHEMA,
    "risk_scores": RISK_SCORES_SCHEMA,
    "legacy_subscribers": LEGACY_SUBSCRIBERS_SCHEMA,
    "offers": OFFERS_SCHEMA,
    "model_coefficients": MODEL_COEFFICIENTS_SCHEMA,
}


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail before any job runs when a named column is absent (exact name match)."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def header_key(name: str) -> str:
    """A header without case, spaces and punctuation: ``Payment_Method`` is ``paymentmethod``."""
    return "".join(ch for ch in name.casefold() if ch.isalnum())


def columns_by_header(df: DataFrame, names: Iterable[str]) -> dict[str, str]:
    """The column of ``df`` for each of ``names`` that has one, spelling aside. Two columns
    for one name are an error, since either could be meant."""
    wanted = {header_key(n): n for n in names}
    found: dict[str, str] = {}
    for column in df.columns:
        name = wanted.get(header_key(column))
        if name in found:
            raise MissingColumnError(f"{name} could be {found[name]!r} or {column!r}")
        if name is not None:
            found[name] = column
    return found


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Each declared column must exist in the file; extra file columns are ignored.
    """
    schema = schema if schema is not None else SCHEMAS.get(name)
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    require_columns(df, schema.fieldNames(), what=name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


BROKEN = "_broken_record"


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of a headered CSV as text, empty cells as NULL, with ``_broken_record``: the
    text of a record that has more or fewer cells than the header, else NULL.

    Cells in double quotes may hold commas, line breaks and doubled quotes. Since a line break
    does not always end a record, a file is read by one task; many files are read in parallel.
    """
    return _read_csv(spark, path, [BROKEN], columnNameOfCorruptRecord=BROKEN)


def _read_csv(spark: SparkSession, path: str, more: Sequence[str] = (), **options: str | bool) -> DataFrame:
    options = {"header": True, "multiLine": True, "escape": '"', **options}
    names = spark.read.options(**options).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, *more]])
    records = spark.read.options(**options, enforceSchema=False).schema(schema).csv(path)
    return records.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in names], *more)


def read_customers(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    required: Sequence[str] = (),
    null_values: Sequence[str] = (),
) -> DataFrame:
    """The whole records of a headered CSV of customers or scores (see ``read_csv_records``).

    Columns are found by the names in the header, whatever their order. Without ``schema``
    all of them are returned as text; with it, its columns in its types, where a cell that
    does not fit its type is NULL. Every column of ``schema`` and ``required`` must be in the
    file. ``null_values`` lists tokens read as NULL, in addition to empty cells.
    """
    # With all columns parsed, a record with too many or too few cells is known whatever is read of it.
    text = _read_csv(spark, path, mode="DROPMALFORMED", columnPruning=False)
    return typed_records(text, path, schema, required, null_values)


def typed_records(text: DataFrame, path: str, schema: T.StructType | None, required: Sequence[str] = (), null_values: Sequence[str] = ()) -> DataFrame:
    """Text columns in the names and types of ``schema``; see ``read_customers``."""
    require_columns(text, [*required, *(schema.fieldNames() if schema else ())], what=path)
    cells = {c: F.when(~F.col(f"`{c}`").isin(*null_values), F.col(f"`{c}`")) if null_values else F.col(f"`{c}`") for c in text.columns}
    if schema is None:
        return text.select(*[cell.alias(c) for c, cell in cells.items()])
    return text.select(*[cells[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])
