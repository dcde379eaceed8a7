"""Shared column expressions and inputs of the text operators.

A word is a maximal run of characters other than space and the ASCII controls tab to
carriage return. A NULL text counts as an empty one everywhere in this package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def whole(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Array of the words of a text."""
    return F.regexp_extract_all(whole(text), F.lit(WORD), F.lit(0))


def tables(spark: SparkSession) -> int:
    """Partitions that the session deals shuffled rows to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def matching(df: DataFrame, ids: DataFrame, how: str, key: str = "doc_id") -> DataFrame:
    """``df`` semi- or anti-joined with the one column of ``ids``, whatever other columns
    ``df`` has."""
    left, right = df.alias("l"), ids.toDF("key").alias("r")
    return left.join(right, F.col(f"l.{key}") == F.col("r.key"), how)
