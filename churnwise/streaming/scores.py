"""Streaming ingestion of churn scores, and run-by-run merging into a customer table.

Scores arrive as files, in arrival (``received_at``) order, possibly late (a row can
arrive days after it was computed) and possibly twice. The streams keep their state
in Structured Streaming's state store, checkpointed under the session's
``spark.checkpoint.dir``, so a restarted query resumes where it stopped: no row is
lost or counted twice.

Sinks are upsert logs: ``foreachBatch`` writes each micro-batch's changed keys to its
own ``batch_id=<n>`` folder with overwrite, so replaying a batch after a failure
rewrites the same folder (idempotent). Reading the table takes, per key, the row of
the newest batch; ``compact`` folds the log into one snapshot.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions.text import is_number, is_valid_probability
from churnwise.sources.tables import RISK_SCORES_SCHEMA

LATEST_FIELDS = ("scored_at", "score_id", "run_id", "churn_probability", "CLV")


def read_score_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score files under ``path`` as a stream, with the declared score schema. ``path`` is a
    folder where files land, or a pattern; ``max_files_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream.schema(RISK_SCORES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _valid(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_probability("churn_probability") & is_number("CLV"))


def _invalid(df: DataFrame) -> DataFrame:
    return df.filter(~(is_valid_probability("churn_probability") & is_number("CLV")))


def _batch_writer(log_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))

    return write


def latest_score_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per (customer, model) the valid row with the latest
    ``scored_at`` (ties to the larger ``score_id``). A late row replaces the held one
    only when it was scored later; a repeated row changes nothing."""
    return _valid(stream).groupBy("customerID", "model").agg(
        F.max(F.struct(*[F.col(c) for c in LATEST_FIELDS])).alias("best")
    )


def start_latest_scores(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the latest-score upsert (and the quarantine of invalid rows)."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    queries = [
        latest_score_updates(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(checkpoint_dir, "latest"))
        .foreachBatch(_batch_writer(os.path.join(table_dir, "log")))
        .trigger(**trigger)
        .start()
    ]
    if quarantine_dir:
        queries.append(
            _invalid(stream)
            .writeStream.format("parquet")
            .option("path", quarantine_dir)
            .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
            .trigger(**trigger)
            .start()
        )
    return queries


def read_latest_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest-score table: per key, the value written by the newest batch."""
    log = spark.read.parquet(os.path.join(table_dir, "log"))
    newest = log.groupBy("customerID", "model").agg(F.max(F.struct("batch_id", "best")).alias("_n"))
    return newest.select(
        "customerID",
        "model",
        F.col("_n.best.score_id").alias("score_id"),
        F.col("_n.best.run_id").alias("run_id"),
        F.col("_n.best.churn_probability").alias("churn_probability"),
        F.col("_n.best.CLV").alias("CLV"),
        F.col("_n.best.scored_at").alias("scored_at"),
    )


def run_count_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per (run, model, customer) after dropping repeated score ids.

    A row counts however late it arrives, so there is no watermark: the state keeps every
    score id seen, which is what telling a late row from a copy takes.
    """
    once = stream.dropDuplicates(["score_id"])
    ok = is_valid_probability("churn_probability") & is_number("CLV")
    return once.groupBy("run_id", "model", "customerID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("valid_rows"),
        F.sum(F.when(ok, F.col("churn_probability"))).alias("sum_probability"),
        F.count_if(ok & (F.col("churn_probability") >= 0.5)).alias("high_risk_rows"),
    )


def start_run_counts(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        run_count_updates(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(checkpoint_dir, "run_counts"))
        .foreachBatch(_batch_writer(os.path.join(table_dir, "log")))
        .trigger(**trigger)
        .start()
    )


def read_run_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per (run, model): rows, valid rows, distinct customers with a valid row, mean
    valid probability and high-risk rows, from the newest value of each customer key."""
    log = spark.read.parquet(os.path.join(table_dir, "log"))
    cols = ("rows", "valid_rows", "sum_probability", "high_risk_rows")
    newest = log.groupBy("run_id", "model", "customerID").agg(
        F.max(F.struct("batch_id", *cols)).alias("_n")
    ).select("run_id", "model", "customerID", *[F.col(f"_n.{c}").alias(c) for c in cols])
    return newest.groupBy("run_id", "model").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("valid_rows").cast("long").alias("valid_rows"),
        F.count_if(F.col("valid_rows") > 0).alias("customers"),
        F.try_divide(F.sum("sum_probability"), F.sum("valid_rows").cast("double")).alias("mean_probability"),
        F.sum("high_risk_rows").cast("long").alias("high_risk_rows"),
    )


def compact(spark: SparkSession, table_dir: str, reader: Callable[[SparkSession, str], DataFrame], out_dir: str) -> str:
    """Fold an upsert log into one snapshot written to ``out_dir``."""
    reader(spark, table_dir).write.mode("overwrite").parquet(out_dir)
    return out_dir


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        exc = q.exception()
        if exc is not None:
            raise RuntimeError(f"streaming query failed: {exc}")
