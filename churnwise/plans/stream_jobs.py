"""Stream and merge jobs over the score table.

The score table is read as a file stream (arrival order is file order); state and
output go to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnwise.plans import common
from churnwise.streaming import scores as st
from churnwise.streaming import upsert as up


def _score_files(data_dir: str) -> str:
    """The score table as a pattern, which a stream accepts for a single file and for a
    folder of files alike."""
    return os.path.join(data_dir, "risk_scores.{parquet}")


def stream_latest_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Latest valid score per (customer, model) after streaming the whole score table."""
    work = work_dir or common.scratch_dir(spark, "latest-scores")
    stream = st.read_score_stream(spark, _score_files(data_dir))
    queries = st.start_latest_scores(
        stream,
        table_dir=os.path.join(work, "table"),
        checkpoint_dir=os.path.join(work, "checkpoint"),
        quarantine_dir=os.path.join(work, "quarantine"),
    )
    st.await_all(queries)
    return st.read_latest_scores(spark, os.path.join(work, "table"))


def stream_run_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows, valid rows, distinct customers, mean probability and high-risk rows per run
    and model after streaming the whole score table."""
    work = work_dir or common.scratch_dir(spark, "run-counts")
    stream = st.read_score_stream(spark, _score_files(data_dir))
    q = st.start_run_counts(stream, os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    st.await_all([q])
    return st.read_run_counts(spark, os.path.join(work, "table"))


def customer_score_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each scoring run merged in order into one row per customer with the latest score
    of each model. With the same ``work_dir`` as before, only score files that are new since
    then are read."""
    work = work_dir or common.scratch_dir(spark, "score-upsert")
    customers = common.subscribers(spark, data_dir).select("customerID")
    return up.final_view(up.merge_files(spark, customers, st.read_score_stream(spark, _score_files(data_dir)), work))
