"""Compute a plan once when it is read several times, without leaving a cache behind."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder for intermediate results and state: ``spark.checkpoint.dir``, which on a
    cluster must name one that all executors share. A local session without it gets a
    temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="churnwise-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a reliable checkpoint.

    For plans read more than once (counts, then the rows; or several model passes). The
    result reads the checkpoint files in the session's checkpoint folder
    (``spark.checkpoint.dir``, shared storage on a cluster), so losing an executor costs no
    recomputation. Spark deletes the files once nothing refers to the result when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()
