"""Session helpers for running the jobs locally (tests, examples, timing runs).

On a cluster the session comes from the platform; the jobs only read its settings
(``spark.checkpoint.dir`` for shared state and intermediate checkpoints,
``spark.sql.shuffle.partitions``). Turning on
``spark.cleaner.referenceTracking.cleanCheckpoints`` there lets Spark delete the
intermediate checkpoints once they are no longer referenced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "churnwise",
    driver_memory: str = "8g",
) -> SparkSession:
    """A local session with the settings the jobs expect: UTC, adaptive execution,
    no web UI. ``checkpoint_dir`` is applied only when the session has none."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Delete checkpoint files of intermediate results once nothing references them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None) -> str | None:
    """Use the session's ``spark.checkpoint.dir``; set ``fallback`` only where it is unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current and fallback:
        spark.conf.set("spark.checkpoint.dir", fallback)
        current = fallback
    if current:
        spark.sparkContext.setCheckpointDir(current)
    return current
