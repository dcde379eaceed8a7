"""Merge of scoring runs into a customer table, one row per customer.

What is stored is each run's best score per customer and model, in versioned folders
``version=<n>``. A merge reads only score files that it has not read before, folds their rows
into the stored bests and works the customer table out anew from these. Late rows of a run
merged long ago and new customers thus end up as if everything had been merged at once,
merging the same rows again changes nothing, and a stopped job resumes after the last
version it finished.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.text import is_valid_probability
from churnwise.operators.scores import BASELINE_MODEL, FOREST_MODEL, latest_per_key

MODEL_COLUMNS = {BASELINE_MODEL: "logit", FOREST_MODEL: "forest"}


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.removeprefix("version=")))
    return sorted(out)


def empty_table(customers: DataFrame) -> DataFrame:
    """The target before any run: every customer id once, nothing scored."""
    cols = [F.col("customerID")]
    for prefix in MODEL_COLUMNS.values():
        cols += [F.lit(None).cast("double").alias(f"{prefix}_probability"),
                 F.lit(None).cast("long").alias(f"{prefix}_score_id"),
                 F.lit(None).cast("timestamp").alias(f"{prefix}_scored_at")]
    cols.append(F.lit(None).cast("long").alias("last_run_id"))
    return customers.select("customerID").distinct().select(*cols)


def merge_batch(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Apply every run in ``rows`` at once, with the same result as merging the runs one
    by one in ``run_id`` order.

    Merging one run changes a model's columns when the run's latest valid score is
    strictly later (``scored_at``, then ``score_id``) than the one held, and ids absent
    from the table are not inserted. In run order, a run therefore updates a customer's
    model exactly when its best score beats both the held score and every earlier run's
    best: per customer and model, each run's best is compared with the running maximum
    of the earlier runs (a window over the customer's runs, one row per run that scored
    it), and the table is rewritten once however many runs are pending.

    Each run's best score per customer and model is an aggregate, so a customer scored
    very many times is reduced on the map side before any shuffle.
    """
    valid = rows.filter(is_valid_probability("churn_probability") & F.col("model").isin(*MODEL_COLUMNS))
    best = latest_per_key(valid, ["customerID", "model", "run_id"], fields=("score_id", "churn_probability", "scored_at"))
    cand = best.select(
        "customerID", "model", "run_id", F.struct("scored_at", "score_id", "churn_probability").alias("s")
    )
    earlier = Window.partitionBy("customerID", "model").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    cand = cand.withColumn("_earlier", F.max("s").over(earlier))
    held = table.select(
        "customerID",
        *[
            F.struct(
                F.col(f"{prefix}_scored_at").alias("scored_at"),
                F.col(f"{prefix}_score_id").alias("score_id"),
                F.col(f"{prefix}_probability").alias("churn_probability"),
            ).alias(f"_held_{prefix}")
            for prefix in MODEL_COLUMNS.values()
        ],
    )
    joined = cand.join(held, "customerID", "inner")
    held_s = None
    for model, prefix in MODEL_COLUMNS.items():
        col = F.col(f"_held_{prefix}")
        held_s = F.when(F.col("model") == model, col) if held_s is None else held_s.when(F.col("model") == model, col)
    beats_held = held_s.scored_at.isNull() | (F.col("s") > held_s)
    beats_earlier = F.col("_earlier").isNull() | (F.col("s") > F.col("_earlier"))
    updated = beats_held & beats_earlier
    per = joined.groupBy("customerID").agg(
        *[F.max(F.when(F.col("model") == model, F.col("s"))).alias(f"_{prefix}") for model, prefix in MODEL_COLUMNS.items()],
        F.max(F.when(updated, F.col("run_id"))).alias("_run"),
    )
    out = table.join(per, "customerID", "left")
    cols = [F.col("customerID")]
    for prefix in MODEL_COLUMNS.values():
        new = F.col(f"_{prefix}")
        newer = new.isNotNull() & (
            F.col(f"{prefix}_scored_at").isNull()
            | (F.struct(new.scored_at.alias("scored_at"), new.score_id.alias("score_id"))
               > F.struct(F.col(f"{prefix}_scored_at").alias("scored_at"), F.col(f"{prefix}_score_id").alias("score_id")))
        )
        cols += [
            F.when(newer, new.churn_probability).otherwise(F.col(f"{prefix}_probability")).alias(f"{prefix}_probability"),
            F.when(newer, new.score_id).otherwise(F.col(f"{prefix}_score_id")).alias(f"{prefix}_score_id"),
            F.when(newer, new.scored_at).otherwise(F.col(f"{prefix}_scored_at")).alias(f"{prefix}_scored_at"),
        ]
    cols.append(F.coalesce(F.col("_run").cast("long"), F.col("last_run_id")).alias("last_run_id"))
    return out.select(*cols)


def merge_run(table: DataFrame, run_rows: DataFrame, run_id: int) -> DataFrame:
    """Apply one run (its rows, all tagged ``run_id``)."""
    return merge_batch(table, run_rows.withColumn("run_id", F.lit(run_id).cast("long")))


BEST_FIELDS = ("score_id", "churn_probability", "scored_at")


def _store(scores: DataFrame, table_dir: str, version: int | None = None) -> str:
    """Fold score rows into the stored bests: writes and returns the folder of the next version,
    or of ``version`` on top of the one before it."""
    spark = scores.sparkSession
    done = [v for v in _versions(spark, table_dir) if version is None or v < version]
    keys = ["customerID", "model", "run_id"]
    valid = scores.filter(is_valid_probability("churn_probability") & F.col("model").isin(*MODEL_COLUMNS))
    bests = latest_per_key(valid, keys, fields=BEST_FIELDS)
    if done:
        held = spark.read.parquet(os.path.join(table_dir, f"version={done[-1]}"))
        bests = latest_per_key(bests.unionByName(held), keys, fields=BEST_FIELDS)
    path = os.path.join(table_dir, f"version={version or (done[-1] + 1 if done else 1)}")
    bests.write.mode("overwrite").parquet(path)
    return path


def merge_runs(spark: SparkSession, customers: DataFrame, scores: DataFrame, table_dir: str) -> DataFrame:
    """Merge all rows of ``scores`` into the stored table and return it. Rows that were merged
    before change nothing, so a late row may come with any others and at any time.

    A version counts only once its ``_SUCCESS`` marker exists, so a write cut short is redone,
    never half-read.
    """
    return merge_batch(empty_table(customers), spark.read.parquet(_store(scores, table_dir)))


def merge_files(spark: SparkSession, customers: DataFrame, files: DataFrame, work_dir: str) -> DataFrame:
    """Merge the score files that have arrived since the last call and return the table.

    ``files`` is a stream of score files. Its checkpoint under ``work_dir`` remembers each file, so
    a file is merged once, whenever it arrives and however old its rows are. A merge that was
    stopped halfway is repeated and replaces what it wrote.
    """
    table_dir = os.path.join(work_dir, "table")

    def fold(batch: DataFrame, batch_id: int) -> None:
        _store(batch, table_dir, version=batch_id + 1)

    files.writeStream.foreachBatch(fold).option("checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(
        availableNow=True).start().awaitTermination()
    done = _versions(spark, table_dir)
    if not done:
        return empty_table(customers)
    return merge_batch(empty_table(customers), spark.read.parquet(os.path.join(table_dir, f"version={done[-1]}")))


def final_view(table: DataFrame) -> DataFrame:
    return table.select(
        "customerID", "logit_probability", "logit_scored_at", "forest_probability", "forest_scored_at", "last_run_id"
    )
