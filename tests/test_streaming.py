"""Streaming and run-by-run merging give the batch answer, survive restarts and replays."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.plans import score_jobs, stream_jobs
from churnwise.plans.common import risk_scores, subscribers
from churnwise.streaming import scores as st
from churnwise.streaming import upsert as up
from oracle import rows_of


def _arrival_buckets(spark, data_dir, parts):
    """The score table tagged with its arrival bucket 1..parts, in received_at order."""
    w = Window.orderBy("received_at", "score_id")
    return risk_scores(spark, data_dir).withColumn("_b", F.ntile(parts).over(w))


def _land(scores, folder, buckets):
    """Write the given arrival buckets as files landing in ``folder``, one file each."""
    for b in buckets:
        scores.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{b:03d}"))


def _sorted(df):
    return sorted(rows_of(df.toArrow()), key=str)


def test_latest_scores_stream_restarts_without_loss(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    scores = _arrival_buckets(spark, d, 6)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    # The first three files land and the job stops; the rest land and the job resumes.
    _land(scores, landing, range(1, 4))
    stream = st.read_score_stream(spark, landing + "/*", max_files_per_trigger=1)
    st.await_all(st.start_latest_scores(stream, os.path.join(work, "t"), os.path.join(work, "c")))
    _land(scores, landing, range(4, 7))
    stream = st.read_score_stream(spark, landing + "/*", max_files_per_trigger=1)
    st.await_all(st.start_latest_scores(stream, os.path.join(work, "t"), os.path.join(work, "c")))
    got = st.read_latest_scores(spark, os.path.join(work, "t"))
    want = score_jobs.ingest_risk_scores(spark, d).drop("n_valid_rows")
    assert _sorted(got) == _sorted(want.select(*got.columns))


def test_run_counts_stream_matches_batch(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = os.path.join(work, "landing")
    _land(_arrival_buckets(spark, d, 4), files, range(1, 5))
    stream = st.read_score_stream(spark, files + "/*", max_files_per_trigger=1)
    st.await_all([st.start_run_counts(stream, os.path.join(work, "t"), os.path.join(work, "c"))])
    got = st.read_run_counts(spark, os.path.join(work, "t")).orderBy("run_id", "model").collect()
    scores = risk_scores(spark, d).dropDuplicates(["score_id"])
    ok = (F.col("churn_probability") >= 0) & (F.col("churn_probability") <= 1) & ~F.isnan("CLV") & F.col(
        "CLV").isNotNull() & ~F.isnan("churn_probability")
    want = scores.groupBy("run_id", "model").agg(
        F.count("*").alias("rows"), F.count_if(ok).alias("valid_rows"),
        F.count_distinct(F.when(ok, F.col("customerID"))).alias("customers")).orderBy("run_id", "model").collect()
    assert [(r.run_id, r.model, r.rows, r.valid_rows, r.customers) for r in got] == [tuple(r) for r in want]


def test_jobs_read_a_table_of_one_file_and_of_many(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    copy = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    risk_scores(spark, d).repartition(5).write.parquet(os.path.join(copy, "risk_scores.parquet"))
    for job in (stream_jobs.stream_run_counts, stream_jobs.stream_latest_scores):
        one, many = job(spark, d), job(spark, copy)
        if "mean_probability" in one.columns:  # sums depend on the order of rows in their last digits
            one, many = (f.withColumn("mean_probability", F.round("mean_probability", 9)) for f in (one, many))
        assert _sorted(one) == _sorted(many) and one.count() > 0


def test_run_counts_include_rows_that_arrive_months_late(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    newest_first = risk_scores(spark, d).withColumn("_b", F.when(F.col("run_id") == 1006, 1).otherwise(2))
    for b in (1, 2):
        _land(newest_first, os.path.join(work, "landing"), [b])
        stream = st.read_score_stream(spark, os.path.join(work, "landing") + "/*", max_files_per_trigger=1)
        st.await_all([st.start_run_counts(stream, os.path.join(work, "t"), os.path.join(work, "c"))])
    rows = st.read_run_counts(spark, os.path.join(work, "t")).agg(F.sum("rows")).first()[0]
    assert rows == risk_scores(spark, d).select("score_id").distinct().count()


def test_upsert_in_steps_equals_one_merge(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    customers = subscribers(spark, d).select("customerID").distinct()
    # Rows reach the table by time of arrival, late rows of earlier runs among them, and
    # half of the customers are only known later.
    scores = _arrival_buckets(spark, d, 3).withColumn("late", F.col("score_id") % 7 == 0)
    moved = F.when(F.col("late"), F.expr("received_at + interval 300 days")).otherwise(F.col("received_at"))
    scores = scores.withColumn("received_at", moved).drop("_b", "late")
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    early = scores.filter(F.col("received_at") < "2026-04-15")
    up.merge_runs(spark, customers.filter(F.xxhash64("customerID") % 2 == 0), early, table)
    up.merge_runs(spark, customers, scores.filter(F.col("received_at") < "2026-08-01"), table)
    stepwise = up.final_view(up.merge_runs(spark, customers, scores, table))
    again = up.final_view(up.merge_runs(spark, customers, scores, table))
    fresh = up.merge_runs(spark, customers, scores, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table"))
    assert 0 < early.count() < scores.count()
    assert _sorted(stepwise) == _sorted(up.final_view(fresh)) == _sorted(again)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_score_files_merge_alike_in_any_order(spark, data_root, order):
    d = os.path.join(data_root, "sf0.001")
    customers = subscribers(spark, d).select("customerID")
    # By arrival, some rows without a time of arrival; the second order lands the newest file first.
    scores = _arrival_buckets(spark, d, 4).withColumn("received_at", F.when(F.col("score_id") % 5 > 0, F.col("received_at")))
    parts = [r._b for r in scores.select("_b").distinct().orderBy("_b").collect()]
    folder, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for i in order:
        scores.filter(F.col("_b") == parts[i]).drop("_b").coalesce(1).write.mode("append").parquet(f"{folder}/scores")
        # A new stream each time, as after a restart.
        table = up.merge_files(spark, customers, st.read_score_stream(spark, f"{folder}/scores"), work)
    fresh = up.merge_runs(spark, customers, scores.drop("_b"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert len(parts) == 4 and _sorted(up.final_view(table)) == _sorted(up.final_view(fresh))
    again = up.merge_files(spark, customers, st.read_score_stream(spark, f"{folder}/scores"), work)
    assert _sorted(up.final_view(again)) == _sorted(up.final_view(fresh))


def test_batched_merge_equals_run_by_run(spark):
    from datetime import datetime

    # Made-up score rows: run 3 carries an older score than run 2, run 4 ties run 3's
    # time and wins on score_id, c9 is no customer, and some probabilities are invalid.
    def t(hour):
        return datetime(2026, 1, 1, hour)

    rows = [
        (1, 1, "logit_baseline", "c1", 0.2, t(1)), (2, 1, "forest_balanced", "c1", 0.3, t(1)),
        (3, 2, "logit_baseline", "c1", 0.4, t(5)), (4, 3, "logit_baseline", "c1", 0.9, t(3)),
        (5, 3, "logit_baseline", "c2", 0.5, t(2)), (6, 4, "logit_baseline", "c2", 0.6, t(2)),
        (7, 4, "forest_balanced", "c2", float("nan"), t(9)), (8, 2, "logit_baseline", "c9", 0.1, t(1)),
        (9, 4, "forest_balanced", "c3", 1.5, t(1)), (10, 2, "other_model", "c3", 0.5, t(1)),
        (11, 3, "forest_balanced", "c3", None, t(1)),
    ]
    scores = spark.createDataFrame(
        rows, "score_id long, run_id long, model string, customerID string, churn_probability double, scored_at timestamp"
    )
    customers = spark.createDataFrame([("c1",), ("c2",), ("c3",), ("c4",), ("c1",)], "customerID string")
    one_by_one = up.empty_table(customers)
    for run in (1, 2, 3, 4):
        one_by_one = up.merge_run(one_by_one, scores.filter(F.col("run_id") == run), run)
    batched = up.merge_batch(up.empty_table(customers), scores)
    got = sorted(tuple(r) for r in up.final_view(batched).collect())
    assert got == sorted(tuple(r) for r in up.final_view(one_by_one).collect())
    by_id = {r[0]: r for r in got}
    assert by_id["c1"][1] == 0.4 and by_id["c1"][5] == 2  # run 3's older score does not update
    assert by_id["c2"][1] == 0.6 and by_id["c2"][5] == 4  # same time, larger score_id wins
    assert by_id["c3"][1:] == (None, None, None, None, None)
    assert "c9" not in by_id and len(got) == 4
