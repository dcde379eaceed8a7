"""Readers and writers: a dirty CSV round trip, required columns, and job report outputs."""

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwise.plans import evaluation_jobs, exploration_jobs, score_jobs
from churnwise.sources import MissingColumnError, export_results, read_customers
from churnwise.sources.tables import BROKEN, SUBSCRIBERS_SCHEMA, read_csv_records


def test_dirty_csv_round_trip(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "subscribers.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "customers_csv")
    export_results(raw, out, order_by=["customerID"])
    back = read_customers(spark, out, schema=SUBSCRIBERS_SCHEMA, required=("customerID", "Churn"))
    assert back.count() == raw.count()
    # Text cells survive with their padding; empty text and NULL both read back as NULL.
    pad = raw.filter(F.col("PaymentMethod").startswith("\t")).count()
    assert back.filter(F.col("PaymentMethod").startswith("\t")).count() == pad
    ids = [r[0] for r in spark.read.option("header", True).csv(out).select("customerID").collect()]
    assert ids == sorted(ids)


def test_csv_as_pandas_writes_it(spark, tmp_path):
    # Made-up cells with everything that needs quotes.
    cells = ['a,b', 'say "hi"', 'two\nlines', '"', '""', ' pad\t', 'back\\slash', 'x\\"y', "é\r\nz", None, "NaN", ",", '\n"\n,']
    frame = pd.DataFrame({"customerID": [f"c{i}" for i in range(len(cells))], "note": cells, "tenure": range(len(cells)), "last": cells[::-1]})
    frame.to_csv(tmp_path / "a.csv", index=False)
    back = read_customers(spark, str(tmp_path / "a.csv")).collect()
    assert [tuple(r) for r in back] == [(c, n, str(t), z) for c, n, t, z in frame.itertuples(index=False)]
    # What the library writes reads back alike, also with pandas.
    written = spark.createDataFrame([tuple(r) for r in back], "customerID string, note string, tenure string, last string")
    export_results(written.coalesce(1), str(tmp_path / "b"))
    assert read_customers(spark, str(tmp_path / "b")).collect() == back
    (part,) = (tmp_path / "b").glob("*.csv")
    assert pd.read_csv(part, keep_default_na=False)["note"].tolist() == [c or "" for c in cells]


def test_broken_records_are_kept_apart(spark, tmp_path):
    lines = ["customerID,note,tenure", 'a,"x, ""y""\nz",1', 'b,"short\none"', "c,ok,3", "d,long,4,5", "a,again,2", "e,,"]
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    records = read_csv_records(spark, str(tmp_path / "in.csv")).collect()
    assert [tuple(r)[:3] for r in records if r[BROKEN] is None] == [("a", 'x, "y"\nz', "1"), ("c", "ok", "3"), ("a", "again", "2"), ("e", None, None)]
    assert [r[BROKEN] for r in records if r[BROKEN] is not None] == ['b,"short\none"', "d,long,4,5"]
    customers = read_customers(spark, str(tmp_path / "in.csv"))
    assert len(customers.collect()) == customers.count() == customers.select("tenure").distinct().count() == 4


def test_missing_required_column(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("a", "Yes")], "id string, Churn string").write.option("header", True).csv(
        os.path.join(folder, "x"))
    with pytest.raises(MissingColumnError):
        read_customers(spark, os.path.join(folder, "x"), required=("customerID",))


def test_columns_are_found_by_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([("Yes", "7", "a"), ("No", "x", "b")], "Churn string, tenure string, customerID string")
    rows.write.option("header", True).csv(os.path.join(folder, "x"))
    schema = "customerID string, tenure long, Churn string"
    wanted = spark.createDataFrame([], schema).schema
    found = read_customers(spark, os.path.join(folder, "x"), schema=wanted)
    assert sorted(map(tuple, found.collect())) == [("a", 7, "Yes"), ("b", None, "No")]
    with pytest.raises(MissingColumnError):
        read_customers(spark, os.path.join(folder, "x"), schema=SUBSCRIBERS_SCHEMA)


def test_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("a", "NA"), ("b", "null"), ("c", "x")], "customerID string, v string").write.option(
        "header", True).csv(os.path.join(folder, "t"))
    df = read_customers(spark, os.path.join(folder, "t"), null_values=("NA", "null"))
    assert {r.customerID: r.v for r in df.collect()} == {"a": None, "b": None, "c": "x"}


def test_job_reports_are_written(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exploration_jobs.segment_exploration(spark, d, output_dir=out)
    summary = spark.read.text(os.path.join(out, "overall_summary")).collect()[0][0]
    assert summary.startswith("customers=") and "unreadable_labels=" in summary
    contract = spark.read.option("header", True).csv(os.path.join(out, "churn_by_Contract"))
    assert contract.count() > 0
    evaluation_jobs.metrics_document(spark, d, output_dir=out)
    lines = [json.loads(r[0]) for r in spark.read.text(os.path.join(out, "metrics")).collect()]
    assert {len(x["confusion_matrix"]) for x in lines} == {2}


def test_score_counts_are_observed_while_rows_are_written(spark, data_root, caplog):
    folder, out = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with caplog.at_level("INFO"):
        latest = score_jobs.ingest_risk_scores(spark, folder, output_dir=out)
    raw = pd.read_parquet(os.path.join(folder, "risk_scores.parquet"))
    once = raw.drop_duplicates("score_id")
    assert f"'rows_in': {len(raw)}, 'rows': {len(once)}, 'missing_probability': {once['churn_probability'].isna().sum()}," in caplog.text
    assert sorted(latest.collect()) == sorted(score_jobs.ingest_risk_scores(spark, folder).collect())


def test_curve_and_heatmap_reports(spark, data_root):
    from churnwise.plans import targeting_jobs

    d = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    curve = targeting_jobs.retention_roi_curve(spark, d, output_dir=out)
    best = spark.read.text(os.path.join(out, "best_target_rate")).collect()[0][0]
    assert best.startswith("best target rate")
    written = spark.read.option("header", True).csv(os.path.join(out, "retention_roi_curve"))
    assert written.count() == curve.count()
    exploration_jobs.churn_heatmaps(spark, d, output_dir=out)
    wide = spark.read.option("header", True).csv(os.path.join(out, "heatmap_tenure_charge"))
    assert wide.columns[:2] == ["row_level", "0-35"]


def test_fallback_requires_named_column(spark, data_root):
    from churnwise.plans import model_jobs

    with pytest.raises(MissingColumnError):
        model_jobs.fallback_scores(spark, os.path.join(data_root, "sf0.001"), prob="p_missing")
