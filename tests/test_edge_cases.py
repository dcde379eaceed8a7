"""Edge cases of cleaning, parsing, binning, imputation, choice and prefix sizes."""

import pytest
from pyspark.sql import functions as F

from churnwise.functions.bins import MONTHLY_CHARGE, TENURE_COARSE, TENURE_FINE, bin_label, bin_ordinal
from churnwise.functions.text import parse_plain_number, read_churn_label, strict_churn_label, trim_ws
from churnwise.operators import features as ft
from churnwise.operators import targeting as tg
from churnwise.operators.prepare import (
    InvalidLabelError,
    coerce_numeric,
    encode_label,
    resolve_aliases,
    standardize,
)
from churnwise.operators.scores import latest_per_key
from churnwise.sources.tables import MissingColumnError


def test_standardize_trims_headers_and_cells(spark):
    # Cells padded with a tab, a no-break space and a space, made up for the test.
    df = spark.createDataFrame([("k1", "\tYes", "No "), ("k2", None, " x ")], ["customerID", " Churn ", "Other"])
    out = standardize(df)
    assert out.columns == ["customerID", "Churn", "Other"]
    rows = out.orderBy("customerID").collect()
    assert rows[0].Churn == "Yes" and rows[0].Other == "No"
    assert rows[1].Churn is None and rows[1].Other == "x"


def test_plain_numbers(spark):
    vals = [" ", "", "NaN", "1d", "1,000", "n/a", "-", "$44.49", " 2 ", "1e3", "-3.5", "+7"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_plain_number("t")).collect()]
    assert got == [None] * 8 + [2.0, 1000.0, -3.5, 7.0]
    coerced = coerce_numeric(df, ["t"]).collect()
    assert [r.t for r in coerced][:8] == [None] * 8


def test_labels(spark):
    vals = [" YES ", "y", "False", "0", "TRUE", "maybe", "1.0", None, "Pending", ""]
    df = spark.createDataFrame([(v,) for v in vals], "Churn string")
    got = [r[0] for r in df.select(read_churn_label("Churn")).collect()]
    assert got == [1, 1, 0, 0, 1, None, None, None, None, None]
    strict = [r[0] for r in df.select(strict_churn_label("Churn")).collect()]
    assert strict == [None] * 10
    with pytest.raises(InvalidLabelError):
        encode_label(df, on_invalid="error")
    assert encode_label(df, on_invalid="drop").count() == 5


def test_bins(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (12.0,), (12.5,), (72.0,), (73.0,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(bin_label("x", TENURE_COARSE)).collect()] == [
        None, "0-12", "0-12", "13-24", "49-72", None, None, None]
    assert [r[0] for r in df.select(bin_ordinal("x", TENURE_COARSE)).collect()] == [None, 1, 1, 2, 4, None, None, None]
    charges = spark.createDataFrame([(0.0,), (35.0,), (100.0,), (100.01,), (-5.0,)], "x double")
    assert [r[0] for r in charges.select(bin_label("x", MONTHLY_CHARGE)).collect()] == [
        "0-35", "0-35", "70-100", "100+", None]
    fine = spark.createDataFrame([(0,), (3,), (4,), (60,), (61,)], "x bigint")
    assert [r[0] for r in fine.select(bin_label("x", TENURE_FINE)).collect()] == ["0-3", "0-3", "4-6", "49-60", "61+"]


def test_imputation_and_unseen_levels(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, t string")
    imp = ft.Imputer.fit(df, ["x"], ["t"])
    assert imp.numeric["x"] == 2.5 and imp.text["t"] == "a"
    ind = ft.Indicators.fit(df, ["t"])
    assert ind.names() == ["t_a", "t_b"]
    test = spark.createDataFrame([("c",)], "t string")
    assert [float(v) for v in test.select(F.array(*ind.columns())).collect()[0][0]] == [0.0, 0.0]
    assert ft.Indicators.fit(df, ["t"], drop_first=True).names() == ["t_b"]


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, c double")
    sc = ft.StandardScaler.fit(df, ["x", "c"])
    out = sc.transform(df).orderBy("x").collect()
    assert [r.x for r in out] == [-1.0, 1.0]
    assert [r.c for r in out] == [0.0, 0.0]


def test_offer_ties_and_zero_profit(spark):
    df = spark.createDataFrame([("t", 400.0), ("z", 50.0)], "customerID string, expected_loss double")
    forced = {r.customerID: r.forced_best_option for r in tg.best_offer_forced(df, tg.DEFAULT_OFFERS).collect()}
    assert forced["t"] == "B_Medium_Cost"
    opt = {r.customerID: r for r in tg.best_offer_optional(df, tg.DEFAULT_OFFERS).collect()}
    assert opt["z"].best_retention_option == "No Intervention" and opt["z"].best_retention_profit == 0.0


def test_exact_prefix_sizes(spark):
    n = 1500
    df = spark.range(n).select(F.format_string("id%05d", "id").alias("customerID"),
                               (F.col("id") / n).alias("churn_probability"), F.lit(100.0).alias("CLV"))
    curve = tg.roi_curve(df)
    assert curve.filter(F.col("target_pct") == 7).collect()[0].n_targeted == 105
    assert tg.prefix_size(15000, 10) == 1500


def test_alias_resolution(spark):
    df = spark.createDataFrame([(" a ", "x", "1")], ["customer_id", "Payment_Method", " monthly_charges "])
    out = resolve_aliases(df, ["customerID", "PaymentMethod", "MonthlyCharges"])
    assert out.columns == ["customerID", "PaymentMethod", "MonthlyCharges"]
    with pytest.raises(MissingColumnError):
        resolve_aliases(df, ["Contract"])
    with pytest.raises(MissingColumnError):
        resolve_aliases(df.withColumn("CustomerID", F.lit("b")), ["customerID"])


def test_latest_per_key_prefers_later_then_larger_id(spark):
    rows = [("a", 1, "2026-01-01 00:00:00", 0.1), ("a", 3, "2026-01-02 00:00:00", 0.2),
            ("a", 2, "2026-01-02 00:00:00", 0.3), ("b", 4, "2026-01-01 00:00:00", 0.4)]
    df = spark.createDataFrame(rows, "k string, score_id bigint, t string, v double").withColumn(
        "scored_at", F.to_timestamp("t"))
    out = {r.k: r.score_id for r in latest_per_key(df, ["k"], fields=("score_id", "v", "scored_at")).collect()}
    assert out == {"a": 3, "b": 4}


def test_trim_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("  Bank transfer (automatic)\t",)], "t string")
    assert df.select(trim_ws("t")).collect()[0][0] == "Bank transfer (automatic)"
