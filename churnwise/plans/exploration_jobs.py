"""Segment exploration jobs: who leaves, by contract, payment, service, tenure and value.

Customers are the cleaned extract (one row per id, text trimmed, case kept). The label
is read tolerantly unless a job says otherwise; rows without a readable label are left
out of the rates.
"""

from __future__ import annotations

import os
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.bins import MONTHLY_CHARGE, TENURE_COARSE, TENURE_FINE, bin_label, bin_ordinal
from churnwise.functions.text import nan_to_null, read_churn_label, strict_churn_label, trim_ws
from churnwise.operators import segments as sg
from churnwise.operators.lineage import materialize
from churnwise.operators.prepare import (
    canonical_contract,
    clean_subscribers,
    dedupe,
    resolve_aliases,
    total_charges_outcome,
)
from churnwise.plans import common
from churnwise.sources.sinks import export_results

SERVICE_FEATURES = (
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
)

CUSTOMER_FEATURES = (
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
)


def overall_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and churn rate, with the count of unreadable labels."""
    cust = common.clean_customers(spark, data_dir).withColumn("churn", read_churn_label("Churn"))
    return cust.agg(
        F.count(F.col("churn")).alias("customers"),
        F.coalesce(F.sum("churn"), F.lit(0)).cast("long").alias("churners"),
        F.try_divide(F.sum("churn").cast("double"), F.count(F.col("churn")).cast("double")).alias("churn_rate"),
        F.count_if(F.col("churn").isNull()).alias("unreadable_labels"),
    )


def segment_exploration(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Overall rate, rates by contract, by payment method and by fine tenure band, with
    each of the two segments' three worst levels ranked."""
    raw = resolve_aliases(common.subscribers(spark, data_dir), ["customerID", "Contract", "PaymentMethod", "Churn"])
    cust = clean_subscribers(raw).withColumn("churn", read_churn_label("Churn"))
    labelled = cust.filter(F.col("churn").isNotNull())
    overall = sg.overall_churn(labelled).select(
        F.lit("overall").alias("summary"), F.lit(None).cast("string").alias("level"),
        "customers", "churners", "churn_rate", F.lit(None).cast("int").alias("top3_rank"),
    )
    parts = [overall]
    for summary in ("Contract", "PaymentMethod"):
        rates = sg.churn_by_segment(labelled, summary)
        ranked = sg.rank_levels(rates, [F.col("churn_rate").desc(), F.col("level").asc_nulls_last()], out="_r")
        parts.append(
            ranked.select(
                F.lit(summary).alias("summary"), "level", "customers", "churners", "churn_rate",
                F.when(F.col("_r") <= 3, F.col("_r")).cast("int").alias("top3_rank"),
            )
        )
    bands = sg.churn_by_bins(labelled, "tenure", TENURE_FINE)
    parts.append(
        bands.select(
            F.lit("tenure_band").alias("summary"), "level", "customers", "churners", "churn_rate",
            F.lit(None).cast("int").alias("top3_rank"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if output_dir:
        unreadable = cust.filter(F.col("churn").isNull()).count()
        ov = overall.collect()[0]
        text = spark.createDataFrame(
            [(f"customers={ov.customers} churners={ov.churners} churn_rate={ov.churn_rate} "
              f"unreadable_labels={unreadable}",)],
            "value string",
        )
        export_results(text, os.path.join(output_dir, "overall_summary"), format="text")
        for summary in ("Contract", "PaymentMethod", "tenure_band"):
            export_results(
                out.filter(F.col("summary") == summary),
                os.path.join(output_dir, f"churn_by_{summary}"),
                order_by=[F.col("churn_rate").desc_nulls_last(), F.col("level").asc_nulls_last()],
            )
    return out


def churn_heatmaps(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Churn percentage per observed pair: contract x payment, internet x contract and
    coarse tenure bin x monthly charge bin (strict Yes/No label). With ``output_dir``,
    each matrix is written wide (one column per column level), rows and columns in key
    or bin order."""
    cust = common.clean_customers(spark, data_dir).withColumn("churn", strict_churn_label("Churn"))
    cust = cust.filter(F.col("churn").isNotNull())
    specs = [
        ("contract_payment", F.col("Contract"), F.col("PaymentMethod")),
        ("internet_contract", F.col("InternetService"), F.col("Contract")),
        ("tenure_charge", bin_label("tenure", TENURE_COARSE), bin_label("MonthlyCharges", MONTHLY_CHARGE)),
    ]
    out = None
    for name, r, c in specs:
        m = sg.churn_matrix(cust, r, c).select(F.lit(name).alias("matrix"), "*")
        out = m if out is None else out.unionByName(m)
    if output_dir:
        bin_orders = {"tenure_charge": (TENURE_COARSE.labels, MONTHLY_CHARGE.labels)}
        for name, _, _ in specs:
            long = out.filter(F.col("matrix") == name).drop("matrix")
            if name in bin_orders:
                rows, cols = bin_orders[name]
            else:
                levels = long.select("row_level", "col_level").distinct().limit(10_001).collect()
                if len(levels) > 10_000:
                    raise ValueError(f"matrix {name} has too many cells to write wide")
                rows = sorted({r.row_level for r in levels})
                cols = sorted({r.col_level for r in levels})
            order = F.create_map(*[x for i, v in enumerate(rows) for x in (F.lit(v), F.lit(i))])
            export_results(sg.pivot_matrix(long, cols), os.path.join(output_dir, f"heatmap_{name}"), order_by=[order[F.col("row_level")]])
    return out


def churn_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of every level of every service feature, ranked across features."""
    labelled = common.labelled_customers(spark, data_dir)
    rates = sg.churn_by_feature(labelled, SERVICE_FEATURES)
    ranked = sg.rank_levels(
        rates,
        [F.col("churn_rate").desc(), F.col("feature").asc(), F.col("level").asc_nulls_last()],
        out="overall_rank",
    )
    return ranked.select("feature", "level", "customers", "churners", "churn_rate",
                         F.col("overall_rank").cast("int"))


def top_churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-churn levels of every customer feature."""
    labelled = common.labelled_customers(spark, data_dir)
    top = sg.top_segments(labelled, CUSTOMER_FEATURES, k=3)
    return top.select("feature", F.col("rank").cast("int"), "level", "customers", "churners", "churn_rate")


def churn_by_charge_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per tertile tier of monthly charge."""
    labelled = common.labelled_customers(spark, data_dir).withColumn(
        "MonthlyCharges", nan_to_null("MonthlyCharges")
    )
    return sg.churn_by_tier(labelled, "MonthlyCharges")


def churn_by_value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per tertile tier of historical value (monthly charge x tenure)."""
    labelled = common.labelled_customers(spark, data_dir).withColumn(
        "historical_clv", nan_to_null("MonthlyCharges") * F.col("tenure").cast("double")
    )
    return sg.churn_by_tier(labelled, "historical_clv", mean_of="historical_clv")


def value_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean historical value, charge and tenure of churners and of staying customers."""
    labelled = common.labelled_customers(spark, data_dir).withColumn(
        "MonthlyCharges", nan_to_null("MonthlyCharges")
    ).withColumn("historical_clv", F.col("MonthlyCharges") * F.col("tenure").cast("double"))
    return sg.value_by_outcome(labelled)


def churn_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw label value, its count, and how it reads."""
    cust = dedupe(common.subscribers(spark, data_dir))
    agg = cust.groupBy(F.col("Churn").alias("raw_value")).agg(F.count(F.lit(1)).alias("customers"))
    reads = read_churn_label("raw_value")
    return agg.select(
        "raw_value",
        "customers",
        reads.alias("reads_as"),
        reads.isNotNull().alias("valid"),
        F.coalesce(F.col("raw_value").isin("Yes", "No"), F.lit(False)).alias("strict_valid"),
    )


def charges_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the total-charges text converts: counts per outcome and the failing values."""
    cust = dedupe(common.subscribers(spark, data_dir))
    tagged = cust.select(
        total_charges_outcome("TotalCharges").alias("outcome"),
        trim_ws("TotalCharges").alias("_t"),
        F.col("tenure"),
    ).withColumn("sample_value", F.when(F.col("outcome") == "unparsable", F.col("_t")))
    return tagged.groupBy("outcome", "sample_value").agg(
        F.count(F.lit(1)).alias("customers"),
        F.when(F.first("outcome") == "blank", F.count_if(F.col("tenure") == 0)).alias("blank_with_zero_tenure"),
    )


def _contract_label_source(df: DataFrame, source: str) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        canonical_contract("Contract").alias("contract"),
        read_churn_label("Churn").alias("churn"),
    ).filter(F.col("churn").isNotNull())


def churn_by_contract_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by contract over the current and legacy extracts, each and together."""
    current = dedupe(common.subscribers(spark, data_dir), ["customerID"])
    legacy_raw = common.legacy_subscribers(spark, data_dir)
    legacy = dedupe(resolve_aliases(legacy_raw, ["customerID", "Contract", "Churn"]), ["customerID"])
    both = _contract_label_source(current, "current").unionByName(_contract_label_source(legacy, "legacy"))
    per_source = both.groupBy("source", "contract").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("churn").cast("long").alias("churners"),
    )
    combined = per_source.groupBy("contract").agg(
        F.sum("customers").cast("long").alias("customers"),
        F.sum("churners").cast("long").alias("churners"),
    ).select(F.lit("all").alias("source"), "contract", "customers", "churners")
    out = per_source.unionByName(combined)
    return out.withColumn("churn_rate", F.col("churners") / F.col("customers"))


def customer_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine and coarse tenure bands and the monthly charge band of every customer."""
    cust = common.clean_customers(spark, data_dir)
    return cust.select(
        "customerID",
        bin_label("tenure", TENURE_FINE).alias("tenure_fine"),
        bin_ordinal("tenure", TENURE_FINE).alias("tenure_fine_ord"),
        bin_label("tenure", TENURE_COARSE).alias("tenure_coarse"),
        bin_ordinal("tenure", TENURE_COARSE).alias("tenure_coarse_ord"),
        bin_label("MonthlyCharges", MONTHLY_CHARGE).alias("charge_band"),
        bin_ordinal("MonthlyCharges", MONTHLY_CHARGE).alias("charge_band_ord"),
    )


SEARCHED_TEXT = ("Contract", "InternetService", "OnlineSecurity", "PaperlessBilling", "PaymentMethod", "TechSupport")


def churn_segment_search(spark: SparkSession, data_dir: str, depth: int = 3) -> DataFrame:
    """Churn rate of every combination of up to ``depth`` customer traits, and how far it lies
    above the highest rate among the segments with one trait less.

    Customers are first counted by all traits together. What is then spread over the combinations
    has a row for each different set of traits, however many customers there are.
    """
    customers = common.labelled_customers(spark, data_dir)
    levels = {c: F.lower(c) for c in SEARCHED_TEXT} | {
        "SeniorCitizen": F.col("SeniorCitizen").cast("string"), "tenure": bin_label("tenure", TENURE_COARSE),
        "MonthlyCharges": bin_label("MonthlyCharges", MONTHLY_CHARGE)}
    traits = sorted(levels)
    kinds = customers.select(*[levels[c].alias(c) for c in traits], "churn").groupBy(*traits).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("churn").alias("churners"))
    segments = [F.struct(F.array(*map(F.lit, chosen)).cast("array<string>").alias("traits"), F.array(*chosen).cast("array<string>").alias("levels"))
                for size in range(depth + 1) for chosen in combinations(traits, size)]
    counted = kinds.select(F.inline(F.array(*segments)), "customers", "churners").filter(~F.exists("levels", lambda level: level.isNull()))
    rated = materialize(counted.groupBy("traits", "levels").agg(F.sum("customers").alias("customers"), F.sum("churners").alias("churners")))
    rated = rated.withColumn("churn_rate", F.col("churners") / F.col("customers"))

    def without(column: str, place: Column) -> Column:
        return F.filter(column, lambda _, i: i != place)

    places = F.transform("traits", lambda _, i: F.struct(without("traits", i).alias("traits"), without("levels", i).alias("levels")))
    broader = rated.select(F.col("traits").alias("own_traits"), F.col("levels").alias("own_levels"), F.inline(places))
    highest = broader.join(rated, ["traits", "levels"]).groupBy("own_traits", "own_levels").agg(F.max("churn_rate").alias("highest"))
    found = rated.join(highest.toDF("traits", "levels", "highest"), ["traits", "levels"])
    return found.select("traits", "levels", "customers", "churners", "churn_rate", (F.col("churn_rate") - F.col("highest")).alias("excess_rate"))
