"""Jobs over the text tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (
    alignment, fingerprints, mixing, near_copies, packing, periodic_runs, personal_data, quality, secret_scan, suffix_dedup, toxicity,
    url_filter,
)
from churnwise.llm import repeated_passages as passages
from churnwise.llm.texts import read

SHINGLE, RADIUS = 3, 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on labels that are not held out."""
    docs = read(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read(spark, data_dir, "labels")))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_copies.near_groups(read(spark, data_dir, "documents"), SHINGLE, RADIUS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents close to every hundredth one, by fingerprint."""
    return fingerprints.similar_documents(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixing.mix(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, places, and a digest of the places."""
    found = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    counts = [secret_scan.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in secret_scan.BASE]
    return found.select("doc_id", *counts, F.sha2(secret_scan.written(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.written(F.col("spans")).alias("spans"), "n_live", "n_copied")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by its URL."""
    pages = read(spark, data_dir, "pages")
    known = url_filter.label_pages(pages, read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return url_filter.filter_urls(pages, known)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in the packed training sequences."""
    pieces = packing.pack(read(spark, data_dir, "documents"), token_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_ranks() -> str:
    """Ranks of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how common the links are."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = alignment.align_tokens(read(spark, data_dir, "documents"), token_ranks(), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")


def run_findings(docs: DataFrame) -> DataFrame:
    """Stretches of ``docs`` that repeat with a period: how many, the one with most periods,
    and digests of all of them and of the text without the repeats."""
    found = periodic_runs.collapse_runs(docs)
    # The most periods come first, then the earliest start and the shortest period.
    first = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("top", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, places, and a digest of the places."""
    base, more = list(personal_data.BASE), list(personal_data.MORE)
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(personal_data.written(base), 256).alias("base_sha256"), personal_data.written(base + more).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether to keep it."""
    docs = read(spark, data_dir, "documents")
    trusted = read(spark, data_dir, "labels").filter("quality = 1")
    return quality.judge_quality(docs, quality.fit_quality(docs, trusted))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    left = suffix_dedup.remove_earlier_passages(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without word sequences that occur elsewhere too."""
    left = passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
