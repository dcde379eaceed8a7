"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before kept. ``run`` writes the result of every stage as
Parquet in the session's shared folder and reads it again, so a lost executor costs the
work of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import mixing, near_copies, packing, secret_scan, toxicity
from churnwise.llm.queries import RADIUS, SHINGLE, token_ranks
from churnwise.llm.texts import read
from churnwise.operators.lineage import checkpoint_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Texts are told apart by themselves and
    their doc_id together, so one without a doc_id, or with another's, is judged like any other."""
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels"))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    toxic = toxicity.score_toxicity(rows, model).filter("predicted = 1").select("doc_id")
    return docs.alias("d").join(toxic.alias("t"), F.xxhash64("d.doc_id", "d.text") == F.col("t.doc_id"), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs, SHINGLE, RADIUS)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, credentials replaced."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.repeat_by_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences with their tokens."""
    return packing.pack(docs, token_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents of a data folder."""
    folder = checkpoint_folder(spark)
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/corpus-{uuid.uuid4().hex}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
