"""The chain of text operators from raw documents to packed sequences. Insults are made up."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from churnwise.llm import packing, toxicity


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(500)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, f"{prose(i)} you stupid idiot {prose(-i, 20)}" if i % 5 == 0 else prose(i), "ab"[i % 2]) for i in range(1, 400)]
    copies = [(1000 + i, prose(1), "a") for i in range(5)]
    odd = [*[(None, text, "a") for i, text, _ in texts if i % 5 == 0 and i < 100], (None, prose(-7), "b"), (2000, None, "a"), (2001, "", None), (1, "you stupid idiot " * 9, "a"),
           (2002, 'token = "f3ef4d6b2755a36d" ' + prose(-8), "b")]
    spark.createDataFrame([(*r, "en") for r in texts + copies + odd], "doc_id long, text string, source string, lang string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(1, 400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_texts_go_also_those_without_an_id_of_their_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    texts, given = ([r.text or "" for r in frame.collect()] for frame in (kept, docs))
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = model.score([t.encode() for t in given])
    assert kept.columns == docs.columns and sorted(texts) == sorted(t for t, score in zip(given, scores) if score < 0.3)
    insulting = [sum("idiot" in t for t in some) for some in (texts, given)]
    assert insulting[0] < 0.5 * insulting[1] and len(given) - len(texts) <= insulting[1]
    assert 1 <= kept.filter("doc_id is null").count() < docs.filter("doc_id is null").count()


def test_all_stages_in_turn(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    encoder = packing.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = set()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ids = np.frombuffer(b"".join(sequence["ids"]), "<u4")
        assert len(ids) <= 2048 and list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]]
        found.update(encoder.decode([i for i in ids if i != 1]).split())
    assert not any("f3ef4d6b2755a36d" in word for word in found)
    kept = set(pieces.doc_id.dropna().astype(int))
    assert 1 in kept and not kept & {1000, 1001, 1002, 1003, 1004}
    assert kept <= {r.doc_id for r in corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()}
