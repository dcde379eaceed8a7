"""Packing of documents into training sequences along a space-filling curve.

Every document is tokenised once. Its hashed token vector is projected to a few
dimensions, and the place of that point on a Hilbert curve orders the documents, so that
alike documents are neighbours. The curve is cut into ranges of about a hundred megabytes, at
keys taken from a sample with some documents for each range; the cuts steer only the balance.
Each range is one stream of tokens, cut into full sequences. What remains at its end is
cut into shorter sequences whose lengths are powers of two, so no padding is needed.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import tables

# Split pattern of the byte-level BPE vocabulary, as its publisher gives it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # the vocabulary's one special token, with the first id after the ranks
DIMENSIONS, BITS = 3, 10
SAMPLE_PER_RANGE = 40
RANGE_BYTES = 1 << 27


@lru_cache(maxsize=2)
def tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a file of base64 tokens and their ranks."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text. Where it spells out the special token, it has that token's id."""
    return encoder.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, DIMENSIONS), np.float32)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of non-negative integers below 2**bits."""
    x = [column.copy() for column in points.astype(np.int64).T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            inverted = (axis >> level & 1).astype(bool)
            swap = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    index = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | ((axis ^ turn) >> level & 1)
    return index


def _tokenise(ranks_path: str, end_id: int, cuts: np.ndarray):
    """Rows of ``key, part, doc_id, ids`` with the tokens as 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(ranks_path)
        directions = _directions(encoder.n_vocab)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                ids = [token_ids(encoder, t) for t in rows["text"].to_pylist()]
                centre = np.array([directions[i].mean(0) if len(i) else np.zeros(DIMENSIONS) for i in ids])
                place = hilbert_index(((np.tanh(4 * centre) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS)
                key = place << 32 | rows["salt"].to_numpy()
                tokens = [np.append(i, end_id).astype("<u4").tobytes() for i in ids]
                yield pa.record_batch(
                    [pa.array(key), pa.array(np.searchsorted(cuts, key, "right").astype(np.int32)), rows["doc_id"],
                     pa.array(tokens, pa.binary())], ["key", "part", "doc_id", "ids"])

    return run


def _fill(length: int):
    """Cuts the ordered documents of each range into sequences."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        sequence, filled, opened, done = None, 0, [], []

        def close(pieces: list[tuple], sizes: list[int]) -> None:
            """Deals the pieces to sequences of the given sizes."""
            nonlocal sequence
            room, offset, sizes = sizes[0], 0, sizes[1:]
            for doc, start, ids, total in pieces:
                while len(ids):
                    take = min(room - offset, len(ids) // 4)
                    done.append((doc, start, take, ids[: 4 * take], total, sequence, offset))
                    start, ids, offset = start + take, ids[4 * take:], offset + take
                    if offset == room:
                        sequence += 1
                        room, offset, sizes = (sizes or [0])[0], 0, sizes[1:]

        def table() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done), types)]
            done.clear()
            return pa.record_batch(columns, names)

        for batch in batches:
            for part, doc, ids in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "ids"))):
                if sequence is None or sequence >> 32 != part:
                    if filled:
                        close(opened, _powers(filled))
                    sequence, filled, opened = part << 32, 0, []
                total, start = len(ids) // 4, 0
                while filled + total - start >= length:
                    take = length - filled
                    close([*opened, (doc, start, ids[4 * start: 4 * (start + take)], total)], [length])
                    start, filled, opened = start + take, 0, []
                if start < total:
                    opened.append((doc, start, ids[4 * start:], total))
                    filled += total - start
            if done:
                yield table()
        if filled:
            close(opened, _powers(filled))
            yield table()

    return run


def _powers(size: int) -> list[int]:
    """Powers of two that add up to ``size``, largest first."""
    return [1 << b for b in range(size.bit_length() - 1, -1, -1) if size >> b & 1]


def pack(docs: DataFrame, ranks_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of the documents (``doc_id, text``) as they lie in training sequences.

    ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: the piece holds
    ``length`` tokens of its document from token ``start`` on, as little-endian 32-bit
    integers in ``ids``, and lies in ``sequence_id`` from ``offset`` on. ``end_id`` closes
    each document, so an empty or missing text has one token. Repeated rows are packed as
    often as they come.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id").bitwiseAND(0xFFFFFFFF).alias("salt"))
    rows, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = max(tables(docs.sparkSession), (size or 0) // RANGE_BYTES)
    schema = "key long, part int, doc_id long, ids binary"
    share = min(1.0, parts * SAMPLE_PER_RANGE / max(rows, 1))
    sample = texts.sample(share, 11).mapInArrow(_tokenise(ranks_path, end_id, np.zeros(0, np.int64)), schema)
    keys = np.sort([row.key for row in sample.select("key").collect()])
    cuts = keys[[len(keys) * i // parts for i in range(1, parts)]] if len(keys) else np.zeros(0, np.int64)
    ordered = (
        texts.mapInArrow(_tokenise(ranks_path, end_id, cuts), schema)
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", "key", "doc_id")
    )
    return ordered.mapInArrow(
        _fill(length), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
