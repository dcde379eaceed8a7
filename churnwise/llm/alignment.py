"""Alignment of the tokens that two tokenizers cut a text into.

Both tokenizers read the same bytes. Each side is a 0/1 matrix of tokens against bytes, kept
by rows: A and B. Row products A·Bᵀ, worked out row by row as Gustavson did, link every pair
of tokens that share bytes. Where a token of each side ends at the same byte, the text is cut
into groups: the smallest stretches that both sides cut alike. The product of the matrices of
tokens against groups links all tokens of a group. A group without a common end inside can be
long, so these links are counted and kept as the two lists of the group, not as pairs.

How often two tokens of a pair end together is counted over the whole corpus. One of two
such tokens ends with the other's bytes, so the vocabularies alone bound the number of
pairs: a token has fewer ends than bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnwise.llm.packing import tokenizer
from churnwise.llm.recurring import chunks
from churnwise.operators.lineage import materialize

SPACE = "▁"  # stands for a space in the pieces of the second vocabulary
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, links binary"


@dataclass(frozen=True)
class Rows:
    """A 0/1 matrix by rows: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def tokens_by_bytes(ends: np.ndarray) -> Rows:
    """Tokens that follow each other without a gap, against the bytes they cover."""
    starts = np.append(0, ends)
    return Rows(starts, np.arange(starts[-1]))


def bytes_by_tokens(ends: np.ndarray) -> Rows:
    """The transposed matrix: each byte has one token."""
    sizes = np.diff(ends, prepend=0)
    return Rows(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(ends)), sizes))


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of the product that is not zero, by rows. A row
    of the product is the sum of those rows of ``right`` that the row of ``left`` names."""
    sizes = right.sizes()[left.columns]
    before = np.cumsum(sizes) - sizes
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), left.sizes()), sizes)
    column = right.columns[np.repeat(right.starts[left.columns] - before, sizes) + np.arange(len(row))]
    entries, values = np.unique(row << 32 | column, return_counts=True)
    return entries >> 32, entries & 0xFFFFFFFF, values


@lru_cache(maxsize=2)
def _bytewise(ranks_path: str):
    """First tokenizer: encoding of a text, and the bytes of each token."""
    encoder = tokenizer(ranks_path)
    return (lambda text: encoder.encode_to_numpy(text, disallowed_special=()),
            [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)])


@lru_cache(maxsize=2)
def _piecewise(model_path: str):
    """Second tokenizer, likewise. It puts the space before a text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model.encode, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]


@lru_cache(maxsize=1)
def _numbers() -> np.ndarray:
    return np.array([str(i) for i in range(1 << 16)], object)


def _align(texts: list[str], ranks_path: str, model_path: str) -> list[tuple]:
    """Counts, groups and links of each text, all texts worked on at once."""
    (encode_a, bytes_a), (encode_b, bytes_b) = _bytewise(ranks_path), _piecewise(model_path)
    ids, used = ([], []), []
    for number, text in enumerate(texts):
        a, b, whole = encode_a(" " + text), encode_b(text), (" " + text).encode()
        if text and b"".join([bytes_a[i] for i in a]) == whole == b"".join([bytes_b[i] for i in b]):
            used.append((number, len(a), len(b), len(whole)))
            ids[0].append(a)
            ids[1].append(b)
    out = [(0, 0, 0, 0, 0, "", b"")] * len(texts)
    if not used:
        return out
    a, b = (np.concatenate(side).astype(np.int64) for side in ids)
    ends_a, ends_b = (np.cumsum(np.array([len(t) for t in table])[side]) for table, side in ((bytes_a, a), (bytes_b, b)))
    row, column, _ = product(tokens_by_bytes(ends_a), bytes_by_tokens(ends_b))
    together = ends_a[row] == ends_b[column]
    row, column = row[together], column[together]
    links = (a[row] << 16 | b[column]).astype("<u4")
    group_a, group_b = np.searchsorted(ends_a[row], ends_a), np.searchsorted(ends_a[row], ends_b)
    # A row of tokens against groups has a single one, so a group's links are its tokens of
    # one side times those of the other.
    shared = np.cumsum(np.append(0, np.bincount(group_a, minlength=len(row)) * np.bincount(group_b, minlength=len(row))))

    # The tokens of all groups in the order they are written in, each with the sign after it.
    place = np.concatenate([2 * group_a, 2 * group_b + 1])
    order = np.argsort(place, kind="stable")
    after = np.append(place[order][1:], -1)
    sign = np.where(after == place[order], 0, 1 + place[order] % 2)
    written = np.empty(2 * len(order), object)
    written[::2], written[1::2] = _numbers()[np.concatenate([a, b])[order]], np.array([",", "|", ";"], object)[sign]

    _, n_a, n_b, size = np.array(used).T
    first = np.concatenate([[0], np.searchsorted(ends_a[row], np.cumsum(size), "right")])
    tokens = np.append(0, np.cumsum(n_a + n_b))
    for i, (number, *_) in enumerate(used):
        groups = slice(first[i], first[i + 1])
        count = int(first[i + 1] - first[i])
        out[number] = (int(n_a[i]), int(n_b[i]), count, count, int(shared[first[i + 1]] - shared[first[i]]),
                       "".join(written[2 * tokens[i]: 2 * tokens[i + 1] - 1]), links[groups].tobytes())
    return out


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """How two tokenizers cut each row of ``docs`` (``doc_id, text``), both reading a space
    before the text.

    ``n_a``, ``n_b``: tokens of each side. ``groups``: ids of the tokens of each group, as
    ``a,a|b;a|b,b``; ``n_groups`` counts them. ``n_group_links``: pairs of tokens that share
    a group. ``links``: the pairs of tokens that end together, each as a 32-bit number with
    the first id in the upper half; ``n_links`` counts them. A missing or empty text has no
    tokens, nor has one that a tokenizer does not give back byte by byte.

    ``ranks_path`` names the ranks of a byte-level vocabulary and ``model_path`` a piece
    model. Both must have at most 65,536 ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in ALIGNED.split(", ")]
        for batch in batches:
            for texts, others in chunks(batch):
                columns = zip(*_align(texts, ranks_path, model_path))
                types = [pa.int64()] * 5 + [pa.string(), pa.binary()]
                yield pa.record_batch([pa.array(others["doc_id"], pa.int64()), *[pa.array(c, t) for c, t in zip(columns, types)]], names)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, ALIGNED)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, times = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), "<u4"), return_counts=True)
        yield pa.record_batch([pa.array(pairs.astype(np.int64)), pa.array(times)], ["pair", "times"])


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with its column ``links`` replaced by how the links do in the whole table.

    A pair of ids counts as often as it is linked anywhere. ``count_sum`` adds up the counts
    of a row's links, and ``n_best`` says how many of them have the highest count that their
    second id has with any first id, ties included.
    """
    kept = materialize(aligned)
    counts = kept.select("links").mapInArrow(_count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    table = counts.toArrow().sort_by("pair")
    pairs, times = (table[c].to_numpy() for c in ("pair", "times"))
    highest = np.zeros(1 << 16, np.int64)
    np.maximum.at(highest, pairs & 0xFFFF, times)
    best = times == highest[pairs & 0xFFFF]

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch["links"].to_pylist()
            at = np.searchsorted(pairs, np.frombuffer(b"".join(links), "<u4"))
            ends = np.cumsum([0, *(len(x) // 4 for x in links)])
            sums = [np.diff(np.append(0, np.cumsum(values[at]))[ends]) for values in (best.astype(np.int64), times)]
            rest = batch.drop_columns(["links"])
            yield pa.record_batch([*rest.columns, *map(pa.array, sums)], [*rest.schema.names, "n_best", "count_sum"])

    fields = [f for f in kept.schema.fields if f.name != "links"]
    return kept.mapInArrow(rate, StructType([*fields, StructField("n_best", LongType()), StructField("count_sum", LongType())]))
