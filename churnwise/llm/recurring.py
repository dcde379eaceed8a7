"""Shared steps of the searches for text that occurs more than once.

Keys of all documents are dealt to parts by value, so equal keys meet, and answers are
dealt back by document. Both travel as packed arrays, a few rows for each task, which
costs far less than a row for each key. The number of parts grows with the documents and
their bytes, so what a task holds does not.

A key that very many documents have would still fill its part. So keys that meet in a task
are settled there and only one of them is sent on, and a key that is frequent in a task is
sent once by it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 4096
BYTES_PER_PART = 1 << 24
FREQUENT = 4  # times a key comes in one chunk of texts
CHUNK_BYTES = 1 << 21

# A random odd number for each byte value, and the base of the rolling hashes.
_VALUES = np.random.default_rng(1).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def keyed_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, row, part, text``: ``row`` is a hash of doc_id and text, ``text`` is in
    bytes, and ``part`` deals documents to parts. Also the number of parts."""
    text = F.coalesce("text", F.lit(""))
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    parts = 1 + max(rows // ROWS_PER_PART, (size or 0) // BYTES_PER_PART)
    row = F.xxhash64(F.col("doc_id").cast("long"), text)
    rows = docs.select(F.col("doc_id").cast("long"), row.alias("row"), F.pmod(row, F.lit(parts)).cast("int").alias("part"),
                       text.cast("binary").alias("text"))
    return rows, parts


def chunks(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[list[bytes], dict[str, np.ndarray]]]:
    """Texts of a table in chunks of bounded size (one text at least), with the other columns."""
    texts = table["text"].to_pylist()
    sizes = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
    others = {c: np.asarray(table[c].to_pylist() if table[c].null_count else table[c].to_numpy()) for c in table.schema.names if c != "text"}
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield texts[a:b], {c: v[a:b] for c, v in others.items()}


def mix_bits(h: np.ndarray) -> np.ndarray:
    """Spreads what differs over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` neighbouring values."""
    if len(values) < length:
        return values[:0]
    total, done, block, size = None, 0, values, 1
    while True:
        if length & size:
            rest = block[done:]
            total = rest if total is None else total[: len(rest)] * _power(size) + rest[: len(total)]
            done += size
        if done == length:
            return total[: len(values) - length + 1]
        block, size = block[:-size] * _power(size) + block[size:], 2 * size


def byte_values(raw: np.ndarray) -> np.ndarray:
    return _VALUES[raw]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word of some texts."""
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(sizes.max(), _BASE, np.uint64))
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    hashes = mix_bits(np.add.reduceat(_VALUES[raw[~gap]] * powers[place], first))
    return hashes, np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts - 1, "right")


class Frequent:
    """Keys that one task has found to be shared, frequent ones, which it has sent on once."""

    def __init__(self) -> None:
        self.keys = np.zeros(0, np.uint64)

    def have(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def add(self, keys: np.ndarray) -> None:
        if len(keys):
            self.keys = np.union1d(self.keys, keys)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that brings equal keys together, the first place of each group, and its size."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else order
    return order, heads, np.diff(np.append(heads, len(keys)))


def marked(sent: pa.Table, settled: pa.Table) -> pa.Table:
    """Both tables with ``known``: whether a row needs no answer any more."""
    return pa.concat_tables([t.append_column("known", pa.array([k] * t.num_rows, pa.bool_())) for t, k in ((sent, False), (settled, True))])


def by_known(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The settled rows, without their mark, and the others."""
    known, fresh = (table.filter(pa.compute.equal(table["known"], k)) for k in (True, False))
    return known.drop_columns(["known"]), fresh


def deal(parts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each part, with its items of every column packed in order."""
    order = np.argsort(parts, kind="stable")
    ordered = parts[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1)) if len(ordered) else ordered
    data = {"part": pa.array(ordered[starts].astype(np.int32))}
    for name, values in columns.items():
        data[name] = pa.array([v.tobytes() for v in np.split(values[order], starts[1:])] if len(starts) else [], pa.binary())
    return pa.table(data)


def unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def home(rows: np.ndarray, parts: int) -> np.ndarray:
    """The part of documents, as ``keyed_documents`` deals them."""
    return np.mod(rows, parts)


def by_part(table: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    return table.groupBy("part").applyInArrow(answer, schema)


def beside_documents(docs: DataFrame, found: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Documents of each part together with what was found for them."""
    return docs.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(answer, schema)


def each(batches: Iterable[pa.RecordBatch], answer: Callable[[list[bytes], dict], pa.Table]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, others in chunks(batch):
            yield from answer(texts, others).to_batches()


def among(rows: np.ndarray, keys: np.ndarray, known_rows: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Whether each pair of row and 32-bit key is among the known pairs."""
    return np.isin(_pair(rows, keys), _pair(known_rows, known_keys))


def _pair(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix_bits(rows.astype(np.uint64)) ^ keys.astype(np.uint64) * np.uint64(_BASE)
