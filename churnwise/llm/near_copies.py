"""Near-duplicate documents by SimHash and exact comparison of fingerprints.

Each text gets a 64-bit SimHash of its word shingles. Texts whose fingerprints differ in
at most ``radius`` bits are linked, and linked texts form groups. The comparison is exact:

* equal fingerprints are collapsed first, so copies cost one comparison, not one a pair;
* fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` blocks of
  bits, so only fingerprints that share a block value meet;
* inside such a cell, fingerprints are ordered by their number of set bits and cut into
  tiles. Two tiles meet only if their bit counts lie within ``radius`` of each other. Hot
  cells spread over many tasks this way, and no task holds more than two tiles.

The links of all cells are joined into groups by repeated joins on Spark; neither links
nor fingerprints reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.lineage import materialize

BITS = 64
TILE = 4096


def simhash(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the shingles' XXH64 values
    have it. ASCII letters are lower-cased; a text with fewer words than ``shingle`` is one
    shingle, and one without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the integers ``carry`` and ``fingerprint`` (a signed 64-bit integer) of every row."""
    keys = ["doc_id", *carry]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.record_batch([*[batch[k] for k in keys], pa.array(prints.view(np.int64))], [*keys, "fingerprint"])

    texts = docs.select(*[F.col(k).cast("long") for k in keys], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, ", ".join(f"{k} long" for k in [*keys, "fingerprint"]))


def linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the index of the first value of its group. ``values`` ascend by
    their number of set bits, so those too far off by that number are skipped."""
    ones = np.bitwise_count(values).astype(np.int64)
    head, left = np.arange(len(values)), np.arange(len(values))
    while left.size:
        first, front, left = left[0], left[:1], left[1:]
        while front.size and left.size:
            some, front = front[:256], front[256:]
            low, high = np.searchsorted(ones[left], [ones[some].min() - radius, ones[some].max() + radius + 1])
            near = np.zeros(left.size, bool)
            apart = np.bitwise_count(values[left[low:high], None] ^ values[None, some])
            near[low:high] = (apart <= radius).any(axis=1)
            head[left[near]] = first
            front, left = np.concatenate([front, left[near]]), left[~near]
            front.sort()
    return head


def _links(radius: int):
    """Reads cells in order, one after the other, and returns each linked fingerprint with
    the first one of its group in the cell."""

    def cell(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.unique(prints.view(np.uint64))
        values = values[np.argsort(np.bitwise_count(values), kind="stable")]
        head = linked(values, radius)
        rest = head != np.arange(len(head))
        return values[rest].view(np.int64), values[head[rest]].view(np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                new = np.column_stack([batch[c].to_numpy() for c in ("block", "value", "low", "high")])
                keys, prints = np.concatenate([keys, new]), np.concatenate([prints, batch["fingerprint"].to_numpy()])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            ends = [*cuts, len(keys)] if batch is None else [*cuts]
            found = [cell(prints[a:b]) for a, b in zip([0, *ends], ends) if b - a > 1]
            done = ends[-1] if ends else 0
            keys, prints = keys[done:], prints[done:]
            if found:
                a, b = map(np.concatenate, zip(*found))
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``radius`` bits of each other,
    directly or through others. ``prints`` has distinct values in ``fingerprint``."""
    width = -(-BITS // (radius + 1))
    blocks = F.array(*[
        F.struct(F.lit(i).cast("long").alias("block"),
                 F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1).alias("value"))
        for i in range(radius + 1)
    ])
    cells = (
        prints.select("fingerprint", F.inline(blocks))
        .withColumn("ones", F.bit_count("fingerprint").cast("long"))
    )
    cell = Window.partitionBy("block", "value")
    by_ones = cell.orderBy("ones")
    before = F.count("*").over(by_ones.rangeBetween(Window.unboundedPreceding, -radius - 1))
    upto = F.count("*").over(by_ones.rangeBetween(Window.unboundedPreceding, radius))
    own = F.row_number().over(cell.orderBy("ones", "fingerprint"))
    tiles = (
        cells.select("*", F.count("*").over(cell).alias("size"), own.alias("n"), before.alias("before"), upto.alias("upto"))
        .filter("size > 1")
        .select("fingerprint", "block", "value", F.expr(f"(n - 1) div {tile}").alias("own"),
                F.explode(F.expr(f"sequence(before div {tile}, (upto - 1) div {tile})")).alias("other"))
        .select("block", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    keys = ["block", "value", "low", "high"]
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(radius), "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node of the connected group, for each node of ``edges``
    (``a, b``) but the smallest ones.

    Every node in turn ties its larger neighbours, then its smaller ones, to the smallest
    node it knows, until each group is a star around its smallest node. Each turn is a few
    joins; the number of turns grows with the logarithm of a group's size.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges = edges.transform(materialize)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(low, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = small.union(low).distinct().transform(materialize)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now


def _rooted(prints: DataFrame, first: Column, radius: int) -> DataFrame:
    """``fingerprint, first, root`` of each fingerprint: an aggregate of its rows, and the
    fingerprint that stands for its group."""
    distinct = prints.groupBy("fingerprint").agg(first.alias("first"))
    roots = components(links(distinct, radius))
    return distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest doc_id of its group.

    Texts without words share fingerprint zero and are linked like any other. A row
    without a doc_id belongs to its group but never names it; ``component_id`` is NULL
    where no member has a doc_id. Repeated rows are returned as often as they come.
    """
    prints = fingerprints(docs, shingle).transform(materialize)
    joined = _rooted(prints, F.min("doc_id"), radius)
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest
    doc_id, once. Different texts may share a doc_id: each group keeps a text of its own.
    Rows without a doc_id cannot be told apart and all stay."""
    hashed = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = fingerprints(hashed, shingle, ["text_hash"]).transform(materialize)
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    kept = _rooted(prints, F.min(row), radius).groupBy("root").agg(F.min("first").alias("first")).filter("first is not null")
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    one = hashed.drop("text").join(kept, (F.col("doc_id") == F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
    return one.dropDuplicates(["doc_id", "text_hash"]).select("row.*").unionByName(docs.filter(F.col("doc_id").isNull()))
