"""Document fingerprints by SimHash, and search for fingerprints close to given ones.

The terms of a text are its pairs of neighbouring words. Each term votes for or against
every bit of a 128-bit fingerprint, by the bits of its hash and as often as it occurs;
the sign of the sum sets the bit. Alike texts have fingerprints that differ in few bits.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import chain, combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import words
from churnwise.operators.lineage import materialize

LANES = (1 << 32) | 1  # two counters of 32 bits share one sum
HALF_BITS = 64
# Pairs of texts that share four fifths of their five-word runs differed in 5 to 18 bits where
# this was measured, half of them in 11 or more.
RADIUS = 20
LEAST_BLOCK = 18
TASK_LOOKUPS = 1_000_000  # that one task looks up


def terms(hashes: Column) -> Column:
    """Hashes of the pairs of neighbouring words, from the hashes of the words; of the word
    alone if there is one. ``hashes`` must be a plain column: an expression would be worked
    out again at each use."""
    pairs = F.greatest(F.size(hashes) - 1, F.lit(0))
    both = F.zip_with(F.slice(hashes, F.lit(1), pairs), F.slice(hashes, F.lit(2), pairs), lambda a, b: F.xxhash64(a, b))
    return F.when(F.size(hashes) < 2, hashes).otherwise(both)


def _half(prefix: str) -> Column:
    """64 bits from the sums of one hash, two counters a sum."""
    bits = []
    for i in range(HALF_BITS // 2):
        total = F.col(f"{prefix}{i}")
        for place, count in ((i, total.bitwiseAND(0xFFFFFFFF)), (i + 32, F.shiftrightunsigned(total, 32))):
            bits.append(F.shiftleft((2 * count > F.col("n_terms")).cast("long"), place))
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
    return F.coalesce(bits[0], F.lit(0).cast("long"))


def simhash(texts: DataFrame, keys: Sequence[str], text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """``keys``, ``carry`` and the fingerprint as two integers ``high, low``.

    ``keys`` name a row; rows that share them count as one text. ``carry`` are numbers that
    hold for the whole text. A text without words has fingerprint zero.
    """
    hashed = texts.select(*keys, *carry, F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("hashes"))
    votes = hashed.select(*keys, *carry, F.explode_outer(terms(F.col("hashes"))).alias("a"))
    votes = votes.withColumn("b", F.when(F.col("a").isNotNull(), F.xxhash64("a")))
    sums = [F.sum(F.shiftright(h, i).bitwiseAND(LANES)).alias(f"{h}{i}") for h in "ab" for i in range(HALF_BITS // 2)]
    counted = votes.groupBy(*keys).agg(F.count("a").alias("n_terms"), *[F.max(c).alias(c) for c in carry], *sums)
    return counted.select(*keys, *carry, _half("a").alias("high"), _half("b").alias("low"))


def written(high: str, low: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.concat(*[F.lpad(F.lower(F.hex(c)), 16, "0") for c in (high, low)])


def distance(a: Sequence[str], b: Sequence[str]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in zip(a, b)), F.lit(0))


def compare_texts(rows: DataFrame, keys: Sequence[str], texts: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Fingerprints of several texts of each row, and how alike the first is to the others.

    ``keys`` name a row and ``texts`` its text columns; ``carry`` are numbers to keep. Returns
    both and, for each text, ``<text>_print`` in hexadecimal digits; for each but the first also
    ``near_<text>``: the share of bits, from 0 to 1, that its fingerprint has in common with the
    first one's. A missing text counts as an empty one. Where ``rows`` are already dealt by one
    of the keys, nothing is shuffled.
    """
    each = rows.select(*keys, *carry, F.posexplode(F.array(*texts)).alias("version", "text"))
    prints = simhash(each, [*keys, "version"], carry=carry)
    bits = [F.max(F.when(F.col("version") == i, F.col(half))).alias(f"{half}{i}") for i in range(len(texts)) for half in ("high", "low")]
    joined = prints.groupBy(*keys).agg(*[F.max(c).alias(c) for c in carry], *bits)
    alike = [(1 - distance(("high0", "low0"), (f"high{i}", f"low{i}")) / F.lit(2.0 * HALF_BITS)).alias(f"near_{t}") for i, t in enumerate(texts) if i]
    return joined.select(*keys, *carry, *[written(f"high{i}", f"low{i}").alias(f"{t}_print") for i, t in enumerate(texts)], *alike)


def _cut(radius: int) -> tuple[int, list[tuple[int, int]]]:
    """How many bits two blocks may differ in to meet, and the first and last bit of each block.

    If all blocks differed in more bits, the fingerprints would differ in over ``radius``.
    The reach is the least that leaves blocks long enough to tell fingerprints apart.
    """
    bits = 2 * HALF_BITS
    counts = ((reach, max(2, radius // (reach + 1) + 1)) for reach in range(radius + 1))
    reach, count = next((r, n) for r, n in counts if n == 2 or bits // n >= LEAST_BLOCK)
    return reach, [(bits * i // count, bits * (i + 1) // count - 1) for i in range(count)]


def _block(high: Column, low: Column, first: int, last: int) -> Column:
    """The bits ``first`` to ``last`` of a fingerprint, counted from the lowest one."""
    if first >= HALF_BITS:
        value = F.shiftrightunsigned(high, first - HALF_BITS)
    elif last < HALF_BITS:
        value = F.shiftrightunsigned(low, first)
    else:
        value = F.shiftrightunsigned(low, first).bitwiseOR(F.shiftleft(high, HALF_BITS - first))
    width = last - first + 1
    return value if width == HALF_BITS else value.bitwiseAND((1 << width) - 1)


def _flips(width: int, reach: int) -> Column:
    """All blocks of ``width`` bits with at most ``reach`` bits set."""
    sets = chain.from_iterable(combinations(range(width), n) for n in range(reach + 1))
    values = [sum(1 << bit for bit in bits) for bits in sets]
    return F.from_json(F.lit(json.dumps([v - (1 << 64) if v >> 63 else v for v in values])), "array<bigint>")


def fingerprints_within(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All fingerprints of ``prints`` within ``radius`` bits of one of ``queries``.

    Both hold ``high, low``. Returns each pair of different or equal fingerprints once:
    ``high, low, near_high, near_low, distance``. Equal ones are collapsed first. The bits
    are cut into blocks, and there is a table for each, led by that block. Fingerprints
    within the radius are alike in at least one block, so a query that looks up its own
    blocks and all those a few bits off finds them. ``queries`` should be the smaller side.
    """
    reach, blocks = _cut(radius)
    own, near = (F.col("high"), F.col("low")), (F.col("near_high"), F.col("near_low"))
    tables = F.array(*[F.struct(F.lit(i).alias("near_table"), _block(*near, *b).alias("near_block")) for i, b in enumerate(blocks)])
    found = prints.select(F.col("high").alias("near_high"), F.col("low").alias("near_low")).distinct().select(*near, F.inline(tables))

    def lookups(i: int, first: int, last: int) -> Column:
        return F.transform(_flips(last - first + 1, reach), lambda flip: F.struct(
            F.lit(i).alias("table"), _block(*own, first, last).bitwiseXOR(flip).alias("block")))

    # Lookups of one query are so alike that they compress to little, and Spark, which goes by
    # compressed size, would give a task more of them than fit in memory.
    width = sum(comb(last - first + 1, n) for first, last in blocks for n in range(reach + 1))
    parts = 1 + queries.count() * width // TASK_LOOKUPS
    asked = queries.select("high", "low").repartition(parts, "high", "low").distinct()
    looked = asked.select(*own, F.inline(F.flatten(F.array(*[lookups(i, *b) for i, b in enumerate(blocks)]))))
    looked, found = looked.repartition(parts, "table", "block"), found.repartition(parts, "near_table", "near_block")
    # A pair may meet in several tables and counts in the first of them.
    unlike = [a.bitwiseXOR(b) for a, b in zip(own, near)]
    first = F.coalesce(*[F.when(F.bit_count(_block(*unlike, *b)) <= reach, F.lit(i)) for i, b in enumerate(blocks)])
    apart = distance(("high", "low"), ("near_high", "near_low"))
    meet = (F.col("table") == F.col("near_table")) & (F.col("block") == F.col("near_block"))
    return looked.join(found, meet & (apart <= radius) & (F.col("table") == first)).select(*own, *near, apart.alias("distance"))


def similar_documents(docs: DataFrame, every: int = 100, radius: int = RADIUS) -> DataFrame:
    """For each document whose id is divisible by ``every``, the classes of documents with
    a fingerprint within ``radius`` bits: ``doc_id, distance, first_doc_id, documents``,
    where a class are the documents of one fingerprint. Its own class is among them. Different
    texts that share a doc_id have a fingerprint each; repeated rows count once."""
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), "text").dropDuplicates(["doc_id", "row"])
    prints = simhash(texts, ["doc_id", "row"]).transform(materialize)
    queries = prints.filter(F.col("doc_id") % every == 0)
    classes = prints.groupBy(F.col("high").alias("near_high"), F.col("low").alias("near_low")).agg(
        F.min("doc_id").alias("first_doc_id"), F.count("*").alias("documents"))
    near = fingerprints_within(queries, prints, radius).join(classes, ["near_high", "near_low"])
    return queries.join(near, ["high", "low"]).select("doc_id", "distance", "first_doc_id", "documents")
