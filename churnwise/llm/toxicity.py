"""Toxicity scores from a subword-bag model.

Every character n-gram of a word has an embedding. A passage is the average of its
n-grams' embeddings, and a linear softmax on that average gives the probability that the
passage is toxic. Embeddings and softmax are trained together. A misspelt word shares most
n-grams with the right spelling, so it is recognised without having been seen.

A document scores as its most toxic passage, so that one insult in a long text counts.
Training ends by the same rule: a document's label is taught to its top passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5, 6)
SLOTS_LOG2 = 18
PASSAGE_WORDS = 32
CHUNK_BYTES = 1 << 20

# Letters in lower case, digits and bytes of longer characters stay; all else parts words.
_FOLD = np.full(256, 32, np.uint8)
for _code in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _FOLD[_code] = _code
_FOLD[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class Passages:
    """The n-grams of some texts and the passages that they lie in."""

    grams: list[tuple[np.ndarray, np.ndarray]]  # for each length: slots, passages
    sizes: np.ndarray  # n-grams of each passage
    owner: np.ndarray  # each passage's text, ascending

    def mean(self, weights: np.ndarray) -> np.ndarray:
        """Average weight of each passage's n-grams."""
        total = np.zeros(len(self.sizes))
        for slots, at in self.grams:
            total += np.bincount(at, weights[slots], len(total))
        return total / self.sizes

    def pull(self, values: np.ndarray) -> np.ndarray:
        """Sum for each slot of the passages' values, shared among their n-grams."""
        each = values / self.sizes
        total = np.zeros(1 << SLOTS_LOG2)
        for slots, at in self.grams:
            total += np.bincount(slots, each[at], len(total))
        return total.astype(np.float32)


def passages(texts: list[bytes]) -> Passages:
    raw = _FOLD[np.frombuffer(b" " + b" ".join(texts) + b"   ", np.uint8)]
    gap = raw == 32
    begins = np.flatnonzero(gap[:-1] & ~gap[1:])  # the gap before each word
    first = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    owner = np.searchsorted(first, begins, "right") - 1
    cut = (np.arange(len(begins)) - np.searchsorted(owner, owner)) % PASSAGE_WORDS == 0
    passage = np.zeros(len(raw), np.int32)
    passage[begins[cut][1:]] = 1
    np.cumsum(passage, out=passage)
    grams, mixed, inner = [], raw.astype(np.uint32), gap[:0]
    for n in range(2, GRAMS[-1] + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193)
        mixed += raw[n - 1:]
        if n == 3:
            inner = gap[1:-1].copy()
        elif n > 3:
            inner = inner[:-1] | gap[n - 2:-1]
        if n in GRAMS:
            at = np.flatnonzero(~inner)
            h = mixed[at]
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x85EBCA6B)
            grams.append((h >> np.uint32(32 - SLOTS_LOG2), passage[at]))
    count = int(cut.sum())
    sizes = sum(np.bincount(at, minlength=count) for _, at in grams)[:count]
    return Passages(grams if count else [], np.maximum(sizes, 1), owner[cut])


@dataclass(frozen=True)
class ToxicityModel:
    """Each n-gram slot's share in the log-odds, and the log-odds without any n-gram."""

    weights: np.ndarray
    bias: float

    def odds(self, p: Passages) -> np.ndarray:
        return self.bias + p.mean(self.weights)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each text's most toxic passage."""
        top = np.full(len(texts), -np.inf)
        p = passages(texts)
        np.maximum.at(top, p.owner, self.odds(p))
        top[np.isinf(top)] = self.bias
        return 1 / (1 + np.exp(-np.clip(top, -30, 30)))


def train(texts: list[bytes], toxic: np.ndarray, weight: np.ndarray, size: int = 4, steps: int = 120,
          rate: float = 0.05, batch: int = 192, shrink: float = 1e-5, seed: int = 3) -> ToxicityModel:
    """Fit embeddings and softmax by Adam steps on small random batches of texts. A text's loss
    counts ``weight`` times; ``shrink`` is the penalty on squared embeddings. The two
    softmax outputs enter only through their difference."""
    slots = 1 << SLOTS_LOG2
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (slots, size)).astype(np.float32)
    output = random.normal(0, 1, size).astype(np.float32)
    share = float(np.average(toxic, weights=weight)) if len(toxic) else 0.0
    bias = float(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(slots, np.float32), bias)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (embeddings, output)]
    for step in range(1, steps + 1):
        rows = random.choice(len(texts), min(batch, len(texts)), replace=False)
        p = passages([texts[i] for i in rows])
        odds = ToxicityModel(embeddings @ output, bias).odds(p)
        # At first every passage learns its text's label, so that common insults stand out;
        # then only the top passage of each text does.
        taught = 1 / np.bincount(p.owner, minlength=len(rows)).clip(1)[p.owner]
        if step > 0.4 * steps:
            by_text = np.lexsort([-odds, p.owner])
            taught = np.zeros(len(odds))
            taught[by_text[np.diff(p.owner[by_text], prepend=-1) > 0]] = 1
        error = (1 / (1 + np.exp(-odds)) - toxic[rows][p.owner]) * taught * weight[rows][p.owner] / len(rows)
        pull = p.pull(error)
        slopes = (np.outer(pull, output) + shrink * embeddings, pull @ embeddings)
        bias -= rate * float(error.sum())
        for value, slope, (mean, square) in zip((embeddings, output), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel((embeddings @ output).astype(np.float32), bias)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> ToxicityModel:
    """Train on labelled documents (``labels``: ``doc_id, toxic``) that are not held out.

    At most ``max_rows`` are used, half of them toxic where there are enough; which ones,
    a hash of the doc_id decides. Weights restore the true share of toxic documents.
    """
    known = labels.filter(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    half = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for k in (0, 1)]
    chosen = F.broadcast(half[0].union(half[1]))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(chosen, "doc_id")
    rows = rows.select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    toxic = rows["toxic"].to_numpy()
    kept = np.bincount(toxic, minlength=2)
    weight = np.array([total.get(k, 0) / max(kept[k], 1) for k in (0, 1)])[toxic] / max(sum(total.values()), 1) * len(toxic)
    return train(rows["text"].to_pylist(), toxic, weight)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs`` (``doc_id, text``).

    ``score`` lies between 0 and 1; a text without words gets the score of no evidence.
    ``predicted`` is 1 where it reaches ``threshold``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            ends = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
            scores = np.concatenate([model.score(texts[a:b]) for a, b in zip(cuts, cuts[1:])])
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(scores)], ["doc_id", "held_out", "score"])

    texts = docs.select("doc_id", held_out().alias("held_out"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
