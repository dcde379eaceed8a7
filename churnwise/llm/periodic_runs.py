"""Search for stretches of text that repeat with a period, such as looping output.

A run is a stretch of consecutive words in which words one period apart are equal, over at
least three periods, and which no neighbouring word extends. To find the period:

- For each scale, a band of periods, every sequence of words a little longer than the band
  has a hash, and the least hash of each window of places is a minimizer. Inside a run these
  minima come again one period on, so two neighbouring equal minimizers are a seed.
- A seed's distance is tried out word by word in both directions.
- Periods below the smallest band are too short for windows. They are looked for directly,
  by comparing the text with itself a few words on.

Scales grow by half, so a text needs a number of them that grows with the logarithm of its
length. Every text is worked on whole, in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.recurring import chunks, mix_bits, rolling, word_hashes

LEAST_WORDS, LEAST_PERIODS = 24, 3
SHORTEST_BAND = 8


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Least of every ``size`` neighbouring values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of at least ``least`` true values."""
    if len(same) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    full = _least(same.view(np.uint8), least)
    turns = np.flatnonzero(np.diff(full, prepend=0, append=0))
    return turns[::2], turns[1::2] + least - 1


def _seeds(words: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and distance of neighbouring equal minimizers ``low`` to ``high - 1`` words apart.

    The hashed sequences are at least as long as every period of the band, so inside a run an
    equal one does not come before a whole period; window and sequence fit into two periods.
    """
    length, window = high - 1, 2 * low - high + 2
    hashes = mix_bits(rolling(words, length))
    if len(hashes) < window:
        return hashes[:0].astype(np.int64), hashes[:0].astype(np.int64)
    # A place is a minimizer if the largest of the minima of its windows is its own hash.
    edge = np.zeros(window - 1, np.uint64)
    top = ~_least(~np.concatenate([edge, _least(hashes, window), edge]), window)
    at = np.flatnonzero(top == hashes)
    at = at[np.argsort(hashes[at], kind="stable")]
    first, second = at[:-1], at[1:]
    apart = second - first
    seed = (hashes[first] == hashes[second]) & (text[first] == text[second]) & (apart >= low) & (apart < high)
    return first[seed], apart[seed]


def _reach(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """First and last place, the latter exclusive, around ``at`` from which on words equal
    those a period later without a break."""

    def equal_until(place: int, step: int) -> int:
        block = 64
        while True:
            if step > 0:
                stop = min(place + block, len(words) - period)
                unlike = words[place:stop] != words[place + period: stop + period]
            else:
                stop = max(place - block, 0)
                unlike = (words[stop:place] != words[stop + period: place + period])[::-1]
            if unlike.any():
                return place + step * int(unlike.argmax())
            if stop in (0, len(words) - period):
                return stop
            place, block = stop, 2 * block

    return equal_until(at, -1), equal_until(at, 1)


def _has_shorter_period(words: np.ndarray, start: int, end: int, period: int) -> bool:
    """Whether a run also repeats with a period that divides ``period``."""
    divisors = {d for f in range(1, int(period**0.5) + 1) if period % f == 0 for d in (f, period // f) if d < period}
    return any((words[start: end - d] == words[start + d: end]).all() for d in divisors)


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """``start, length, period`` of all runs, by start and period.

    ``words`` has equal values for equal words. Texts follow each other in it, each followed by
    a value that occurs once, so no run leaves its text; ``text`` has the number of each place's text.
    """
    found = []

    def add(start: int, end: int, period: int) -> None:
        """A stretch of places whose words come again a period later."""
        end += period
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period) and not _has_shorter_period(words, start, end, period):
            found.append((start, end - start, period))

    for period in range(1, SHORTEST_BAND):
        for start, end in zip(*_stretches(words[:-period] == words[period:], LEAST_WORDS - period)):
            add(int(start), int(end), period)
    sizes, low = np.bincount(text), SHORTEST_BAND
    while LEAST_PERIODS * low < sizes.max(initial=0):
        high = low + low // 2
        places = np.flatnonzero(sizes[text] > LEAST_PERIODS * low)
        at, periods = _seeds(words[places], text[places], low, high)
        at, done = places[at], (0, 0)
        for i in np.lexsort([at, periods]):
            if (periods[i], at[i]) >= done:
                start, end = _reach(words, int(at[i]), int(periods[i]))
                add(start, end, int(periods[i]))
                done = (periods[i], end)
        low = high
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every row of ``docs`` (``doc_id, text``).

    ``runs`` has ``start, length, period`` of each run in words, from 0, by start and period.
    ``collapsed`` has the words with a space between, without those that a run contains after
    its first period. A missing or empty text has no words and no runs.
    """
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, others in chunks(batch):
                hashes, owner = word_hashes(texts)
                counts = np.bincount(owner, minlength=len(texts))
                ends = np.cumsum(counts + 1)
                words = np.arange(ends[-1]).astype(np.uint64)
                words[np.arange(len(owner)) + owner] = hashes
                text = np.repeat(np.arange(len(texts)), counts + 1)
                runs = find_runs(words, text)
                start, length, period = runs.T
                gone = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
                gone = np.cumsum(gone) > 0
                kept = []
                for begin, end, data in zip(ends - counts - 1, ends - 1, texts):
                    drop = gone[begin:end]
                    kept.append(b" ".join([w for w, d in zip(data.split(), drop) if not d] if drop.any() else data.split()))
                of = text[start]
                fields = [pa.array(start - (ends - counts - 1)[of]), pa.array(length), pa.array(period)]
                lists = pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32),
                                                 pa.StructArray.from_arrays(fields, fields=list(run_type)))
                yield pa.record_batch([pa.array(others["doc_id"], pa.int64()), pa.array(counts), lists, pa.array(kept, pa.binary()).cast(pa.string())],
                                      ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(answer, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
