"""Removal of word sequences that occur more than once in the corpus.

Reference blocks are the non-overlapping blocks of ``block`` words of every document, and
they are found again through anchors:

1. The rolling window of ``block`` words at every position probes the index of reference
   blocks. Any passage of ``window`` words holds a whole reference block, so two equal
   passages always give a hit.
2. Around the hits, whole passages of ``window`` words are compared by a 64-bit hash of
   their words. Neighbouring equal passages together are the maximal repeats.
3. Every word of such a passage goes, wherever it stands.

Equal probes and equal passages of one task are settled there, and one of them is sent on,
so a passage that a third of all documents share does not pile up in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.recurring import (
    FREQUENT, Frequent, among, beside_documents, by_known, by_part, chunks, deal, each, groups, home, keyed_documents, marked, mix_bits,
    rolling, unpack, word_hashes,
)

PROBES = "part int, rows binary, keys binary, known boolean"
HITS = "part int, rows binary, keys binary"
PASSAGES = "part int, rows binary, keys binary, places binary, known boolean"
FOUND = "part int, rows binary, places binary"


def _whole(owner: np.ndarray, length: int) -> np.ndarray:
    """Which windows of ``length`` words lie in one text."""
    return owner[: len(owner) - length + 1] == owner[length - 1:]


def _starts(owner: np.ndarray) -> np.ndarray:
    """Each word's place in its text."""
    return np.arange(len(owner)) - np.searchsorted(owner, owner)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    A word goes if it is in a passage of ``window`` words that also starts anywhere else,
    in the same document or another, as the texts were given. ``kept`` has the other words
    with a space between. Repeated rows are copies of each other and lose the same words.
    """
    block = (window + 1) // 2
    texts, parts = keyed_documents(docs)

    def keys_of(hashes: np.ndarray) -> np.ndarray:
        return mix_bits(rolling(hashes, block))

    def probing():
        frequent = Frequent()

        def probe(words: list[bytes], others: dict) -> pa.Table:
            hashes, owner = word_hashes(words)
            if len(owner) < window:
                return marked(*[deal(np.zeros(0, int), {"rows": owner, "keys": owner})] * 2)
            enough = np.bincount(owner, minlength=len(words))[owner] >= window
            at = np.flatnonzero(_whole(owner, block) & enough[: len(owner) - block + 1])
            keys, rows = keys_of(hashes)[at], others["row"][owner[at]]
            old = frequent.have(keys)
            # Keys that come twice here are settled here; one of them goes on for the others.
            order, heads, sizes = groups(keys)
            indexed = np.logical_or.reduceat((_starts(owner)[at] % block == 0)[order], heads) if len(keys) else heads
            any_reference = np.zeros(len(keys), bool)
            any_reference[order] = np.repeat(indexed, sizes)
            packed = (keys >> np.uint64(32)).astype(np.uint32) & ~np.uint32(1) | any_reference
            send = np.sort(order[heads])
            send = send[~old[send]]
            here = old.copy()
            here[order] |= np.repeat((sizes > 1) & indexed, sizes)
            frequent.add(keys[order[heads[(sizes >= FREQUENT) & indexed]]])
            return marked(deal((keys[send] % np.uint64(parts)).astype(np.int64), {"rows": rows[send], "keys": packed[send]}),
                          deal(home(rows[here], parts), {"rows": rows[here], "keys": packed[here]}))

        return probe

    def match(table: pa.Table) -> pa.Table:
        known, fresh = by_known(table)
        rows, keys = unpack(fresh, "rows", np.int64), unpack(fresh, "keys", np.uint32)
        order = np.argsort(keys)
        value = keys[order] >> np.uint32(1)
        group = np.cumsum(np.diff(value, prepend=value[:1]) != 0)
        hit = (np.bincount(group)[group] > 1) & np.bincount(group, keys[order] & np.uint32(1)).astype(bool)[group] if len(keys) else np.zeros(0, bool)
        hits = np.sort(order[hit])
        return pa.concat_tables([deal(home(rows[hits], parts), {"rows": rows[hits], "keys": keys[hits]}), known])

    def passages(table: pa.Table, hits: pa.Table) -> pa.Table:
        hit_rows, hit_keys, out = unpack(hits, "rows", np.int64), unpack(hits, "keys", np.uint32) >> np.uint32(1), []
        for words, others in chunks(table) if len(hit_rows) else ():
            hashes, owner = word_hashes(words)
            if len(owner) < window:
                continue
            near = np.isin(others["row"], hit_rows)[owner[: len(owner) - block + 1]] & _whole(owner, block)
            at = np.flatnonzero(near)
            at = at[among(others["row"][owner[at]], (keys_of(hashes)[at] >> np.uint64(33)).astype(np.uint32), hit_rows, hit_keys)]
            # A passage holds the block at ``at`` if it starts up to window - block words earlier.
            edge = np.bincount(np.maximum(at - (window - block), 0), minlength=len(owner) + 1) - np.bincount(at + 1, minlength=len(owner) + 1)
            start = np.flatnonzero((np.cumsum(edge)[: len(owner) - window + 1] > 0) & _whole(owner, window))
            out.append((others["row"][owner[start]], mix_bits(rolling(hashes, window)[start]), _starts(owner)[start].astype(np.uint32)))
        rows, keys, places = map(np.concatenate, zip(*out)) if out else (np.zeros(0, t) for t in (np.int64, np.uint64, np.uint32))
        order, heads, sizes = groups(keys)
        send, here = np.sort(order[heads]), np.sort(order[np.repeat(sizes > 1, sizes)])
        return marked(*[deal(where, {"rows": rows[at], "keys": keys[at], "places": places[at]}) for where, at in (
            ((keys[send] % np.uint64(parts)).astype(np.int64), send), (home(rows[here], parts), here))])

    def repeats(table: pa.Table) -> pa.Table:
        known, fresh = by_known(table)
        rows, keys, places = unpack(fresh, "rows", np.int64), unpack(fresh, "keys", np.uint64), unpack(fresh, "places", np.uint32)
        order, _, sizes = groups(keys)
        twice = np.sort(order[np.repeat(sizes > 1, sizes)])
        return pa.concat_tables([deal(home(rows[twice], parts), {"rows": rows[twice], "places": places[twice]}), known.drop_columns(["keys"])])

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        rows, places = unpack(found, "rows", np.int64), unpack(found, "places", np.uint32)
        order = np.argsort(rows, kind="stable")
        rows, places = rows[order], places[order].astype(np.int64)
        bounds = [np.searchsorted(rows, table["row"].to_numpy(), side) for side in ("left", "right")]
        kept, totals, removed = [], [], []
        for text, a, b in zip(table["text"], *bounds):
            words = text.as_py().split()
            gone = np.zeros(len(words) + 1, np.int64)
            if a < b:
                starts = np.unique(places[a:b])
                gone[starts] += 1
                np.subtract.at(gone, starts + window, 1)
                gone = np.cumsum(gone)
                kept.append(b" ".join([w for w, g in zip(words, gone) if not g]))
            else:
                kept.append(b" ".join(words))
            totals.append(len(words))
            removed.append(int((gone > 0).sum()))
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    probes = texts.select("row", "text").mapInArrow(lambda batches: each(batches, probing()), PROBES)
    hits = by_part(probes, match, HITS)
    found = by_part(beside_documents(texts, hits, passages, PASSAGES), repeats, FOUND)
    cleaned = beside_documents(texts, found, cut, "doc_id long, n_words long, n_removed long, kept binary")
    return cleaned.withColumn("kept", cleaned["kept"].cast("string"))
