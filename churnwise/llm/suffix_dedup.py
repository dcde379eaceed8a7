"""Removal of passages that an earlier document already has, by sorted suffixes.

Equal passages of ``depth`` bytes stand next to each other in a sorted list of suffixes.
To sort in many tasks, text is dealt by content, so that equal passages meet:

1. Each passage is named by the least hash among its short substrings. Equal passages
   have equal names, and about 16 neighbouring passages share one.
2. Names that only one document has are dropped. A name that documents of one task share is
   settled there and sent on once. Only text around shared names moves on, a stretch of neighbouring passages at a time. Within a task, a stretch that a smaller
   doc_id also has is settled at once and not sent.
3. Each part sorts the suffixes of its stretches in two stages. Those smaller than their
   successor are sorted directly; the rest follow from them in one scan over the buckets
   of first bytes. Common prefixes of neighbours show the equal passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.recurring import (
    FREQUENT, Frequent, among, beside_documents, by_known, by_part, byte_values, chunks, deal, each, groups, home, keyed_documents, marked,
    mix_bits, rolling, unpack,
)

SHORT = 20
SORT_PARTS = 4  # parts of the sorting step for each part of the documents
NAMES = "part int, rows binary, keys binary, known boolean"
SHARED = "part int, rows binary, keys binary"
STRETCHES = "part int, rows binary, docs binary, places binary, sizes binary, bytes binary, known boolean"
FOUND = "part int, rows binary, places binary, sizes binary"


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` places of a byte string in the order of its suffixes, as far as the
    first ``depth`` bytes tell. ``wanted`` marks places at least ``depth`` bytes before the end."""
    size = len(text)
    turn = np.where(text[:-1] != text[1:], np.arange(size - 1), size - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    falls = np.append(text[turn] > text[np.minimum(turn + 1, size - 1)], False)  # larger than the successor
    # What a falling suffix follows from must be sorted too, down to the next rising one.
    rising = np.minimum.accumulate(np.where(falls, size - 1, np.arange(size))[::-1])[::-1]
    ends = np.flatnonzero(wanted & falls & ~np.append(wanted[1:], False))
    edge = np.bincount(ends, minlength=size + 1) - np.bincount(rising[ends] + 1, minlength=size + 1)
    used = wanted | (np.cumsum(edge[:size]) > 0)

    direct = np.flatnonzero(used & ~falls)
    padded = np.append(text, np.zeros(depth, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"V{depth}").ravel(), kind="stable")]
    direct = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    follows = used & falls
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for first in range(256):
        front = np.concatenate([direct[first][:0], *induced[first]])
        bucket = [front]
        while len(front):  # runs of one byte
            front = front[front > 0] - 1
            front = front[follows[front] & (text[front] == first)]
            bucket.append(front)
        order.append(np.concatenate([*bucket, direct[first]]))
        before = order[-1][order[-1] > 0] - 1
        before = before[follows[before] & (text[before] > first)]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            heads = np.flatnonzero(np.diff(text[before].astype(int), prepend=-1))
            for head, group in zip(text[before[heads]], np.split(before, heads[1:])):
                induced[head].append(group)
    order = np.concatenate(order)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix, up to ``depth``, of each suffix and the one before."""
    view, out = np.lib.stride_tricks.sliding_window_view(text, depth), np.zeros(len(order), np.int64)
    for a in range(1, len(order), 1 << 18):
        rows = view[order[a - 1: a + (1 << 18)]]
        unlike = rows[1:] != rows[:-1]
        out[a: a + len(unlike)] = np.where(unlike.any(axis=1), unlike.argmax(axis=1), depth)
    return out


def remove_earlier_passages(docs: DataFrame, depth: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    A byte goes if it is covered by a string of ``depth`` bytes that also starts in a
    document with a smaller doc_id, as the texts were given. ``kept`` has the other bytes
    and ``n_spans`` counts the gaps. Rows that share a doc_id are not earlier than each
    other. A row without a doc_id has no place in the order: it stays whole and removes
    nothing.
    """
    texts, parts = keyed_documents(docs)
    reach = depth - SHORT + 1

    def names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All bytes; for each run of passages with one name its start, end and name."""
        raw = np.frombuffer(b"".join(texts), np.uint8)
        least = mix_bits(rolling(byte_values(raw), SHORT))
        span = 1
        while 2 * span <= reach:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < reach:
            least = np.minimum(least[: len(least) - (reach - span)], least[reach - span:])
        sizes = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        if len(raw) < depth:
            return raw, owner, owner[:0], least[:0]
        valid = owner[: len(raw) - depth + 1] == owner[depth - 1:]
        new = valid.copy()
        new[1:] &= (least[1:] != least[:-1]) | (owner[1: len(valid)] != owner[: len(valid) - 1]) | ~valid[:-1]
        starts = np.flatnonzero(new)
        last = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
        return raw, owner, np.column_stack([starts, last + 1]), mix_bits(least[starts])

    def naming():
        frequent = Frequent()

        def name_all(texts: list[bytes], others: dict) -> pa.Table:
            _, owner, runs, keys = names(texts)
            rows, short = others["row"][owner[runs[:, 0]]] if len(runs) else np.zeros(0, np.int64), (keys >> np.uint64(32)).astype(np.uint32)
            here = frequent.have(keys)
            order, heads, sizes = groups(keys)
            send = np.sort(order[heads])
            send = send[~here[send]]
            if len(keys):
                shared = np.minimum.reduceat(rows[order], heads) != np.maximum.reduceat(rows[order], heads)
                here[order] |= np.repeat(shared, sizes)
                frequent.add(keys[order[heads[shared & (sizes >= FREQUENT)]]])
            return marked(deal((keys[send] % np.uint64(parts)).astype(np.int64), {"rows": rows[send], "keys": short[send]}),
                          deal(home(rows[here], parts), {"rows": rows[here], "keys": short[here]}))

        return name_all

    def share(table: pa.Table) -> pa.Table:
        known, fresh = by_known(table)
        rows, keys = unpack(fresh, "rows", np.int64), unpack(fresh, "keys", np.uint32)
        if not len(keys):
            return known
        order = np.argsort(keys)
        heads = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
        low, high = (f.reduceat(rows[order], heads) for f in (np.minimum, np.maximum))
        shared = np.sort(order[np.repeat(low != high, np.diff(np.append(heads, len(keys))))])
        return pa.concat_tables([deal(home(rows[shared], parts), {"rows": rows[shared], "keys": keys[shared]}), known])

    def stretches(table: pa.Table, hits: pa.Table) -> pa.Table:
        hit_rows, hit_keys, seen, out = unpack(hits, "rows", np.int64), unpack(hits, "keys", np.uint32), {}, []
        table = table.filter(table["doc_id"].is_valid()).drop_columns(["part"]).sort_by("doc_id") if len(hit_rows) else table.slice(0, 0)
        for words, others in chunks(table):
            raw, owner, runs, keys = names(words)
            if not len(runs):
                continue
            of = owner[runs[:, 0]]
            hit = among(others["row"][of], (keys >> np.uint64(32)).astype(np.uint32), hit_rows, hit_keys)
            runs, of, keys = runs[hit], of[hit], keys[hit]
            data, doc = raw.tobytes(), others["doc_id"][of]
            pieces = [data[a: b + depth - 1] for a, b in runs.tolist()]
            first = np.array([seen.setdefault(piece, d) for piece, d in zip(pieces, doc.tolist())], np.int64)
            begin = np.searchsorted(owner, of)
            part = (keys % np.uint64(parts * SORT_PARTS)).astype(np.int64)
            for known in (False, True):
                at = np.flatnonzero((first < doc) == known)
                if not len(at):
                    continue
                where = home(others["row"][of[at]], parts) if known else part[at]
                sent = deal(where, {"rows": others["row"][of[at]], "docs": doc[at], "places": (runs[at, 0] - begin[at]).astype(np.uint32),
                                    "sizes": (runs[at, 1] - runs[at, 0]).astype(np.uint32)})
                order = np.argsort(where, kind="stable")
                cuts = np.flatnonzero(np.diff(where[order], prepend=-1))
                text = [b"" if known else b"".join(pieces[i] for i in at[group]) for group in np.split(order, cuts[1:])]
                out.append(sent.append_column("bytes", pa.array(text, pa.binary())).append_column("known", pa.array([known] * len(text))))
        if out:
            return pa.concat_tables(out)
        empty = deal(np.zeros(0, int), dict.fromkeys(("rows", "docs", "places", "sizes", "bytes"), np.zeros(0)))
        return empty.append_column("known", pa.array([], pa.bool_()))

    def earlier(table: pa.Table) -> pa.Table:
        known, fresh = by_known(table)
        out = [known.select(["part", "rows", "places", "sizes"])]
        rows, doc = unpack(fresh, "rows", np.int64), unpack(fresh, "docs", np.int64)
        places, sizes = (unpack(fresh, c, np.uint32).astype(np.int64) for c in ("places", "sizes"))
        if len(rows):
            text = np.frombuffer(b"".join(fresh["bytes"].to_pylist()), np.uint8)
            begin = np.cumsum(sizes + depth - 1) - (sizes + depth - 1)
            edge = np.bincount(begin, minlength=len(text) + 1) - np.bincount(begin + sizes, minlength=len(text) + 1)
            order = sort_suffixes(text, np.cumsum(edge[:-1]) > 0, depth)
            heads = np.flatnonzero(common_prefixes(text, order, depth) < depth)
            stretch = np.searchsorted(begin, order, "right") - 1
            least = np.minimum.reduceat(doc[stretch], heads)
            late = doc[stretch] > np.repeat(least, np.diff(np.append(heads, len(order))))
            at = np.sort(order[late])
            head = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # neighbouring passages go back as one run
            stretch = np.searchsorted(begin, at[head], "right") - 1
            out.append(deal(home(rows[stretch], parts), {
                "rows": rows[stretch], "places": (places[stretch] + at[head] - begin[stretch]).astype(np.uint32),
                "sizes": np.diff(np.append(head, len(at))).astype(np.uint32)}))
        return pa.concat_tables(out)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        rows = unpack(found, "rows", np.int64)
        order = np.argsort(rows, kind="stable")
        places, sizes = (unpack(found, c, np.uint32).astype(np.int64)[order] for c in ("places", "sizes"))
        bounds = [np.searchsorted(rows[order], table["row"].to_numpy(), side) for side in ("left", "right")]
        kept, removed, spans = [], [], []
        for text, a, b in zip(table["text"], *bounds):
            raw = np.frombuffer(text.as_py(), np.uint8)
            edge = np.bincount(places[a:b], minlength=len(raw) + 1) - np.bincount(places[a:b] + sizes[a:b] + depth - 1, minlength=len(raw) + 1)
            gone = np.cumsum(edge) > 0
            kept.append(raw[~gone[:-1]].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
        counts = {"n_bytes": [len(t) for t in table["text"].to_pylist()], "n_removed": removed, "n_spans": spans}
        return pa.table({"doc_id": table["doc_id"], **{c: pa.array(v, pa.int64()) for c, v in counts.items()}, "kept": pa.array(kept, pa.binary())})

    named = texts.filter("doc_id is not null").select("row", "text").mapInArrow(lambda batches: each(batches, naming()), NAMES)
    sent = beside_documents(texts, by_part(named, share, SHARED), stretches, STRETCHES)
    return beside_documents(texts, by_part(sent, earlier, FOUND), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
