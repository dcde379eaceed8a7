"""Periodic runs against a search that tries every period at every place."""

import random

import pytest

from churnwise.llm import periodic_runs


def plain_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(24, 3 * period) and not any(run[:-p] == run[p:] for p in range(1, period)):
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def loops(seed):
    """Words drawn from few or many, with loops of any length and period between them."""
    draw, words = random.Random(seed), []
    kinds = draw.choice([1, 2, 3, 50])
    while draw.random() < 0.8 and len(words) < 700:
        words += [f"w{draw.randrange(kinds)}" for _ in range(draw.randrange(80))]
        period = [f"w{draw.randrange(kinds)}é" for _ in range(draw.randrange(1, draw.choice([5, 13, 40, 130])))]
        words += (period * 6)[: draw.randrange(1, 6 * len(period) + 1)]
        words += words[-60:] if draw.random() < 0.3 else []
    return words


@pytest.fixture(scope="module")
def texts():
    exact = [" ".join([*"abcdefgh"[:p]] * 40)[: 2 * n - 1] for p in (1, 7, 8) for n in (23, 24, 25)]
    odd = [None, "", " \n ", "one", "a " * 20_000, " ".join(str(i % 997) for i in range(20_000)), "x\x00 \ty\r\n" * 30]
    return [" ".join(loops(i)) for i in range(150)] + exact + odd


def test_runs_match_a_search_of_all_periods(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        if len(words) < 10_000:
            runs = plain_runs(words)
        else:
            runs = [(0, len(words), 1 if words[0] == words[1] else 997)]
        gone = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].n_words == len(words) and found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_rows_without_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()) == [(0, "a b"), (0, "a b"), (1, "a b")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
