"""Token alignment against a plain version that uses the vocabulary files' own libraries."""

import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from churnwise.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
TEXTS = [
    "a", "  a  b ", "<s>hi</s> <|endoftext|>", "▁x", "a\nb\tc", "\x00a", "<0x41>", "🙂é​漢字かな", None, "", " ", "x" * 5000,
    "don't 12,345 ½ " * 50, " \n\n\n  def f(x):\n\treturn 1", "a", "\xa0　ﬁ",
]


def printable_bytes():
    """The byte that each sign of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_alignment(texts):
    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    signs, rows, uses = printable_bytes(), [], Counter()
    for text in (t or "" for t in texts):
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        pieces = [second.id_to_piece(i) for i in b]
        sides = [[bytes(signs[c] for c in first.id_to_token(i)) for i in a],
                 [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
            rows.append((0, 0, 0, 0, "", []))
            continue
        ends = [{int(end): i for i, end in enumerate(np.cumsum([len(t) for t in side]))} for side in sides]
        common, groups, at = sorted(ends[0].keys() & ends[1].keys()), [], (0, 0)
        for end in common:
            to = (ends[0][end] + 1, ends[1][end] + 1)
            groups.append((a[at[0]:to[0]], b[at[1]:to[1]]))
            at = to
        links = [(x[-1], y[-1]) for x, y in groups]
        uses.update(links)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((len(a), len(b), len(groups), sum(len(x) * len(y) for x, y in groups), written, links))
    best = {b: max(n for (_, other), n in uses.items() if other == b) for _, b in uses}
    return [(*row[:5], sum(uses[x] == best[x[1]] for x in row[5]), sum(uses[x] for x in row[5])) for row in rows]


def test_alignment_matches_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    found = alignment.rate_links(alignment.align_tokens(docs, *FILES)).collect()
    columns = ("n_a", "n_b", "n_groups", "n_group_links", "groups", "n_best", "count_sum")
    assert all(r.n_links == r.n_groups for r in found)
    assert [tuple(r[c] for c in columns) for r in sorted(found, key=lambda r: r.doc_id)] == plain_alignment(TEXTS)


def test_alignment_of_rows_without_ids_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    found = alignment.rate_links(alignment.align_tokens(docs, *FILES)).collect()
    assert Counter((r.doc_id, r.n_links, r.count_sum) for r in found) == {(None, 2, 4): 2, (1, 0, 0): 1}
    assert alignment.rate_links(alignment.align_tokens(docs.limit(0), *FILES)).count() == 0


def test_products_match_dense_matrices():
    draw = np.random.default_rng(0)
    left, right = (draw.random(shape) < 0.3 for shape in ((7, 9), (9, 5)))

    def by_rows(dense):
        return alignment.Rows(np.append(0, np.cumsum(dense.sum(axis=1))), np.nonzero(dense)[1])

    row, column, value = alignment.product(by_rows(left), by_rows(right))
    dense = np.zeros((7, 5), int)
    dense[row, column] = value
    assert (dense == left.astype(int) @ right.astype(int)).all()
