"""Quality rules: counts that expose junk, and a comparison of two word models.

The comparison asks whether a text reads like trusted documents or like the corpus at
large. Both are multinomials over hashed n-grams: single tokens and pairs of neighbours,
where a token is a run of letters or a run of other signs. A text's score is the mean
log-likelihood ratio of its n-grams, so length does not matter. The corpus model counts
every document; the trusted one counts a bounded set of documents labelled good.

The models have a number of slots that grows with the square root of the corpus, about as
its vocabulary does: 128 thousand for half a gigabyte of text, 64 million for 100 TB. A
slot takes one byte, so every task can hold the model at any size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import WORD, whole, words
from churnwise.operators.lineage import materialize

TOKEN = r"\p{L}+|[^\p{L}\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
BLOCK = 4096  # slots of the model that one row holds while it is built
# A slot's ratio is kept in eighths, as the distance of one ASCII character from the middle one.
EIGHTHS, MIDDLE = 8, 64


def _neighbours(items: Column, reach: int) -> tuple[Column, Column]:
    """The items that have another one ``reach`` places on, and those others."""
    rest = F.greatest(F.size(items) - reach, F.lit(0))
    return F.slice(items, F.lit(1), rest), F.slice(items, F.lit(1 + reach), rest)


def _pairs(first: Column, second: Column) -> Column:
    return F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))


def tokens(text: Column) -> Column:
    """Hashes of a text's tokens."""
    return F.transform(F.regexp_extract_all(whole(text), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))


def ngrams(hashes: Column) -> Column:
    """Hashes of single tokens and of pairs of neighbours. ``hashes`` must be a plain
    column: an expression would be worked out again at each use."""
    return F.concat(hashes, _pairs(*_neighbours(hashes, 1)))


def _slot(ngram: Column, slots: int) -> Column:
    return F.pmod(ngram, F.lit(slots))


def model_slots(n_bytes: int) -> int:
    """Slots for a corpus of ``n_bytes``: four times the square root, as a power of two."""
    return max(BLOCK, 1 << math.ceil(math.log2(4 * math.sqrt(n_bytes or 1))))


def fit_quality(docs: DataFrame, trusted: DataFrame, max_trusted: int = 20_000, prior: float = 5.0) -> bytes:
    """Log-likelihood ratio of each n-gram slot, trusted documents against all of ``docs``.

    ``trusted`` names good documents by ``doc_id``. At most ``max_trusted`` of them are
    used, chosen by a hash of the doc_id, so that the set can be sent to every task.
    ``prior`` is what each slot is taken to hold beforehand, in n-grams of trusted documents,
    in both models alike: rare n-grams then count for neither side. Without trusted
    documents every ratio is zero.
    """
    slots = model_slots(docs.agg(F.sum(F.octet_length("text"))).first()[0])
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("good", F.lit(1))), "doc_id", "left")
    counts = materialize(
        marked.select("good", tokens(F.col("text")).alias("tokens"))
        .select("good", F.explode(ngrams(F.col("tokens"))).alias("ngram"))
        .groupBy(_slot(F.col("ngram"), slots).alias("slot")).agg(F.count("*").alias("all"), F.count("good").alias("good")))
    share = counts.agg(F.try_divide(F.sum("good"), F.sum("all"))).first()[0] or 0.0
    ratio = F.log((F.col("good") + prior) / (F.col("all") * share + prior))
    level = F.greatest(F.lit(1), F.least(F.lit(2 * MIDDLE - 1), F.round(ratio * EIGHTHS).cast("int") + MIDDLE))
    every = docs.sparkSession.range(slots).toDF("slot").join(counts, "slot", "left")
    placed = F.struct("slot", F.char(F.coalesce(level, F.lit(MIDDLE))).alias("level"))
    blocks = every.groupBy(F.expr(f"slot div {BLOCK}").alias("block")).agg(F.array_sort(F.collect_list(placed)).alias("placed"))
    rows = blocks.select("block", F.array_join("placed.level", "").alias("levels")).collect()
    return "".join(r["levels"] for r in sorted(rows)).encode()


def judge_quality(docs: DataFrame, model: bytes, least: float = -0.3) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id, text``).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words inside five-word
    windows that the text has twice or more. ``base_failed`` marks texts of under 10 words
    and those with over a fifth of repeated words. ``kept`` is false for these, and else
    says whether ``quality``, the mean log-likelihood ratio, reaches ``least``.
    """
    text = whole(F.col("text"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    read = docs.select("doc_id", words(F.col("text")).alias("words"), tokens(F.col("text")).alias("tokens"),
                       lines.alias("lines"), (F.size(F.split(text, SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"))
    read = read.withColumns({"hashes": F.transform("words", lambda w: F.xxhash64(w)), "grams": ngrams(F.col("tokens"))})
    two = _pairs(*_neighbours(F.col("hashes"), 1))
    read = read.withColumn("two", two)
    four = _pairs(*_neighbours(F.col("two"), 2))
    read = read.withColumn("four", four)
    five = F.zip_with("four", F.slice("hashes", F.lit(WINDOW), F.size("four")), lambda a, b: F.xxhash64(a, b))
    read = read.withColumn("windows", F.when(F.size("words") >= WINDOW, five).otherwise(F.array().cast("array<bigint>")))
    # Windows in order of their hash; those with an equal neighbour come twice or more.
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    unequal = F.size(F.array_distinct("windows")) == F.size("windows")

    read = read.withColumn("n_words", F.size("words").cast("long"))
    twice = F.filter(F.zip_with(
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.col("ordered")),
        F.concat(F.col("ordered"), F.array(F.lit(None).cast("struct<h:bigint,i:int>"))),
        lambda a, b: F.when(a["h"] == b["h"], F.struct(a["i"].alias("a"), b["i"].alias("b")))), lambda p: p.isNotNull())
    read = read.withColumn("ordered", F.when(unequal, F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(ordered))
    places = F.sort_array(F.array_distinct(F.flatten(F.transform(twice, lambda p: F.array(p["a"], p["b"])))))
    read = read.withColumn("places", places)
    covered = F.aggregate(
        "places", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")), lambda s: s["n"])
    levels = F.aggregate("grams", F.lit(0).cast("long"), lambda total, ngram: total + F.ascii(
        F.substring(F.lit(model), (_slot(ngram, len(model)) + 1).cast("int"), F.lit(1)).cast("string")))
    counted = read.select(
        "doc_id", "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), covered.alias("n_repeat_words"),
        F.coalesce((F.try_divide(levels, F.size("grams")) - MIDDLE) / EIGHTHS, F.lit(0.0)).alias("quality"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
