"""Search for credentials in texts, and who owns them across the corpus.

Three patterns find credentials by their form. Other long tokens are only candidates if
they look random: words, dates and short numbers, as in the paths of files and URLs, do not.
An example key is copied from page to page, while a live one stays with its owner. So the
sources of every candidate are counted over the whole corpus, and only candidates of a
single source become findings. In how many documents of that source they stand does not
matter: an owner repeats a live key too, and to miss one is worse than to mask an example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import whole
from churnwise.operators.lineage import materialize

# Name of each kind, its pattern, and the least length of the value. A maximal run of
# letters and digits is shorter than its bound or matches whole.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}",
         "owned": r"(?<!:(?=//))(?<!:/(?=/))[A-Za-z0-9+/_-]{20,}"}  # not from the slashes of "://" on
BASE = ("assign", "access", "hex")
LEAST_VALUE = 6
# What reads as a word, a name with a number, a date or a short number between separators.
READABLE = (r"[0-9]{1,8}|[0-9]{2,8}T[0-9]{2,6}Z?|[A-Za-z]?[a-z]*|[A-Z]+"
            r"|[0-9]{0,4}(?:[A-Za-z][a-z]{2,14}(?:[A-Z][a-z]{2,14})*|[A-Z]{3,15})[0-9]{0,4}")
# Paths also have ids: numbers and letters of one case, or short ones of both.
IN_PATH = READABLE + "|[a-z0-9]+|[A-Z0-9]+"
LEAST_RANDOM, LEAST_RANDOM_IN_PATH = 10, 16
MASK = "[secret]"


def _found(text: Column, order: int, kind: str) -> Column:
    """Spans of one pattern: ``start, kind, end, value`` in code points, end exclusive.

    The text between the matches gives their places.
    """
    pattern = F.lit(KINDS[kind])
    hits, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, KINDS[kind], -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        value = F.regexp_extract(pair["hit"], ASSIGN, 2) if kind == "assign" else pair["hit"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, start, step, lambda s: s["spans"])).otherwise(start["spans"])


def _looks_random(value: Column) -> Column:
    """Whether enough letters and digits of a token are left without its readable parts."""

    def left(readable: str) -> Column:
        return F.length(F.regexp_replace(value, f"(?<![A-Za-z0-9])(?:{readable})(?![A-Za-z0-9])|[+/_-]", ""))

    return F.when(value.contains("/"), left(IN_PATH) >= LEAST_RANDOM_IN_PATH).otherwise(left(READABLE) >= LEAST_RANDOM)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in every row of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id``, ``base`` and ``spans``: arrays of ``start, kind, end`` in order of
    start and kind, where ``kind`` numbers the names in ``KINDS``. ``base`` has what the
    three patterns find; ``spans`` adds the candidates that belong to one source and touch
    no base span. ``n_live`` and ``n_copied`` count the document's different credentials
    that occur in one source and in several. A NULL source counts as one source.
    """
    text = whole(F.col("text"))
    kinds = {kind: _found(text, i, kind) for i, kind in enumerate(KINDS)}
    found = docs.select("doc_id", "source", *[c.alias(k) for k, c in kinds.items()])
    assigned = F.filter("assign", lambda s: F.length(s["value"]) >= LEAST_VALUE)
    base = F.array_sort(F.concat(assigned, "access", "hex"))
    mixed = F.filter("owned", lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & _looks_random(s["value"]) & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    found = found.select("doc_id", "source", base.alias("base"), "owned").select("doc_id", "source", "base", mixed.alias("more")).transform(materialize)

    hashes = F.array_distinct(F.transform(F.concat("base", "more"), lambda s: F.xxhash64(s["value"])))
    uses = found.select("doc_id", "source", F.explode(hashes).alias("secret"))
    owners = uses.select("secret", "source").distinct().groupBy("secret").agg(F.count("*").alias("sources"))
    status = uses.select("doc_id", "secret").distinct().join(owners, "secret").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("sources") == 1, F.col("secret"))).alias("live"),
        F.count_if(F.col("sources") == 1).alias("n_live"), F.count_if(F.col("sources") > 1).alias("n_copied"))
    joined = found.alias("f").join(status.alias("s"), F.col("f.doc_id").eqNullSafe(F.col("s.doc_id")), "left")
    own = F.filter("more", lambda s: F.array_contains(F.coalesce("live", F.array().cast("array<bigint>")), F.xxhash64(s["value"])))

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    return joined.select("f.doc_id", places(F.col("base")).alias("base"), places(F.array_sort(F.concat("base", own))).alias("spans"),
                         F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    number = list(KINDS).index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every found credential replaced by ``[secret]`` in ``text``. Rows that
    share a doc_id are searched together: a row is masked where its own text has spans."""
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("doc_id"), "text", "source")
    spans = scan_secrets(keyed).filter(F.size("spans") > 0).select("doc_id", "spans").dropDuplicates(["doc_id"])
    joined = docs.alias("d").join(spans.toDF("masked_id", "masked_spans").alias("m"), F.xxhash64("d.doc_id", "d.text") == F.col("m.masked_id"), "left")
    text, start = F.col("d.text"), F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    clean = F.aggregate("m.masked_spans", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return joined.select(*[F.coalesce(clean, text).alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
