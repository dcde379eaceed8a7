"""URL filter: a fixed list of host and path rules, and association rules for the rest.

The association rules are mined with FP-growth from the tokens of labelled URLs: which
combinations of host parts and path parts come with bad pages. A page has a label if its
text is that of a labelled document. A rule must hold for a least share and a least number of
labelled URLs, which bounds how many there can be, and be right often enough. Rules are found through an inverted index from tokens to rules, once for each
different set of tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.lineage import materialize

# Verdict, host and start of the path. A rule holds for its host and all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
BAD = "bad page"
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&#x27;": "'", "&nbsp;": " ", "&amp;": "&"}
SPREAD = 32


def _host(url: Column) -> Column:
    raw = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the parts of the host and the steps of the path but for numbers."""
    parts = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    steps = F.transform(F.split(path, "/"), lambda t: F.concat(F.lit("path:"), t))
    return F.array_distinct(F.filter(F.concat(parts, steps), lambda t: ~t.rlike(r":$|:\d")))


def article_text(html: Column) -> Column:
    """Text of a page's article, or of the whole page where none is marked, without its heading."""
    article = F.regexp_extract(html, r"(?is)<article[^>]*+>(.*?)</article>", 1)
    text = F.regexp_replace(F.when(article == "", html).otherwise(article), r"(?is)<(h1|script|style)[ >].*?</\1>|<[^>]*+>", " ")
    for entity, sign in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return text


def _same_text(text: Column) -> Column:
    """Equal for texts that differ in white space only; NULL for those without any text."""
    signs = F.regexp_replace(text, r"\s+", "")
    return F.when(signs != "", F.xxhash64(signs))


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id, quality`` of the pages (``page_id, html``) that show the text of a labelled
    document. ``labels`` has ``doc_id`` and ``quality``: 0 is bad, 1 good. A text with both
    labels counts as good."""
    known = labels.filter(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("labelled"), "quality")
    hashed = docs.select("doc_id", _same_text(F.col("text")).alias("hash"))  # before the join, which would move the texts
    texts = hashed.join(known, F.col("doc_id") == F.col("labelled")).groupBy("hash").agg(F.max("quality").alias("quality"))
    return pages.select("page_id", _same_text(article_text(F.col("html"))).alias("hash")).join(texts, "hash").select("page_id", "quality")


def mine_rules(urls: DataFrame, known: DataFrame, support: float = 0.002, least_pages: int = 20, confidence: float = 0.8) -> DataFrame:
    """Token combinations that mark bad pages: ``rule, tokens``.

    ``urls`` has ``page_id, tokens``; ``known`` has ``page_id, quality``, where 0 marks a bad
    page. A rule's tokens come with a bad page in ``support`` of all labelled URLs and at least
    ``least_pages`` times, and in ``confidence`` of those that have the tokens.
    """
    baskets = materialize(urls.join(known, "page_id").select(
        F.when(F.col("quality") == 0, F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items")))
    share = min(1.0, max(support, least_pages / max(baskets.count(), 1)))
    rules = FPGrowth(itemsCol="items", minSupport=share, minConfidence=confidence).fit(baskets).associationRules
    tokens = F.array_sort("antecedent")
    enough = F.round(F.col("support") * baskets.count()) >= least_pages
    return rules.filter((F.col("consequent")[0] == BAD) & enough).select(F.array_join(tokens, " ").alias("rule"), tokens.alias("tokens"))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``tokens`` among those of ``urls`` that hold all tokens of a rule, each once."""
    index = rules.select("rule", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    kinds = urls.select("tokens").distinct()
    hits = kinds.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    return hits.groupBy("tokens", "rule", "needed").count().filter("count = needed").select("tokens").distinct()


def filter_urls(pages: DataFrame, known: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    The longest fixed rule that fits decides, and ``rule`` names it. Where none fits, a URL
    with all tokens of an association rule is blocked, and any other is allowed. The rules are
    mined from the pages that ``known`` labels (``page_id, quality``). A URL that is NULL or has
    no ``://`` has empty host and path.
    """
    urls = pages.select("page_id", _host(F.col("url")).alias("host"), _path(F.col("url")).alias("path"))
    fixed = sorted(RULES, key=lambda r: -len(r[1] + r[2]))
    fits = [((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path)) for _, host, path in fixed]
    rule, given = F.lit(None).cast("string"), F.lit(None).cast("string")
    for fit, (verdict, host, path) in zip(reversed(fits), reversed(fixed)):
        rule, given = F.when(fit, f"{host}{path}").otherwise(rule), F.when(fit, verdict).otherwise(given)
    urls = urls.withColumns({"rule": rule, "given": given})

    urls = urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    blocked = matching_rules(urls.filter("given is null"), mine_rules(urls, known))
    # Very many pages may have the same tokens, so they are spread, and the blocked ones repeated.
    blocked = blocked.select("tokens", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("turn"), F.lit("block").alias("mined"))
    joined = urls.withColumn("turn", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int")).join(blocked, ["tokens", "turn"], "left")
    return joined.select("page_id", "host", "path", "rule", F.coalesce("given", "mined", F.lit("allow")).alias("verdict"))
