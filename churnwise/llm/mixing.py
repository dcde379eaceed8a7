"""Mixing of sources to target weights by pivotal dependent rounding.

Each source has a target number of words. Every document of it should be taken
``target / words of the source`` times, which is rarely a whole number. Pivotal rounding
settles the fractions in pairs: words move at random from one document's fraction to the
other's until one of them is a whole copy or none. Expectations stay as they were, and so
does the total of the source, up to the last fraction left.

The pairs are settled in a reduction tree. Documents of a source are dealt to groups by a
hash; each group keeps one unsettled document at most, and these are settled among
themselves, level by level. A large source is many groups, so no task holds it whole.

The document left over at the root is mostly a long one, and rounding it would miss the
target by up to half its words. So the long documents are drawn first, and the short ones
after them with what is then missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.texts import words
from churnwise.operators.lineage import materialize

GROUP = 32
SALTS = 64
SMALL_SHARE = 0.3
WEIGHTS = (5.0, 2.0, 1.0)
EXACT = 2**53


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets of the sources in ``sizes`` (``source, source_size``): ``share`` of all
    words, dealt by weight, but ``most`` times the source's own words at most; what a full
    source cannot take goes to the others by weight.

    Weights repeat over the sources in code-point order, NULL last. Each source gets
    ``min(most * size, level * weight)``. The level that deals out everything is found by
    Newton steps, each one aggregate over the sources; the steps only ever rise to it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most).transform(materialize)
    level, before = 0.0, -1.0
    while level > before:
        full = F.col("cap") <= level * F.col("weight")
        total, taken, open_weight = weighed.agg(
            F.sum("source_size") * share, F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, ((total or 0.0) - (taken or 0.0)) / open_weight if open_weight else level
    return weighed.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def _settle(members: Column) -> Column:
    """Settles an array of ``size, tie, part, place`` from the largest size down. Returns
    the settled ones with part 0 or 1, and the one left over (or NULL)."""
    kind = "struct<size:bigint,tie:bigint,part:double,place:bigint>"

    def with_part(row: Column, part: Column) -> Column:
        return F.struct(row["size"].alias("size"), row["tie"].alias("tie"), part.alias("part"), row["place"].alias("place"))

    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        # Words that can move from the new one to the old one, and the other way round.
        gain_old, gain_new = (1 - old["part"]) * old["size"], new["part"] * new["size"]
        lose_old, lose_new = old["part"] * old["size"], (1 - new["part"]) * new["size"]
        up, down = F.least(gain_old, gain_new), F.least(lose_old, lose_new)
        draw = F.xxhash64(old["tie"], new["tie"]).bitwiseAND(EXACT - 1) / F.lit(float(EXACT))
        rises = draw * (up + down) < down
        old_settled = F.when(rises, gain_old <= gain_new).otherwise(lose_old <= lose_new)
        settled = F.when(old_settled, with_part(old, F.when(rises, 1.0).otherwise(0.0))).otherwise(
            with_part(new, F.when(rises, 0.0).otherwise(1.0)))
        moved = F.when(rises, up).otherwise(-down)
        left = F.when(old_settled, with_part(new, new["part"] - moved / new["size"])).otherwise(
            with_part(old, old["part"] + moved / old["size"]))
        whole = (left["part"] <= 1e-12) | (left["part"] >= 1 - 1e-12)
        both = F.struct(
            F.when(whole, F.concat(state["done"], F.array(settled, with_part(left, F.round(left["part"])))))
            .otherwise(F.array_append(state["done"], settled)).alias("done"),
            F.when(~whole, left).alias("open"))
        return F.when(old.isNull(), F.struct(state["done"].alias("done"), new.alias("open"))).otherwise(both)

    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.lit(None).cast(kind).alias("open"))
    return F.aggregate(F.reverse(F.array_sort(members)), start, step)


def _draw(rows: DataFrame) -> DataFrame:
    """``key, doc_id, size, copies`` for every row of ``key, doc_id, size, rate, rows``:
    whole copies that keep the words of each key as near ``rate`` times its size as its
    last unsettled document allows. ``rows`` is the number of rows of the key."""
    whole = F.floor("rate")
    rows = rows.select("key", "doc_id", "size", whole.alias("base"), (F.col("rate") - whole).alias("part"),
                       F.ceil(F.col("rows") / GROUP).alias("groups"))
    rows = rows.withColumn("place", F.pmod(F.xxhash64("doc_id", "size"), F.col("groups")))
    plain = (F.col("size") == 0) | (F.col("part") < 1e-12)
    member = F.struct("size", F.xxhash64("doc_id", F.lit(5)).alias("tie"), "part", "place")
    leaves = (
        rows.filter(~plain).groupBy("key", "place", "groups", "base")
        .agg(F.collect_list(F.struct("doc_id", member.alias("m"))).alias("rows"))
        .withColumn("rows", F.array_sort("rows"))
        # Inside a group, a member's place is its position in the list.
        .withColumn("settled", _settle(F.transform("rows", lambda r, i: F.struct(
            r["m"]["size"].alias("size"), r["m"]["tie"].alias("tie"), r["m"]["part"].alias("part"), i.cast("long").alias("place")))))
        .transform(materialize)
    )
    most_groups, levels = leaves.agg(F.max("groups")).first()[0] or 1, 0
    while GROUP**levels < most_groups:
        levels += 1
    pending = leaves.filter("settled.open is not null").select("key", F.col("place").alias("leaf"), "settled.open")
    pending = pending.select("key", F.struct("open.size", "open.tie", "open.part", F.col("leaf").alias("place")).alias("m"))
    decided = []
    for level in range(1, levels + 1):
        tree = (
            pending.groupBy("key", F.expr(f"m.place div {GROUP**level}").alias("node"))
            .agg(_settle(F.collect_list("m")).alias("s")).transform(materialize)
        )
        decided.append(tree.select("key", F.explode("s.done").alias("m")))
        pending = tree.filter("s.open is not null").select("key", F.col("s.open").alias("m"))
    last = pending.withColumn("m", F.struct("m.size", "m.tie", F.round("m.part").alias("part"), "m.place"))
    decided = reduce(DataFrame.union, decided, last).select("key", F.col("m.place").alias("place"), F.col("m.part").alias("late"))

    settled = leaves.join(decided, ["key", "place"], "left").select(
        "key", "base", "rows",
        F.inline(F.when(F.col("settled.open").isNull(), F.col("settled.done")).otherwise(F.array_append(
            "settled.done", F.struct("settled.open.size", "settled.open.tie", F.col("late").alias("part"), "settled.open.place")))))
    drawn = settled.select("key", F.expr("rows[int(place)].doc_id").alias("doc_id"), "size",
                           (F.col("base") + F.col("part")).cast("long").alias("copies"))
    fixed = rows.filter(plain).select("key", "doc_id", "size", F.when(F.col("size") == 0, 1).otherwise(F.col("base")).cast("long").alias("copies"))
    return drawn.union(fixed)


def _beside(rows: DataFrame, figures: DataFrame) -> DataFrame:
    """Rows with the figures of their key. A source may hold a third of all rows, so its
    rows meet several copies of its figures."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(figures.select("*", salts), ["key", "salt"]).drop("salt")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each row of ``docs`` (``doc_id, text, source``) enters the mix.

    Returns ``doc_id, size`` (its words), ``source_size``, ``target`` (words that its
    source should give), ``copies`` and ``taken`` (``copies * size``). A document is taken
    ``most`` times at most, rounded up. Texts without words are taken once and add nothing.
    Reruns give the same mix. Repeated rows are drawn one by one.

    Large documents are drawn first. The small ones, which hold about ``SMALL_SHARE`` of a
    source's words, then make up for what the large ones miss.
    """
    key = F.xxhash64("source", F.col("source").isNull())
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    sized = sized.withColumns({"key": key, "digits": F.length(F.bin("size"))}).transform(materialize)
    classes = sized.groupBy("source", "key", "digits").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).transform(materialize)
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    targets = targets.select(key.alias("key"), "source_size", "target").transform(materialize)

    before = F.coalesce(F.sum("words").over(Window.partitionBy("key").orderBy("digits").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    small = classes.join(targets, "key").withColumn("small", before <= SMALL_SHARE * F.col("source_size"))
    figures = small.groupBy("key", "source_size", "target").agg(
        F.max(F.when(F.col("small"), F.col("digits"))).alias("small_digits"),
        *[F.sum(F.when(F.col("small") == is_small, F.col(c))).alias(f"{name}_{c}")
          for name, is_small in (("small", True), ("large", False)) for c in ("words", "rows")]).transform(materialize)

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = _beside(sized.select("key", "doc_id", "size", "digits"), figures.select("key", "small_digits", rate.alias("rate"), "large_rows"))
    large = _draw(rows.filter("digits > small_digits").select("key", "doc_id", "size", "rate", F.col("large_rows").alias("rows"))).transform(materialize)
    given = large.groupBy("key").agg(F.sum(F.col("copies") * F.col("size")).alias("given"))
    open_rate = (F.col("target") - F.coalesce("given", F.lit(0))) / F.col("small_words")
    open_rate = F.when(F.col("small_words") > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), open_rate))).otherwise(0.0)
    rest = figures.join(given, "key", "left").select("key", "small_digits", open_rate.alias("rate"), F.col("small_rows").alias("rows"))
    rows = _beside(sized.select("key", "doc_id", "size", "digits"), rest)
    drawn = large.union(_draw(rows.filter("digits <= small_digits").select("key", "doc_id", "size", "rate", "rows")))
    return _beside(drawn, figures.select("key", "source_size", "target")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_by_mix(docs: DataFrame, **options) -> DataFrame:
    """Each row of ``docs`` as often as ``mix`` takes it. Rows that share a doc_id are all
    taken as often as the one taken most."""
    copies = mix(docs, **options).groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").cast("int").alias("copies"))
    joined = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.key")))
    times = F.array_repeat(F.lit(1), F.col("c.copies"))
    return joined.select(F.struct(*[F.col(f"d.`{c}`") for c in docs.columns]).alias("row"), F.explode(times)).select("row.*")
