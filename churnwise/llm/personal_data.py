"""Search for personal data in texts.

Regular expressions propose spans of each kind. Checksums confirm what has one: the Luhn sum
for payment cards, the remainder by 97 for bank accounts. What looks like personal data only at
times, such as a phone number without a country code, needs words nearby that say so: every
span has a score, which such words raise. Without them, words for other numbers lower it.

Patterns give up no text they have taken, so their cost grows with the text and not faster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import whole

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CONTEXT = 40  # characters before a span and after it that are searched for words
LEAST_SCORE = 0.6
SPANS = "array<struct<start:int,end:int,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _number(value: Column, at: Column) -> Column:
    """Digits as numbers and capital letters as 10 to 35."""
    code = F.ascii(F.substring(value, at, F.lit(1)))
    return F.when(code < 65, code - 48).otherwise(code - 55)


def passes_luhn(value: Column) -> Column:
    """Whether the digits add up to a multiple of ten when every second one, counted from the
    end, is doubled and its digits are summed."""
    digits = F.reverse(_digits(value))
    sums = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, at: total + F.when(
        at % 2 == 1, _number(digits, at)).otherwise(2 * _number(digits, at) - F.when(_number(digits, at) > 4, 9).otherwise(0)))
    return sums % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an account number, its first four signs moved to the end, leaves 1 by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    rest = F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), lambda rest, at: (
        rest * F.when(_number(moved, at) > 9, 100).otherwise(10) + _number(moved, at)) % 97)
    return rest == 1


def _has_digits(least: int, most: int):
    return lambda value: F.length(_digits(value)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a sign that all its spans have, what confirms a
    span, its score without context, and words that speak for and against it."""

    pattern: str
    sign: str
    confirm: object
    score: float
    words: str
    other: str = r"order|invoice|item|isbn|version|article|serial"


CALL = "phone|call|tel|telephone|mobile|cell|fax|whatsapp"
BASE = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
                  lambda value: F.lit(True), 0.9, "e-?mail|mail|contact|write"),
    "ip": Kind(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
               lambda value: value.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"), 0.6, "ip|address|host|client|login"),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9]){12,}+", r"[0-9][\x20-]?[0-9]",
                 lambda value: F.when(_has_digits(13, 19)(value), passes_luhn(value)).otherwise(False), 0.8, "card|visa|mastercard|amex|credit|payment"),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _has_digits(9, 15), 0.7, CALL),
}
MORE = {
    "account": Kind(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}",
                    passes_mod_97, 0.9, "iban|account|bank|transfer", other="(?!)"),
    "call": Kind(r"(?<![A-Za-z0-9])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![A-Za-z0-9])", "[0-9]{3}",
                 _has_digits(9, 12), 0.3, CALL),
    "person": Kind(r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])", "[0-9]-[0-9]",
                   lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|tax id|taxpayer"),
    "birth": Kind(r"(?<![A-Za-z0-9/.-])(?:[0-9]{1,2}[/.-][0-9]{1,2}[/.-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![A-Za-z0-9/-])", "[0-9][/.-][0-9]",
                  lambda value: F.lit(True), 0.3, "born|birth|birthday|date of birth|dob"),
}


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of a kind with their scores; places in code points, end exclusive.

    The texts between the matches give the places, and their ends hold the words nearby.
    """
    hits, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    steps = F.zip_with(F.zip_with(hits, gaps, lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap"))),
                       F.slice(gaps, F.lit(2), F.size(gaps)), lambda step, after: F.struct(
                           step["hit"].alias("hit"), F.length(step["gap"]).alias("skip"), F.coalesce(kind.confirm(step["hit"]), F.lit(False)).alias("good"),
                           F.lower(F.concat_ws(" | ", F.right(step["gap"], F.lit(CONTEXT)), F.left(after, F.lit(CONTEXT)))).alias("near")))
    none = F.array().cast(SPANS)

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["skip"]
        end = start + F.length(step["hit"])
        near = F.when(step["near"].rlike(rf"\b(?:{kind.words})\b"), 0.4).when(step["near"].rlike(rf"\b(?:{kind.other})\b"), -0.3).otherwise(0.0)
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), kind.score + near))
        span = F.struct(start.alias("start"), end.alias("end"), score.alias("score"))
        return F.struct(end.alias("at"), F.when(step["good"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    # The last gap has no match before it and gives a step without a hit.
    steps = F.slice(steps, F.lit(1), F.size(hits))
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(kind.sign), found).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id, text``): ``doc_id`` and a column for
    each kind, an array of ``start, end, score`` by start.

    The kinds of ``BASE`` are e-mail and IP addresses, payment cards and phone numbers with a
    country code; they stay whatever their score. Those of ``MORE`` are bank accounts, other phone
    numbers, social security numbers and dates of birth; they need a score of 0.6 and must not touch
    a span of ``BASE``. A missing text counts as empty.
    """
    text = whole(F.col("text"))
    found = docs.select("doc_id", *[_spans(text, kind).alias(name) for name, kind in (BASE | MORE).items()])
    taken = F.concat(*BASE)

    def is_new(span: Column) -> Column:
        return (span["score"] >= LEAST_SCORE) & ~F.exists(taken, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    return found.select("doc_id", *BASE, *[F.filter(name, is_new).alias(name) for name in MORE])


def written(kinds: list[str]) -> Column:
    """The spans of some kinds as text: ``kind:start:end``, by kind and start, comma-joined."""

    def of(name: str) -> Column:
        return F.transform(name, lambda s: F.concat_ws(":", F.lit(name), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(of, kinds)), ",")
