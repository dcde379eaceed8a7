"""Personal data against plain regular expressions. All addresses and numbers are made up."""

import re

import pytest

from churnwise.llm import personal_data

TEXTS = [
    "mail a.b+c@x-y.co.uk, c_d@e.f or x@y z@@q.r a@b.c_d@e.f @x.y u@v..w u@v.w..", "ip 1.2.3.4.5.6.7.8 and 256.1.1.1 000255.1.1.1 9.9.9 1.1.1.1.",
    "card 4111 1111 1111 1111, 4111-1111-1111-1111 4111111111111112 4111 1111 1111 1111 2024 and " + "1" * 50_000,
    "+1 (017) 555-7713 call +49 30 1234567. x +1 +1 2 3", "+1+2+3333333333", None, "", "1 " * 50_000, "a@b.cc " * 1000, "ü😀 +1 222 333 4444 é a@b.co",
    "-" * 1000 + "@" * 1000, "1.2" * 20_000, "+1" + " " * 50_000, "a@b.co",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    def digits(hit):
        return re.sub("[^0-9]", "", hit)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(part) < 256 for part in hit.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 13 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 9 <= len(digits(hit)) <= 15),
    }
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text or "") if good(m[0]))


def spans(spark, texts, kinds):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, card string, source string")
    found = personal_data.find_personal_data(docs.repartition(3)).withColumn("spans", personal_data.written(kinds))
    return [r.spans for r in sorted(found.collect(), key=lambda r: r.doc_id)]


def test_spans_match_plain_patterns(spark):
    assert spans(spark, TEXTS, list(personal_data.BASE)) == [plain_spans(t) for t in TEXTS]
    docs = spark.createDataFrame([(None, "a@b.co"), (None, "a@b.co")], "doc_id long, text string")
    assert [len(r.email) for r in personal_data.find_personal_data(docs).collect()] == [1, 1]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, expected", [
    ("to DE89 3704 0044 0532 0130 00 AND GB82WEST12345698765432", "account:3:30,account:35:57"),
    ("to GB82WEST12345698765433", ""),  # the remainder is wrong
    ("call me: (555) 123-4567", "call:9:23"),
    ("order (555) 123-4567 or 555-123-4567", ""),
    ("call +1 (555) 123-4567", ""),  # a phone number with its country code is found as such
    ("her SSN is 123-45-6789", "person:11:22"),
    ("part 123-45-6789", ""),
    ("SSN 000-45-6789", ""),  # no number of this kind begins so
    ("born 1.2.1980, married 2001", "birth:5:13"),
    ("released 2020-01-01", ""),
])
def test_checksums_and_words_nearby_decide(spark, text, expected):
    assert spans(spark, [text], list(personal_data.MORE)) == [expected]


def test_words_nearby_change_the_score(spark):
    docs = spark.createDataFrame([(0, "login from 1.2.3.4"), (1, "version 1.2.3.4"), (2, "so 1.2.3.4")], "doc_id long, text string")
    scores = [r.ip[0].score for r in sorted(personal_data.find_personal_data(docs).collect(), key=lambda r: r.doc_id)]
    assert scores == pytest.approx([1.0, 0.3, 0.6])
