"""Column expressions that read the raw, hand-typed text of customer extracts.

Every function returns a ``Column`` built from Spark built-ins, so the work stays
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Label spellings read as churned (1) and as stayed (0), after trimming and lower-casing.
CHURN_TRUE_TOKENS = ("yes", "y", "true", "1")
CHURN_FALSE_TOKENS = ("no", "n", "false", "0")

# A plain decimal number: optional sign, digits with an optional point and fraction,
# optional exponent. Anything else (thousands separators, NaN, currency signs) is not one.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

# A whole number of months, optionally signed.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip Unicode white space (not only ASCII spaces) from both ends; NULL stays NULL."""
    return F.trim(_col(c), F.lit(UNICODE_WHITESPACE))


def read_churn_label(c: str | Column) -> Column:
    """Tolerant label reading: ``yes/y/true/1`` is 1, ``no/n/false/0`` is 0, anything else NULL."""
    t = F.lower(trim_ws(c))
    return (
        F.when(t.isin(*CHURN_TRUE_TOKENS), F.lit(1))
        .when(t.isin(*CHURN_FALSE_TOKENS), F.lit(0))
        .cast("int")
    )


def strict_churn_label(c: str | Column) -> Column:
    """Strict label reading: exactly ``Yes`` is 1 and ``No`` is 0 after trimming, else NULL."""
    t = trim_ws(c)
    return F.when(t == "Yes", F.lit(1)).when(t == "No", F.lit(0)).cast("int")


def is_plain_number(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return trim_ws(c).rlike(PLAIN_NUMBER_PATTERN)


def parse_plain_number(c: str | Column) -> Column:
    """Trimmed text to double when it is a plain decimal number, else NULL.

    ``try_cast`` alone would accept ``NaN``, ``Infinity`` and the ``1d`` / ``1f``
    suffixes, so the text is matched against a pattern first.
    """
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def parse_whole_number(c: str | Column) -> Column:
    """Trimmed text to bigint when it is a whole number, else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN into NULL. In Spark ``NaN >= x`` is true, so NaN must not survive."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def is_valid_probability(c: str | Column) -> Column:
    """A probability that is not NULL, not NaN and lies in [0, 1]; never NULL itself."""
    x = _col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x >= 0) & (x <= 1), F.lit(False))


def is_number(c: str | Column) -> Column:
    """A double that is neither NULL nor NaN; never NULL itself."""
    x = _col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x), F.lit(False))
