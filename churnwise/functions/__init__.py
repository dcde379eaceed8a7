"""Column-level building blocks: text reading, numbers, labels and bins."""

from churnwise.functions.bins import (
    MONTHLY_CHARGE,
    TENURE_COARSE,
    TENURE_FINE,
    BinSpec,
    bin_label,
    bin_ordinal,
)
from churnwise.functions.text import (
    UNICODE_WHITESPACE,
    is_number,
    is_plain_number,
    is_valid_probability,
    nan_to_null,
    parse_plain_number,
    parse_whole_number,
    read_churn_label,
    strict_churn_label,
    trim_ws,
)

__all__ = [
    "BinSpec",
    "MONTHLY_CHARGE",
    "TENURE_COARSE",
    "TENURE_FINE",
    "UNICODE_WHITESPACE",
    "bin_label",
    "bin_ordinal",
    "is_number",
    "is_plain_number",
    "is_valid_probability",
    "nan_to_null",
    "parse_plain_number",
    "parse_whole_number",
    "read_churn_label",
    "strict_churn_label",
    "trim_ws",
]
