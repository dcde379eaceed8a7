"""Readers and writers."""

from churnwise.sources.sinks import export_results
from churnwise.sources.tables import (
    LEGACY_SUBSCRIBERS_SCHEMA,
    MODEL_COEFFICIENTS_SCHEMA,
    OFFERS_SCHEMA,
    RISK_SCORES_SCHEMA,
    SUBSCRIBERS_SCHEMA,
    MissingColumnError,
    read_customers,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "LEGACY_SUBSCRIBERS_SCHEMA",
    "MODEL_COEFFICIENTS_SCHEMA",
    "MissingColumnError",
    "OFFERS_SCHEMA",
    "RISK_SCORES_SCHEMA",
    "SUBSCRIBERS_SCHEMA",
    "export_results",
    "read_customers",
    "read_table",
    "require_columns",
    "table_path",
]
