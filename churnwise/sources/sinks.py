"""Writers for result tables: headered CSV in sort order, nested JSON and plain text.

Writes are distributed: no ``coalesce(1)`` on customer rows. A sorted write keeps the
order across part files (Spark range-partitions the sort, so part ``i`` precedes
part ``i + 1``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def export_results(
    df: DataFrame,
    path: str,
    format: str = "csv",
    order_by: Sequence[str | Column] = (),
    mode: str = "overwrite",
) -> str:
    """Write ``df`` to ``path`` as ``csv`` (headered), ``json``, ``parquet`` or ``text``.

    ``text`` needs a single string column. Returns the path written.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode(mode)
    if format == "csv":
        # Spark's CSV writer trims cells by default; keep them exactly as they are. Quotes in a
        # cell are doubled, as spreadsheets and pandas do.
        writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(path)
    elif format == "json":
        writer.json(path)
    elif format == "parquet":
        writer.parquet(path)
    elif format == "text":
        if len(out.columns) != 1:
            raise ValueError("text output needs exactly one string column")
        writer.text(path)
    else:
        raise ValueError(f"unknown output format: {format}")
    return path
