"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pyarrow as pa

TABLES = ("subscribers", "risk_scores", "legacy_subscribers", "offers", "model_coefficients")


def duck(sql: str, data_dir: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    """A value in the form that both engines share. NaN becomes a word, so that it differs
    from NULL and equals itself."""
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        return "NaN" if math.isnan(v) else float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.UTC).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(map(_norm, v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(map(_norm, v))
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(table: pa.Table) -> list[tuple]:
    return [_norm(list(row.values())) for row in table.to_pylist()]


def _sort_key(row: tuple):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def compare(spark_df, sql: str, data_dir: str, key: list[str] | None = None,
            rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Problems found comparing the two results (empty when they agree)."""
    got = spark_df.toArrow()
    want = duck(sql, data_dir)
    problems = []
    if got.column_names != want.column_names:
        problems.append(f"columns differ: {got.column_names} vs {want.column_names}")
        return problems
    cols = got.column_names
    g, w = rows_of(got), rows_of(want)
    if len(g) != len(w):
        problems.append(f"row counts differ: spark {len(g)} vs sql {len(w)}")
    if key:
        idx = [cols.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in g}
        wk = {tuple(r[i] for i in idx): r for r in w}
        if len(gk) != len(g):
            problems.append("spark result repeats a key")
        for k in sorted(set(gk) | set(wk), key=_sort_key):
            a, b = gk.get(k), wk.get(k)
            if a is None or b is None:
                problems.append(f"key {k} only in {'sql' if a is None else 'spark'}")
            elif not _close(a, b, rel, abs_):
                problems.append(f"key {k}: spark {a} vs sql {b}")
            if len(problems) > 10:
                break
    else:
        for a, b in zip(sorted(g, key=_sort_key), sorted(w, key=_sort_key)):
            if not _close(a, b, rel, abs_):
                problems.append(f"spark {a} vs sql {b}")
                if len(problems) > 10:
                    break
    return problems
