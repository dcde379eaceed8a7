"""Reference SQL for the jobs, one ``<query>.sql`` file per job in ``sql/``.

Each statement is written plainly (global windows, direct quantiles) over the raw
tables registered as views under their names, so it checks the distributed plans
independently. The statements run on DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text for every job that has a reference statement."""
    folder = resources.files("churnwise.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
