"""Right-closed labelled bins for tenure and monthly charge.

Spark's ``Bucketizer`` is left-closed, so bins are written as ``when`` chains that give
both a label and an ordinal (1-based, NULL with the label).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BinSpec:
    """Bins ``(edges[i], edges[i+1]]``; the first bin also holds its lower edge when
    ``include_lowest``. ``None`` as an edge means unbounded."""

    edges: tuple[float | None, ...]
    labels: tuple[str, ...]
    include_lowest: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("a bin spec needs one more edge than labels")


# Fine tenure bands: up to 3, (3,6], (6,12], (12,24], (24,36], (36,48], (48,60], above 60.
TENURE_FINE = BinSpec(
    edges=(None, 3, 6, 12, 24, 36, 48, 60, None),
    labels=("0-3", "4-6", "7-12", "13-24", "25-36", "37-48", "49-60", "61+"),
)

# Coarse tenure bins: [0,12], (12,24], (24,48], (48,72]; other tenure has no bin.
TENURE_COARSE = BinSpec(
    edges=(0, 12, 24, 48, 72),
    labels=("0-12", "13-24", "25-48", "49-72"),
    include_lowest=True,
)

# Monthly charge bins: [0,35], (35,70], (70,100], above 100; negative has no bin.
MONTHLY_CHARGE = BinSpec(
    edges=(0, 35, 70, 100, None),
    labels=("0-35", "35-70", "70-100", "100+"),
    include_lowest=True,
)


def _bin_conditions(x: Column, spec: BinSpec) -> list[Column]:
    conds = []
    for i in range(len(spec.labels)):
        lo, hi = spec.edges[i], spec.edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((x >= lo) if (i == 0 and spec.include_lowest) else (x > lo))
        if hi is not None:
            cond = cond & (x <= hi)
        conds.append(cond)
    return conds


def bin_label(c: str | Column, spec: BinSpec) -> Column:
    """Label of the right-closed bin holding the value; NULL for NULL, NaN or out of range."""
    x = F.col(c) if isinstance(c, str) else c
    x = F.nanvl(x.cast("double"), F.lit(None).cast("double"))
    out = None
    for cond, label in zip(_bin_conditions(x, spec), spec.labels):
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def bin_ordinal(c: str | Column, spec: BinSpec) -> Column:
    """1-based position of the value's bin in ``spec``; NULL with the label."""
    x = F.col(c) if isinstance(c, str) else c
    x = F.nanvl(x.cast("double"), F.lit(None).cast("double"))
    out = None
    for i, cond in enumerate(_bin_conditions(x, spec), start=1):
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out.cast("int")
