"""Array-column helpers for embedded rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..core import qcol


def valid_vector(c: Column | str, dim: int) -> Column:
    """True for a non-null array of exactly ``dim`` finite entries."""
    c = qcol(c) if isinstance(c, str) else c
    finite = F.forall(
        c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    return F.coalesce(c.isNotNull() & (F.size(c) == dim) & finite, F.lit(False))


def pack_floats(cols: list[str]) -> Column:
    """Pack ordered numeric columns into one ``array<float>`` value."""
    return F.array(*[qcol(c).cast("float") for c in cols])


def pack_doubles(cols: list[str]) -> Column:
    return F.array(*[qcol(c).cast("double") for c in cols])
