"""Keyless and row-identity joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..core import qcol, with_ordinal


def positional_join(
    left: DataFrame,
    right: DataFrame,
    order_cols: list[str],
    left_cols: dict[str, str],
    right_cols: dict[str, str],
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Each side gets a dense position in ``order_cols`` order; the two sides
    must have equal row counts, otherwise the job fails. ``left_cols`` and
    ``right_cols`` map source columns to output names. The pairing is one
    equi-join on the position.
    """
    lpos = with_ordinal(left, order_cols, "position")
    rpos = with_ordinal(right, order_cols, "position")
    n_left, n_right = lpos.count(), rpos.count()
    if n_left != n_right:
        raise ValueError(f"positional join needs equal row counts, got {n_left} and {n_right}")
    lsel = lpos.select("position", *[qcol(c).alias(a) for c, a in left_cols.items()])
    rsel = rpos.select("position", *[qcol(c).alias(a) for c, a in right_cols.items()])
    return lsel.join(rsel, "position")


def attach_columns(
    base: DataFrame, other: DataFrame, key: str, columns: list[str], dedupe: bool = True
) -> DataFrame:
    """Bring ``columns`` from ``other`` by ``key``; unmatched base rows get nulls.

    With ``dedupe`` exact repeated rows of ``other`` count once. Every base
    row is kept, repeated base rows included.
    """
    src = other.distinct() if dedupe else other
    return base.join(src.select(key, *columns), key, "left")
