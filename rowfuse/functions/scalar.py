"""Row-level derivations as built-in column expressions (whole-stage codegen).

NaN is treated as missing before any comparison: Spark orders NaN above
every number, so ``NaN > 0`` would otherwise be true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: Column | str) -> Column:
    """NaN becomes null; every other value (infinities included) is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def positive(c: Column | str) -> Column:
    """``c > 0`` where a null or NaN value is simply not positive."""
    return F.coalesce(missing_as_null(c) > 0, F.lit(False))


def spend_flags(total: Column | str, part: Column | str) -> dict[str, Column]:
    """Three 0/1 flags: any spend; component spend; spend without the component.

    A comparison with a missing value is false.
    """
    t, p = missing_as_null(total), missing_as_null(part)
    any_spend = F.coalesce(t > 0, F.lit(False))
    part_spend = F.coalesce((p > 0) & (t > 0), F.lit(False))
    other_only = F.coalesce((p == 0) & (t > 0), F.lit(False))
    return {
        "any_spend": any_spend.cast("int"),
        "part_spend": part_spend.cast("int"),
        "other_only": other_only.cast("int"),
    }


def guarded_log(c: Column | str) -> Column:
    """``ln(x)`` where x > 0, otherwise 0 (not ``ln(1 + x)``); +inf stays +inf."""
    c = _col(c)
    return F.when(positive(c), F.log(c)).otherwise(F.lit(0.0))


def case_recode(rules: list[tuple[Column, str]], default: str) -> Column:
    """First true rule wins, otherwise ``default``; null conditions count as false."""
    expr = None
    for cond, label in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def person_type(child: Column | str, fchild: Column | str) -> Column:
    """Merge the child flags into 'mchild', 'fchild' or 'adult'."""
    child, fchild = _col(child), _col(fchild)
    return case_recode(
        [
            ((child == 1) & (fchild == 0), "mchild"),
            ((child == 1) & (fchild == 1), "fchild"),
            (child == 0, "adult"),
        ],
        "adult",
    )


# A packed reading is well formed when it is ASCII digits, '/', ASCII digits.
PACKED_PAIR_PATTERN = r"\A[0-9]+/[0-9]+\z"


def split_pair(c: Column | str) -> dict[str, Column]:
    """Split 'a/b' into two integers and a malformed flag.

    Null input gives nulls and ``malformed = false``; any other shape gives
    nulls and ``malformed = true``. Values too large for an int are malformed.
    """
    c = _col(c)
    ok = c.rlike(PACKED_PAIR_PATTERN)
    first = F.split_part(c, F.lit("/"), F.lit(1)).try_cast("int")
    second = F.split_part(c, F.lit("/"), F.lit(2)).try_cast("int")
    good = ok & first.isNotNull() & second.isNotNull()
    return {
        "first": F.when(good, first),
        "second": F.when(good, second),
        "malformed": F.when(c.isNull(), F.lit(False)).otherwise(~good),
    }


def parse_top_coded(c: Column | str, label: str, value: int, cap: int) -> dict[str, Column]:
    """Parse a digit string where one whole-value ``label`` stands for ``value``.

    Null or '' gives null. Any other text, a number too large for an int
    included, stops the job with an error.
    Returns the integer and a flag for ``integer >= cap``.
    """
    c = _col(c)
    digits = c.rlike(r"\A[0-9]+\z") & c.try_cast("int").isNotNull()
    years = (
        F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("int"))
        .when(c == F.lit(label), F.lit(value))
        .when(digits, c.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("unparseable value: "), c)).cast("int"))
    )
    return {"years": years, "top_coded": years >= F.lit(cap)}
