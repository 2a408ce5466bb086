"""Exact arithmetic helpers.

Money and ratios are summed and averaged as decimals so that rounding half-up to a few places
gives the same digits whatever the partitioning or summation order; doubles are produced last.
Spark's `round` rounds half-up, on decimals exactly and on doubles by their shortest decimal form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type a double takes when it joins exact arithmetic: 16 integer digits, 8 fraction digits.
EXACT = "decimal(24,8)"
# Decimal type for counts in exact ratios.
COUNT = "decimal(20,0)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact(col: str | Column) -> Column:
    """A double (or int) as an exact decimal."""
    return _c(col).cast(EXACT)


def round_half_up(col: str | Column, places: int, as_type: str = "double") -> Column:
    """Round half-up to `places`, then cast (double by default)."""
    return F.round(_c(col), places).cast(as_type)


def exact_sum(col: str | Column) -> Column:
    """Sum done in decimal, so partition order cannot change the digits (NULLs ignored)."""
    return F.sum(exact(col))


def exact_avg(col: str | Column) -> Column:
    """Mean done in decimal, to 21 places, so that it is rounded once (NULL when there is no value).

    Holds for sums under 10^16 and fewer than 10^12 values.
    """
    return F.try_divide(F.sum(exact(col)).cast(EXACT), F.count(exact(col)).cast("decimal(12,0)"))


def guarded_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as an exact decimal when den > 0, else NULL."""
    d = _c(den)
    return F.when(d > 0, F.try_divide(exact(num), exact(d)))


def share(part: str | Column, whole: str | Column, places: int = 4) -> Column:
    """Count ratio part / whole rounded half-up to `places`; 0.0 when whole is 0 or NULL."""
    w = _c(whole)
    ratio = F.try_divide(_c(part).cast(COUNT), w.cast(COUNT))
    return F.when(w > 0, round_half_up(ratio, places)).otherwise(F.lit(0.0))
