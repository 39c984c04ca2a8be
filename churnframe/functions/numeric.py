"""Exact decimal ratios and means.

Spark turns integer ``/`` and ``avg`` of integers into doubles, and a quotient
of wide decimals keeps as few as six places, so a ratio that sits near a
rounding boundary can round the wrong way.  These helpers cast both operands to
decimals whose quotient keeps 18 places before rounding half away from zero,
which reproduces exact decimal arithmetic for realistic counts and sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num_type(scale: int) -> str:
    # 20 integer digits: with a decimal(20,0) divisor the quotient keeps 18 places.
    return f"decimal({20 + scale},{scale})"


def exact_ratio(num: Column, den: Column, scale: int, out_type: str, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    NULL when either side is NULL or the divisor is 0.
    """
    q = F.try_divide(num.cast(_num_type(num_scale)), den.cast("decimal(20,0)"))
    return F.round(q, scale).cast(out_type)


def exact_pct(num: Column, den: Column, scale: int, out_type: str, num_scale: int = 0) -> Column:
    """``num / den * 100`` rounded once, half away from zero."""
    return exact_ratio(num * F.lit(100), den, scale, out_type, num_scale)


def exact_quotient(num: Column, den: Column, scale: int, out_type: str, num_scale: int, den_scale: int) -> Column:
    """``num / den`` for two decimals, rounded half away from zero."""
    q = F.try_divide(num.cast(_num_type(num_scale)), den.cast(f"decimal({20 + den_scale},{den_scale})"))
    return F.round(q, scale).cast(out_type)


def exact_mean(c: Column, scale: int, out_type: str, value_scale: int = 0, factor: int = 1) -> Column:
    """Aggregate: the exact mean of non-NULL values times ``factor``, rounded once."""
    total = F.sum(c)
    if factor != 1:
        total = total * F.lit(factor)
    return exact_ratio(total, F.count(c), scale, out_type, num_scale=value_scale)

