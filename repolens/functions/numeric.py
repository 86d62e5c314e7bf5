"""Exact decimal ratios.

Shares are rounded half away from zero to two decimals from exact integer
arithmetic, so the result never depends on an intermediate binary double or
on a decimal division that was already rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "DECIMAL(38,0)"


def half_up_ratio(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """``round(scale * num / den, 2)`` rounded half away from zero, as decimal(38,2).

    NULL when either side is NULL or the denominator is 0. Works for any sign.
    """
    n = (F.col(num) if isinstance(num, str) else num).cast(_D)
    d = (F.col(den) if isinstance(den, str) else den).cast(_D)
    factor = F.lit(2 * 100 * scale).cast(_D)
    abs_n, abs_d = F.abs(n), F.abs(d)
    # hundredths = floor((2*100*scale*|n| + |d|) / (2*|d|)), an integer division
    numerator = abs_n * factor + abs_d
    denominator = abs_d * F.lit(2).cast(_D)
    hundredths = F.call_function("div", numerator, denominator).cast(_D)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1)).cast(_D)
    value = (sign * hundredths * F.lit(0.01).cast("DECIMAL(2,2)")).cast("DECIMAL(38,2)")
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast("DECIMAL(38,2)")).otherwise(value)


def percent_of(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den`` rounded half away from zero to two decimals."""
    return half_up_ratio(num, den, scale=100)
