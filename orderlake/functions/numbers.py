"""Exact numeric expressions: half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.sql import round_half_up_ratio_sql


def round_half_up_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both sides are SQL expressions over integer counts (``"late * 100"``).  The
    rounding is exact integer arithmetic, ``floor((2 |a| 10^d + b) / (2 b))``,
    so a value on a rounding boundary is never nudged by binary floating
    point.  NULL when the denominator is zero or NULL.
    """
    return F.expr(round_half_up_ratio_sql(numerator, denominator, digits))
