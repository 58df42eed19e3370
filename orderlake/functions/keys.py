"""Key expressions: surrogate keys and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.sql import date_key_sql, surrogate_key_sql, year_month_sql


def surrogate_key(natural_key: Column | str) -> Column:
    """A stable, non-negative 64-bit surrogate key from a natural key.

    The key is the first 63 bits of the MD5 of the key text, so
    it depends on the natural key alone: the same on every run, at every scale
    and in every partition, with no global sort or counter.  It is never
    negative, so it can never be the -1 "unknown" marker.  Collisions are
    possible in principle; dimensions verify uniqueness when they are built.
    """
    if isinstance(natural_key, str):
        return F.expr(surrogate_key_sql(natural_key))
    return F.shiftrightunsigned(F.conv(F.substring(F.md5(natural_key.cast("string")), 1, 16), 16, -10).cast("long"), 1)


def date_key(date: Column | str) -> Column:
    """``yyyyMMdd`` as an int: 2017-03-05 gives 20170305; NULL stays NULL."""
    if isinstance(date, str):
        return F.expr(date_key_sql(date))
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def year_month(ts: Column | str) -> Column:
    """The ``yyyy-MM`` month label of a date or timestamp."""
    if isinstance(ts, str):
        return F.expr(year_month_sql(ts))
    return F.date_format(ts, "yyyy-MM")
