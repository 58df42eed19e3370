"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.sql import trim_spaces_sql, upper_trimmed_sql


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, non-breaking spaces and other white space are part of the value.
    """
    if isinstance(col, str):
        return F.expr(trim_spaces_sql(col))
    return F.trim(col, F.lit(" "))


def upper_trimmed(col: Column | str) -> Column:
    """Trim U+0020 spaces and upper-case, keeping accents (``são`` -> ``SÃO``)."""
    if isinstance(col, str):
        return F.expr(upper_trimmed_sql(col))
    return F.upper(trim_spaces(col))
