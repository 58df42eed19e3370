"""What the columns of a table hold, to compare a landed table with its delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_profile(table: DataFrame, *left_out: str) -> DataFrame:
    """One row per column: ``column_name``, ``filled`` values and ``distinct_values`` among them.

    Empty text counts as NULL; a column of an empty table has 0 of both.  Equal values of a
    column are added up within tasks before the shuffle, so one frequent value is no burden.
    """
    names = [name for name in table.columns if name not in left_out]

    def values(column: Callable[[str], Column]) -> Column:
        return F.inline(F.array(*(F.struct(F.lit(name).alias("column_name"), column(name).alias("value")) for name in names)))

    each = table.select(values(lambda name: F.nullif(F.col(f"`{name}`").cast("string"), F.lit(""))))
    # A row without values for each column, so that none is missing from the result.
    every = table.sparkSession.range(1).select(values(lambda name: F.lit(None).cast("string")))
    counted = each.unionAll(every).groupBy("column_name", "value").agg(F.count("value").alias("n"))
    return counted.groupBy("column_name").agg(F.sum("n").alias("filled"), F.count("value").alias("distinct_values"))
