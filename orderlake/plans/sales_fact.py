"""The stored sales fact: built once, then brought up to date by each delivery.

A delivery touches few orders.  Only the rows of these orders are built again, from
all that bronze holds about them, and only purchase months in which a row differs are
written again.  So applying a delivery twice changes nothing, and a run that stopped
is simply repeated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import silver as S
from orderlake.operators.lookup import mostly_wanted
from orderlake.plans.jobs import FACT_PARTITION, LOADED_AT, Lake, read_bronze
from orderlake.plans.layers import StoredSilver, build_fact_sales
from orderlake.sources.lake import overwrite_table, read_table, replace_partitions, scratch_root, table_exists

#: The datasets that the fact is built from, and how each is cleaned.
CLEANERS = {
    "orders": S.clean_orders,
    "order_items": S.clean_order_items,
    "payments": S.clean_payments,
    "reviews": S.clean_reviews,
}
FACT = "fact_sales"


def _fact(bronze: dict[str, DataFrame]) -> DataFrame:
    return build_fact_sales(StoredSilver({name: clean(bronze[name]) for name, clean in CLEANERS.items()}))


def refresh_sales_fact(spark: SparkSession, lake: Lake, loaded_since: dt.datetime | None = None) -> DataFrame:
    """Store the sales fact, or bring it up to date with what was landed since an instant.

    Returns the purchase months that hold a new or different row (``partition_year_month``);
    a month that only lost rows is written again too, but isn't listed.  Every dataset's
    cleaning looks at one order at a time, so orders that the delivery doesn't name keep
    their rows.
    """
    path = lake.gold(FACT)
    bronze = {name: read_bronze(spark, lake, name) for name in CLEANERS}
    if loaded_since is None or not table_exists(spark, path):
        overwrite_table(_fact(bronze), path, FACT_PARTITION)
        return read_table(spark, path).select(FACT_PARTITION).distinct()
    scratch_root(spark)
    recent = [rows.where(F.col(LOADED_AT) >= F.lit(loaded_since)).select("order_id") for rows in bronze.values()]
    named = reduce(DataFrame.unionAll, recent).distinct().checkpoint()
    stored = read_table(spark, path)

    def of_named(rows: DataFrame) -> DataFrame:
        # Spark would move a semi join before the lookup; the ids are distinct, so an inner one finds the same rows.
        return mostly_wanted(rows, named, "order_id").join(named, "order_id").select(rows.columns)

    rebuilt = _fact({name: of_named(rows) for name, rows in bronze.items()})
    rebuilt = rebuilt.select(*stored.columns).checkpoint()
    old = of_named(stored).select(*stored.columns)
    new_rows = rebuilt.exceptAll(old).select(FACT_PARTITION, F.lit(1).alias("new"))
    lost_rows = old.exceptAll(rebuilt).select(FACT_PARTITION, F.lit(0).alias("new"))
    months = new_rows.unionAll(lost_rows).groupBy(FACT_PARTITION).agg(F.max("new").alias("new")).checkpoint()
    values = [row[0] for row in months.collect()]  # at most one for each month of the shop's history
    if values:
        within = F.col(FACT_PARTITION).isin([value for value in values if value is not None])
        within = within | F.col(FACT_PARTITION).isNull() if None in values else within
        kept = stored.where(within).join(named, "order_id", "left_anti").select(*stored.columns)
        replace_partitions(kept.unionAll(rebuilt.where(within)), path, FACT_PARTITION, months)
    return months.where("new = 1").select(FACT_PARTITION)
