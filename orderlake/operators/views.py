"""The four analytical views over the gold star schema, and their SQL names.

Counts named "orders" are counts of item rows, as the views have always
reported them.  Rates and means are rounded half away from zero in exact
integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.numbers import round_half_up_ratio
from orderlake.operators.gold import UNKNOWN_KEY
from orderlake.operators.percentiles import exact_kth_smallest
from orderlake.sources.lake import scratch_root

VIEW_NAMES = [
    "gold_vw_seller_late_deliveries",
    "gold_vw_delivery_lag_by_state",
    "gold_vw_negative_reviews_mom",
    "gold_vw_anomalous_order_values",
]


def is_late(delivered: str = "delivered_at", due: str = "est_delivery_date"):
    """Delivered strictly after the estimate (09:00 on a midnight due day is late)."""
    return F.col(delivered) > F.col(due)


def _key(fact: DataFrame, party: str) -> str:
    return f"{party}_sk" if f"{party}_sk" in fact.columns else f"{party}_id"


def with_attributes(fact: DataFrame, dimension: DataFrame, party: str, *attributes: str) -> DataFrame:
    """Items of a known ``party`` (customer, seller or product) with attributes of its dimension.

    Joins on the surrogate key if the fact carries it, else on the natural key,
    so a report on the sales fact needs no join to resolve keys first.  Items
    with an unresolved key drop out before the join: they would all meet in one
    task.
    """
    key = _key(fact, party)
    known = fact.where(F.col(key) != UNKNOWN_KEY) if key.endswith("_sk") else fact
    added = [name for name in attributes if name != key]
    return known.drop(*added).join(dimension.select(key, *added), key)


def seller_late_deliveries(fact: DataFrame, dim_seller: DataFrame, dim_product: DataFrame, more_than: int = 5) -> DataFrame:
    """Late-delivery rate per (seller, category) over items with both dates.

    Items whose seller or product key is unresolved drop out with the join; a
    NULL category is a group.  Only groups of more than ``more_than`` items are
    kept.
    """
    f = fact.where(F.col("delivered_at").isNotNull() & F.col("est_delivery_date").isNotNull())
    joined = with_attributes(f, dim_seller, "seller", "seller_id")
    joined = with_attributes(joined, dim_product, "product", "english_category")
    grouped = joined.groupBy("seller_id", "english_category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_late()).alias("late_orders"),
    )
    return grouped.where(F.col("total_orders") > more_than).select(
        "seller_id",
        "english_category",
        "total_orders",
        "late_orders",
        round_half_up_ratio("late_orders * 100", "total_orders", 2).alias("late_delivery_rate_pct"),
    )


def delivery_lag_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Mean calendar days from purchase to delivery per customer state.

    A lag counts date boundaries (23:59 to 00:01 next day is one); negative
    lags are kept.  The mean is over item rows, rounded to one decimal.
    """
    f = fact.where(F.col("delivered_at").isNotNull() & F.col("purchased_at").isNotNull()).withColumn(
        "lag", F.datediff(F.to_date("delivered_at"), F.to_date("purchased_at"))
    )
    joined = with_attributes(f, dim_customer, "customer", "state")
    grouped = joined.groupBy("state").agg(
        F.sum("lag").alias("lag_sum"),
        F.count(F.lit(1)).alias("delivered_order_count"),
    )
    return grouped.select(
        "state",
        round_half_up_ratio("lag_sum", "delivered_order_count", 1).alias("avg_delivery_days"),
        "delivered_order_count",
    )


def negative_reviews_mom(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame, max_score: float = 2.0) -> DataFrame:
    """Monthly negatively reviewed items per category, and the change from
    the category's previous month present.

    Negative is ``0 < score <= max_score`` (0.0 means no review).  Months with
    no negatives have no row, so the change compares with the last month that
    has one; each category's first month has a NULL change.  The window sorts
    one category's months, a few dozen rows, never its items.
    """
    f = fact.where((F.col("review_score") > 0) & (F.col("review_score") <= max_score))
    joined = with_attributes(f, dim_product, "product", "english_category").join(dim_date.select("date_sk", "date"), "date_sk")
    monthly = joined.groupBy("english_category", F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("negative_review_count")
    )
    previous = F.lag("negative_review_count").over(Window.partitionBy("english_category").orderBy("year_month"))
    return monthly.select(
        "english_category",
        "year_month",
        "negative_review_count",
        (F.col("negative_review_count") - previous).alias("mom_increase"),
    )


def _category_values(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    joined = with_attributes(fact, dim_product, "product", "english_category")
    return joined.select("order_id", _key(fact, "product"), "english_category", "total_item_value")


def _above_threshold(values: DataFrame, dim_product: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Items above their category's threshold, which they meet by product.

    Joining items on the category would gather a large category in one task.
    """
    key = _key(values, "product")
    limits = dim_product.select(key, "english_category").join(thresholds, "english_category").select(key, "p95_value")
    return values.join(limits, key).where(F.col("total_item_value") > F.col("p95_value")).select(
        "order_id",
        "english_category",
        F.col("total_item_value").cast("double").alias("total_item_value"),
        F.col("p95_value").cast("double").alias("p95_value"),
    )


def anomalous_order_values(fact: DataFrame, dim_product: DataFrame, percentile: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """Items above their category's approximate 95th percentile of item value.

    The percentile is a mergeable sketch (rank error ``n / accuracy``), built
    partially on every partition and merged per category, so a large category
    never needs a sort.  NULL categories never appear; one order may give
    several rows.
    """
    values = _category_values(fact, dim_product)
    thresholds = (
        values.where(F.col("english_category").isNotNull())
        .groupBy("english_category")
        .agg(F.percentile_approx("total_item_value", percentile, accuracy).alias("p95_value"))
    )
    return _above_threshold(values, dim_product, thresholds)


def anomalous_order_values_exact(
    fact: DataFrame, dim_product: DataFrame, percentile: float = 0.95, materialize: bool = True
) -> DataFrame:
    """As :func:`anomalous_order_values`, with the exact ``ceil(0.95 n)``-th
    smallest value of each category as the threshold.

    The exact order statistic reads the item values several times (sketch,
    counts, bracketed ranks, the final filter).  With ``materialize`` the
    narrow (order, category, value) projection is checkpointed once to the
    shared checkpoint folder, so the fact behind it is computed only once.
    """
    values = _category_values(fact, dim_product)
    if materialize:
        scratch_root(values.sparkSession)
        values = values.checkpoint(eager=True)
    kth = exact_kth_smallest(values, "english_category", "total_item_value", percentile)
    return _above_threshold(values, dim_product, kth.select("english_category", F.col("kth").alias("p95_value")))


def register_tables(gold: dict[str, DataFrame]) -> list[str]:
    """Expose each gold table to SQL as ``gold_<name>``; returns the names."""
    names = []
    for name, df in gold.items():
        df.createOrReplaceTempView(f"gold_{name}")
        names.append(f"gold_{name}")
    return names


def publish_views(spark: SparkSession) -> list[str]:
    """Create or replace the four named views over the registered gold tables.

    Defining a view stores its plan only; no data moves until it is queried.
    """
    f, s, p, c, d = (spark.table(f"gold_{t}") for t in ("fact_order_item", "dim_seller", "dim_product", "dim_customer", "dim_date"))
    seller_late_deliveries(f, s, p).createOrReplaceTempView(VIEW_NAMES[0])
    delivery_lag_by_state(f, c).createOrReplaceTempView(VIEW_NAMES[1])
    negative_reviews_mom(f, p, d).createOrReplaceTempView(VIEW_NAMES[2])
    anomalous_order_values(f, p).createOrReplaceTempView(VIEW_NAMES[3])
    return list(VIEW_NAMES)
