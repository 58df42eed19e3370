"""Reports on how fast reviews are answered, why items are late and who buys again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.sql import parse_timestamp_sql


def review_response_time(reviews: DataFrame, fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Days from a review's creation to its answer, per category of its order's items.

    A review counts once for each category, however many items of it were
    ordered.  Days are boundaries between dates.
    """
    categories = (
        fact_sales.select("order_id", "product_id")
        .join(dim_product.select("product_id", "english_category"), "product_id")
        .select("order_id", "english_category")
        .distinct()
    )
    days = F.datediff(F.to_date("review_answer_timestamp"), F.to_date("review_creation_date"))
    return (
        reviews.select("order_id", days.alias("days"))
        .join(categories, "order_id")
        .groupBy("english_category")
        .agg(F.count("*").alias("reviews"), F.count("days").alias("answered"), F.avg("days").alias("avg_response_days"))
    )


def late_delivery_causes(items: DataFrame, orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Late items per seller: handed to the carrier after the limit, delayed on the way, or unknown."""
    limits = raw_items.selectExpr(
        "order_id", "CAST(order_item_id AS INT) AS order_item_id", f"{parse_timestamp_sql('shipping_limit_date')} AS limit_at"
    )
    limits = limits.groupBy("order_id", "order_item_id").agg(F.max("limit_at").alias("limit_at"))
    late = orders.where("delivered_at > est_delivery_date").select("order_id", "carrier_handoff")
    after = F.col("carrier_handoff") > F.col("limit_at")
    return (
        items.where("seller_id IS NOT NULL")
        .select("order_id", "order_item_id", "seller_id")
        .join(late, "order_id")
        .join(limits, ["order_id", "order_item_id"], "left")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("late_items"),
            F.count_if(after).alias("seller_late"),
            F.count_if(~after).alias("transit_late"),
            F.count_if(after.isNull()).alias("unknown_cause"),
        )
    )


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of the buyers who first ordered in a month that order again in later months."""
    month = F.year("purchased_at") * 12 + F.month("purchased_at")
    active = (
        orders.where("purchased_at IS NOT NULL")
        .select("customer_id", month.alias("month"))
        .join(customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", "month")
        .distinct()
    )
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    label = F.format_string("%04d-%02d", F.floor((F.col("cohort") - 1) / 12), (F.col("cohort") - 1) % 12 + 1)
    return (
        active.join(first, "customer_unique_id")
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later"))
        .agg(F.count("*").alias("buyers"))
        .join(sizes, "cohort")
        .select(
            label.alias("cohort_month"), "months_later", "buyers", "cohort_size", (F.col("buyers") / F.col("cohort_size")).alias("share")
        )
    )
