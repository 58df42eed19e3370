"""Audits of the cleaning steps and business reports over the star schema.

Audits show what the silver layer fixed or dropped (status spellings, zip
spellings, untranslated categories, orphans); reports are further cuts of the
gold fact (monthly sales, seller scorecards, delivery outcomes, routes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import round_half_up_ratio
from orderlake.functions.text import upper_trimmed
from orderlake.operators import silver as S
from orderlake.operators.views import is_late, with_attributes


def order_status_audit(raw_orders: DataFrame) -> DataFrame:
    """Each raw status text, its cleaned form, its rows and distinct orders."""
    return raw_orders.groupBy(F.col("order_status").alias("raw_status")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("order_id").alias("orders"),
    ).select("raw_status", upper_trimmed("raw_status").alias("clean_status"), "raw_rows", "orders")


def zip_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """Centroid of every point of each zip, whatever the city spelling."""
    points = S.normalised_geolocation(raw_geolocation)
    return points.groupBy("zip_prefix").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("point_count"),
        F.count_distinct(F.struct("city", "state")).alias("spellings"),
    )


def geolocation_spelling_conflicts(raw_geolocation: DataFrame) -> DataFrame:
    """Zips with several (city, state) spellings, each with its point count,
    and which one the silver geolocation keeps."""
    spellings = S.geolocation_spellings(raw_geolocation)
    chosen = S.clean_geolocation(raw_geolocation).select(
        "zip_prefix", F.col("city").alias("_c"), F.col("state").alias("_s"), F.lit(True).alias("_chosen")
    )
    per_zip = spellings.groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("_groups"))
    conflicted = spellings.join(per_zip.where(F.col("_groups") >= 2), "zip_prefix", "left_semi")
    joined = conflicted.join(
        chosen,
        (conflicted["zip_prefix"] == chosen["zip_prefix"])
        & conflicted["city"].eqNullSafe(chosen["_c"])
        & conflicted["state"].eqNullSafe(chosen["_s"]),
        "left",
    )
    return joined.select(
        conflicted["zip_prefix"], "city", "state", "points", F.coalesce(F.col("_chosen"), F.lit(False)).alias("chosen")
    )


def category_translation_gaps(products: DataFrame, categories: DataFrame, order_items: DataFrame) -> DataFrame:
    """Categories the seed does not translate (NULL included), with products and items."""
    seed = categories.select("source_category").where(F.col("source_category").isNotNull())
    gaps = products.select("product_id", "source_category").join(seed, "source_category", "left_anti")
    per_product_items = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_items"))
    joined = gaps.join(per_product_items, "product_id", "left")
    return joined.groupBy("source_category").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items"),
    )


def orphan_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items whose order is unknown, or whose product or seller is NULL or unknown."""
    o = orders.select(F.col("order_id").alias("_o"), F.lit(True).alias("_has_order"))
    p = products.select(F.col("product_id").alias("_p"), F.lit(True).alias("_has_product"))
    s = sellers.select(F.col("seller_id").alias("_s"), F.lit(True).alias("_has_seller"))
    i = order_items.select("order_id", "order_item_id", "product_id", "seller_id")
    joined = (
        i.join(o, i["order_id"] == o["_o"], "left")
        .join(p, F.col("product_id") == p["_p"], "left")
        .join(s, F.col("seller_id") == s["_s"], "left")
    )
    flagged = joined.select(
        "order_id",
        "order_item_id",
        F.col("_has_order").isNull().alias("missing_order"),
        F.col("_has_product").isNull().alias("missing_product"),
        F.col("_has_seller").isNull().alias("missing_seller"),
    )
    return flagged.where(F.col("missing_order") | F.col("missing_product") | F.col("missing_seller"))


def orders_without_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders no item names; they never reach the sales fact."""
    return orders.join(order_items.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_status", "purchased_at"
    )


def _item_value_by_order(order_items: DataFrame) -> DataFrame:
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("item_price") + F.col("freight_cost")).cast("decimal(28,2)").alias("item_value"),
    )


def unpaid_orders(orders: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with items but no payment row, with their item count and value."""
    values = _item_value_by_order(order_items)
    unpaid = values.join(payments.select("order_id"), "order_id", "left_anti")
    return orders.select("order_id", "order_status").join(unpaid, "order_id").select(
        "order_id", "order_status", "items", "item_value"
    )


def payment_reconciliation(orders: DataFrame, order_items: DataFrame, payments_by_order: DataFrame) -> DataFrame:
    """Orders whose payments differ from their items' value (NULL counts as different)."""
    values = _item_value_by_order(order_items).join(orders.select("order_id"), "order_id", "left_semi")
    paid = payments_by_order.select("order_id", F.col("total_payment_value").cast("decimal(28,2)").alias("paid"))
    joined = values.join(paid, "order_id")
    return joined.where(~F.col("paid").eqNullSafe(F.col("item_value")) | F.col("paid").isNull() | F.col("item_value").isNull()).select(
        "order_id", "item_value", "paid", (F.col("paid") - F.col("item_value")).alias("difference")
    )


def monthly_sales_by_category(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Items, revenue, freight and orders per month and category."""
    joined = fact_sales.select("order_id", "product_id", "item_price", "freight_cost", "partition_year_month").join(
        dim_product.select("product_id", "english_category"), "product_id", "left"
    )
    return joined.groupBy("partition_year_month", "english_category").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("item_price").alias("revenue"),
        F.sum("freight_cost").alias("freight"),
        F.count_distinct("order_id").alias("orders"),
    )


def late_delivery_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Late-delivery rate per customer state, by the seller view's rule."""
    f = fact.where(F.col("delivered_at").isNotNull() & F.col("est_delivery_date").isNotNull())
    grouped = with_attributes(f, dim_customer, "customer", "state").groupBy("state").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(is_late()).alias("late_items")
    )
    return grouped.select(
        "state", "items", "late_items", round_half_up_ratio("late_items * 100", "items", 2).alias("late_rate_pct")
    )


def seller_scorecard(fact_sales: DataFrame) -> DataFrame:
    """Per seller: items, revenue, delivered and late items, mean review, active months.

    A seller with a large share of all items is one group like any other: the
    aggregate combines its rows on every partition before the shuffle.
    """
    delivered = F.col("delivered_at").isNotNull() & F.col("est_delivery_date").isNotNull()
    return (
        fact_sales.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("item_price").alias("revenue"),
            F.count_if(delivered).alias("delivered_items"),
            F.count_if(delivered & is_late()).alias("late_items"),
            F.avg(F.when(F.col("review_score") > 0, F.col("review_score"))).alias("avg_review"),
            F.count_distinct("partition_year_month").alias("months"),
        )
    )


def repeat_buyers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """People (customer_unique_id) with at least two distinct orders."""
    joined = orders.select("order_id", "customer_id", "purchased_at").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    per_person = joined.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
    )
    return per_person.where(F.col("orders") >= 2)


def review_score_by_delivery_outcome(fact_sales: DataFrame) -> DataFrame:
    """Mean review of reviewed items by delivery outcome."""
    outcome = (
        F.when(F.col("delivered_at").isNull(), F.lit("undelivered"))
        .when(F.col("est_delivery_date").isNull(), F.lit("no_estimate"))
        .when(is_late(), F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    return (
        fact_sales.where(F.col("review_score") > 0)
        .groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("items"), F.avg("review_score").alias("avg_score"))
    )


def freight_ratio_by_route(fact_sales: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Freight against price per seller-state to customer-state route."""
    joined = (
        fact_sales.select("seller_id", "customer_id", "item_price", "freight_cost")
        .join(dim_seller.select("seller_id", F.col("state").alias("seller_state")), "seller_id")
        .join(dim_customer.select("customer_id", F.col("state").alias("customer_state")), "customer_id")
    )
    grouped = joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("freight_cost").alias("freight"),
        F.sum("item_price").alias("price"),
    )
    return grouped.select(
        "seller_state",
        "customer_state",
        "items",
        "freight",
        "price",
        F.when(F.col("price") != 0, F.col("freight").cast("double") / F.col("price").cast("double")).alias("freight_ratio"),
    )


def category_value_percentiles(fact: DataFrame, dim_product: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of item value per category."""
    joined = with_attributes(fact, dim_product, "product", "english_category")
    qs = F.percentile_approx("total_item_value", F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.95)]), accuracy)
    grouped = (
        joined.where(F.col("english_category").isNotNull())
        .groupBy("english_category")
        .agg(F.count("total_item_value").alias("items"), qs.alias("_q"))
    )
    return grouped.select(
        "english_category",
        "items",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))],
    )


__all__ = [
    "category_translation_gaps",
    "category_value_percentiles",
    "freight_ratio_by_route",
    "geolocation_coverage",
    "geolocation_spelling_conflicts",
    "late_delivery_by_state",
    "monthly_sales_by_category",
    "order_status_audit",
    "orders_without_items",
    "orphan_order_items",
    "payment_reconciliation",
    "repeat_buyers",
    "review_score_by_delivery_outcome",
    "seller_monthly_late_rate",
    "seller_scorecard",
    "unpaid_orders",
    "zip_centroids",
]


def seller_monthly_late_rate(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered items with an estimate, late
    ones and the late share, to see when a seller's delays began."""
    f = fact.where(F.col("delivered_at").isNotNull() & F.col("est_delivery_date").isNotNull())
    grouped = with_attributes(f, dim_seller, "seller", "seller_id").groupBy(
        "seller_id", F.col("partition_year_month").alias("year_month")
    ).agg(F.count(F.lit(1)).alias("items"), F.count_if(is_late()).alias("late_items"))
    return grouped.select(
        "seller_id", "year_month", "items", "late_items",
        round_half_up_ratio("late_items * 100", "items", 2).alias("late_rate_pct"),
    )


def geolocation_coverage(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customers and sellers whose zip has no geolocation point, per party and state.

    Such parties keep their own city and state in the dimensions and have no
    coordinates.
    """
    zips = geolocation.select(F.col("zip_prefix").alias("_zip"))
    parties = customers.select(
        F.lit("customer").alias("party"), F.col("customer_zip_prefix").alias("zip_prefix"), F.col("customer_state").alias("state")
    ).unionByName(
        sellers.select(F.lit("seller").alias("party"), F.col("seller_zip_prefix").alias("zip_prefix"), F.col("seller_state").alias("state"))
    )
    unmatched = parties.join(zips, parties["zip_prefix"] == zips["_zip"], "left_anti")
    return unmatched.groupBy("party", "state").agg(F.count(F.lit(1)).alias("parties"))


EARTH_RADIUS_KM = 6371


def great_circle_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    """SQL for the distance in km between two points in degrees, by the haversine formula; 0 for equal points."""
    across = f"pow(sin(radians({to_lat} - {from_lat}) / 2), 2)"
    along = f"cos(radians({from_lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lon} - {from_lon}) / 2), 2)"
    return f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({across} + {along}, 1)))"


def delivery_by_distance(sales: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame, step_km: int = 100) -> DataFrame:
    """Mean freight and delivery days of items by how far the seller is from the customer.

    Only items whose two parties both have coordinates count.
    """
    located = "latitude IS NOT NULL AND longitude IS NOT NULL"
    sellers = dim_seller.where(located).selectExpr("seller_id", "latitude AS s_lat", "longitude AS s_lon")
    customers = dim_customer.where(located).selectExpr("customer_id", "latitude AS c_lat", "longitude AS c_lon")
    days = "datediff(to_date(delivered_at), to_date(purchased_at))"  # NULL if either time is missing
    items = sales.join(sellers, "seller_id").join(customers, "customer_id").selectExpr(
        f"CAST(floor({great_circle_km('s_lat', 's_lon', 'c_lat', 'c_lon')} / {step_km}) * {step_km} AS INT) AS distance_from_km",
        "freight_cost",
        f"{days} AS days",
    )
    return items.groupBy("distance_from_km").agg(
        F.count("*").alias("items"),
        F.avg("freight_cost").cast("double").alias("avg_freight"),
        F.count("days").alias("delivered_items"),
        F.avg("days").alias("avg_delivery_days"),
    )
