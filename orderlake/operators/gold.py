"""Gold star schema: dimensions, order roll-ups and the item-grain fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.keys import date_key, surrogate_key
from orderlake.functions.sql import as_, date_key_sql, quote, year_month_sql

UNKNOWN_KEY = -1

FACT_SALES_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "customer_id",
    "seller_id",
    "order_status",
    "purchased_at",
    "purchase_date",
    "approved_at",
    "carrier_handoff",
    "delivered_at",
    "est_delivery_date",
    "item_price",
    "freight_cost",
    "total_item_value",
    "review_score",
    "total_payment_value",
    "partition_year_month",
]


def _enrich_with_geolocation(party: DataFrame, zip_col: str, city_col: str, state_col: str, geo: DataFrame) -> DataFrame:
    g = geo.selectExpr("zip_prefix AS _geo_zip", "city AS _geo_city", "state AS _geo_state", "latitude", "longitude")
    joined = party.join(g, party[zip_col] == g["_geo_zip"], "left")
    return joined.selectExpr(
        *[quote(c) for c in party.columns if c not in (zip_col, city_col, state_col)],
        f"{quote(zip_col)} AS zip_prefix",
        f"coalesce(_geo_city, {quote(city_col)}) AS city",
        f"coalesce(_geo_state, {quote(state_col)}) AS state",
        "latitude",
        "longitude",
    )


def dim_customer(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customers with their zip's city, state and coordinates.

    City and state come from the geolocation when matched and non-NULL, each
    separately, else from the customer; coordinates are NULL without a match.
    Customers are unique per id and geolocation per zip, so the left join
    keeps one row per customer.
    """
    out = _enrich_with_geolocation(customers, "customer_zip_prefix", "customer_city", "customer_state", geolocation)
    return out.select("customer_id", "customer_unique_id", "zip_prefix", "city", "state", "latitude", "longitude")


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Sellers with their zip's city, state and coordinates (as customers)."""
    out = _enrich_with_geolocation(sellers, "seller_zip_prefix", "seller_city", "seller_state", geolocation)
    return out.select("seller_id", "zip_prefix", "city", "state", "latitude", "longitude")


def dim_product(products: DataFrame) -> DataFrame:
    """Category, family, weight and size per product."""
    return products.select(
        "product_id",
        "english_category",
        "category_family",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def with_surrogate_key(dim: DataFrame, natural_key: str, sk_name: str) -> DataFrame:
    """Add ``sk_name``, the stable surrogate key of ``natural_key``, as the first column."""
    return dim.select(surrogate_key(natural_key).alias(sk_name), *dim.columns)


def fail_on_duplicate_keys(df: DataFrame, key: str, label: str) -> DataFrame:
    """Pass ``df`` through, failing the job if ``key`` repeats.

    The test is a window over the key itself, evaluated with the rows: no
    separate action, no driver-side collection, and each window partition
    is one key, so no task sees more than the rows of a colliding key.
    """
    seen = F.count(F.lit(1)).over(Window.partitionBy(key))
    return df.withColumn(
        key,
        F.when(seen > 1, F.raise_error(F.concat(F.lit(f"duplicate {label} surrogate key "), F.col(key).cast("string"))))
        .otherwise(F.col(key)),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last purchase date.

    The range is one aggregated row; ``sequence`` then emits its days.  Even
    decades of history stay a few thousand rows.
    """
    bounds = orders.select(F.to_date("purchased_at").alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select(date_key("date").alias("date_sk"), "date")


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: exact sum of payments and count of payment rows."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count("payment_sequential").alias("payment_installments_count"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score and count of reviews."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count("review_id").alias("review_count"),
    )


def fact_sales(items: DataFrame, orders: DataFrame, payments_by_order: DataFrame, reviews_by_order: DataFrame) -> DataFrame:
    """The item-grain sales fact.

    Items join their order (orphan items and itemless orders drop out), then
    the per-order payment and review roll-ups.  Rolling up before joining keeps
    the item grain; all three joins are on ``order_id``, so Spark can shuffle
    every input once by that key and join them in one stage.  The order
    payment repeats on each of its items and stays NULL when unpaid; a missing
    review becomes 0.0.
    """
    pay = payments_by_order.select("order_id", "total_payment_value")
    rev = reviews_by_order.select("order_id", "avg_review_score")
    joined = items.join(orders, "order_id", "inner").join(pay, "order_id", "left").join(rev, "order_id", "left")
    return joined.selectExpr(
        "order_id",
        "order_item_id",
        "product_id",
        "customer_id",
        "seller_id",
        "order_status",
        "purchased_at",
        "to_date(purchased_at) AS purchase_date",
        "approved_at",
        "carrier_handoff",
        "delivered_at",
        "est_delivery_date",
        "item_price",
        "freight_cost",
        "item_price + freight_cost AS total_item_value",
        "coalesce(avg_review_score, 0.0D) AS review_score",
        "total_payment_value",
        as_(year_month_sql("purchased_at"), "partition_year_month"),
    )


def fact_order_item(sales: DataFrame, dim_customer_sk: DataFrame, dim_seller_sk: DataFrame, dim_product_sk: DataFrame) -> DataFrame:
    """The sales fact with surrogate keys, date key and order year.

    Each natural key resolves to its dimension's surrogate key, or -1 when it
    is NULL or absent.  The dimensions are unique on their keys, so no fact row
    is dropped or repeated.
    """
    joined = sales
    for dim, natural_key, sk in (
        (dim_customer_sk, "customer_id", "customer_sk"),
        (dim_seller_sk, "seller_id", "seller_sk"),
        (dim_product_sk, "product_id", "product_sk"),
    ):
        keys = dim.select(F.col(natural_key).alias(f"_{sk}_nk"), F.col(sk).alias(f"_{sk}"))
        joined = joined.join(keys, joined[natural_key] == keys[f"_{sk}_nk"], "left")
    unknown = f"CAST({UNKNOWN_KEY} AS BIGINT)"
    return joined.selectExpr(
        *FACT_SALES_COLUMNS,
        f"coalesce(_customer_sk, {unknown}) AS customer_sk",
        f"coalesce(_seller_sk, {unknown}) AS seller_sk",
        f"coalesce(_product_sk, {unknown}) AS product_sk",
        as_(date_key_sql("purchase_date"), "date_sk"),
        "year(purchase_date) AS order_year",
    )
