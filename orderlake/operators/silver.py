"""Silver cleaning: raw text to typed tables with one row per natural key.

Every cleaner selects and types the columns it keeps, then applies
:func:`~orderlake.operators.dedup.keep_first`, so the surviving row of a
repeated key is a function of the input rows alone: rerunning the job, or
landing the same file twice, changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.sql import (
    as_,
    cast_sql,
    count_text_to_int_sql,
    parse_timestamp_sql,
    quote,
    to_cents_sql,
    trim_spaces_sql,
    upper_trimmed_sql,
)
from orderlake.operators.dedup import keep_first

CATEGORY_COLUMNS = ["source_category", "normalised_english_category", "category_family"]
MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]

PRODUCT_COLUMNS = [
    "product_id",
    "source_category",
    "english_category",
    "category_family",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


def clean_categories(seed: DataFrame) -> DataFrame:
    """Trim the seed's three columns; one row per trimmed ``source_category``."""
    trimmed = seed.selectExpr(*[as_(trim_spaces_sql(c), c) for c in CATEGORY_COLUMNS])
    return keep_first(trimmed, ["source_category"])


def product_attributes(products: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Type the product file: counts from text to int, misspelt names fixed.

    One row per raw row; repeats are kept.  ``carry`` names extra columns to
    pass through unchanged at the end.
    """
    return products.selectExpr(
        "product_id",
        as_(trim_spaces_sql("product_category_name"), "source_category"),
        as_(count_text_to_int_sql("product_name_lenght"), "product_name_length"),
        as_(count_text_to_int_sql("product_description_lenght"), "product_description_length"),
        as_(count_text_to_int_sql("product_photos_qty"), "product_photos_qty"),
        *[as_(cast_sql(c, "DOUBLE"), c) for c in MEASURES],
        *[quote(c) for c in carry],
    )


def translate_products(typed: DataFrame, categories: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Attach the English name and family of each product's category.

    No seed match: the English name falls back to the source name and the
    family to ``'Unassigned'`` (a NULL category gives NULL and
    ``'Unassigned'``).  Rows are not deduplicated here.
    """
    # The seed is a curated mapping of a few dozen rows.  Spark broadcasts it
    # when its measured size is under the broadcast threshold, and shuffles
    # both sides otherwise; no hint forces a broadcast of unchecked size.
    joined = typed.join(categories, on="source_category", how="left")
    return joined.selectExpr(
        "product_id",
        "source_category",
        "coalesce(normalised_english_category, source_category) AS english_category",
        "coalesce(category_family, 'Unassigned') AS category_family",
        *MEASURES,
        *[quote(c) for c in carry],
    )


def clean_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Typed, translated products, one row per ``product_id``."""
    return keep_first(translate_products(product_attributes(products), categories), ["product_id"])


def latest_products(products: DataFrame, categories: DataFrame, newest_first: str) -> DataFrame:
    """One row per product from several deliveries of the product file.

    ``newest_first`` ranks the deliveries (smaller is newer).  Per product the
    newest delivery that carries it wins, and within a delivery the first row
    by the product columns -- the same table as creating it from the oldest
    delivery and upserting each newer one in turn, in one aggregate.
    """
    typed = translate_products(product_attributes(products, carry=[newest_first]), categories, carry=[newest_first])
    order = [newest_first] + [c for c in PRODUCT_COLUMNS if c != "product_id"]
    return keep_first(typed, ["product_id"], order_by=order).select(*PRODUCT_COLUMNS)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Normalise status, parse the five milestones, one row per ``order_id``."""
    typed = orders.selectExpr(
        "order_id",
        "customer_id",
        as_(upper_trimmed_sql("order_status"), "order_status"),
        as_(parse_timestamp_sql("order_purchase_timestamp"), "purchased_at"),
        as_(parse_timestamp_sql("order_approved_at"), "approved_at"),
        as_(parse_timestamp_sql("order_delivered_carrier_date"), "carrier_handoff"),
        as_(parse_timestamp_sql("order_delivered_customer_date"), "delivered_at"),
        as_(parse_timestamp_sql("order_estimated_delivery_date"), "est_delivery_date"),
    )
    return keep_first(typed, ["order_id"])


def normalised_geolocation(geo: DataFrame) -> DataFrame:
    """Geolocation points with trimmed zip and trimmed upper-case city and state."""
    return geo.selectExpr(
        as_(trim_spaces_sql("geolocation_zip_code_prefix"), "zip_prefix"),
        as_(upper_trimmed_sql("geolocation_city"), "city"),
        as_(upper_trimmed_sql("geolocation_state"), "state"),
        as_(cast_sql("geolocation_lat", "DOUBLE"), "latitude"),
        as_(cast_sql("geolocation_lng", "DOUBLE"), "longitude"),
    )


def geolocation_spellings(geo: DataFrame) -> DataFrame:
    """Per (zip, city, state) spelling: point count and mean coordinates."""
    return (
        normalised_geolocation(geo)
        .groupBy("zip_prefix", "city", "state")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
        )
    )


def clean_geolocation(geo: DataFrame) -> DataFrame:
    """One location per zip: the centroid of its most frequent spelling.

    Ties go to city, then state, ascending with NULLs last.  Outlying points
    are kept, and differently padded zips stay different zips.
    """
    spellings = geolocation_spellings(geo).withColumn("fewer_points", -F.col("points"))
    best = keep_first(
        spellings.select("zip_prefix", "fewer_points", "city", "state", "latitude", "longitude"),
        ["zip_prefix"],
        order_by=["fewer_points", "city", "state"],
    )
    return best.select("zip_prefix", "city", "state", "latitude", "longitude")


def clean_order_items(items: DataFrame) -> DataFrame:
    """Money to exact cents; one row per (order_id, order_item_id).

    Orphan items and zero or negative amounts are kept.
    """
    typed = items.selectExpr(
        "order_id",
        as_(cast_sql("order_item_id", "INT"), "order_item_id"),
        "product_id",
        "seller_id",
        as_(to_cents_sql("item_price"), "item_price"),
        as_(to_cents_sql("freight_cost"), "freight_cost"),
    )
    return keep_first(typed, ["order_id", "order_item_id"])


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trim zips, normalise city and state; one row per ``customer_id``."""
    typed = customers.selectExpr(
        "customer_id",
        "customer_unique_id",
        as_(trim_spaces_sql("customer_zip_prefix"), "customer_zip_prefix"),
        as_(upper_trimmed_sql("customer_city"), "customer_city"),
        as_(upper_trimmed_sql("customer_state"), "customer_state"),
    )
    return keep_first(typed, ["customer_id"])


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Trim zips, normalise city and state; one row per ``seller_id``."""
    typed = sellers.selectExpr(
        "seller_id",
        as_(trim_spaces_sql("seller_zip_prefix"), "seller_zip_prefix"),
        as_(upper_trimmed_sql("seller_city"), "seller_city"),
        as_(upper_trimmed_sql("seller_state"), "seller_state"),
    )
    return keep_first(typed, ["seller_id"])


def clean_payments(payments: DataFrame) -> DataFrame:
    """Value to exact cents; one row per (order_id, payment_sequential)."""
    typed = payments.selectExpr(
        "order_id",
        as_(cast_sql("payment_sequential", "INT"), "payment_sequential"),
        "payment_type",
        as_(cast_sql("payment_installments", "INT"), "payment_installments"),
        as_(to_cents_sql("payment_value"), "payment_value"),
    )
    return keep_first(typed, ["order_id", "payment_sequential"])


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Score and parsed dates; one row per (order_id, review_id).

    A review id filed against two orders gives two rows.  Comment texts are
    not carried into silver.
    """
    typed = reviews.selectExpr(
        "order_id",
        "review_id",
        as_(cast_sql("review_score", "INT"), "review_score"),
        as_(parse_timestamp_sql("review_creation_date"), "review_creation_date"),
        as_(parse_timestamp_sql("review_answer_timestamp"), "review_answer_timestamp"),
    )
    return keep_first(typed, ["order_id", "review_id"])
