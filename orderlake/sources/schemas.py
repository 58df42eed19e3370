"""Declared schemas of the raw marketplace datasets, as DDL text.

Declaring them lets file and stream readers skip schema inference (an extra
pass over every file) and keeps text such as zip prefixes ``01037`` intact.
"""

from __future__ import annotations

RAW_SCHEMAS: dict[str, str] = {
    "raw_orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string"
    ),
    "raw_order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, item_price double, freight_cost double"
    ),
    "raw_customers": (
        "customer_id string, customer_unique_id string, customer_zip_prefix string, "
        "customer_city string, customer_state string"
    ),
    "raw_sellers": (
        "seller_id string, seller_zip_prefix string, seller_city string, seller_state string"
    ),
    "raw_products": (
        "product_id string, product_category_name string, product_name_lenght string, "
        "product_description_lenght string, product_photos_qty string, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "raw_payments": (
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value double"
    ),
    "raw_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "raw_geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "raw_category_seed": (
        "source_category string, normalised_english_category string, category_family string"
    ),
}
# The later product batch has the product file's layout.
RAW_SCHEMAS["raw_product_updates"] = RAW_SCHEMAS["raw_products"]

# Dataset name -> raw table name, in landing order (products before their update batch).
DATASETS: dict[str, str] = {
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "customers": "raw_customers",
    "sellers": "raw_sellers",
    "products": "raw_products",
    "product_updates": "raw_product_updates",
    "payments": "raw_payments",
    "reviews": "raw_reviews",
    "geolocation": "raw_geolocation",
    "category_seed": "raw_category_seed",
}
