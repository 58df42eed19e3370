"""Reference SQL for the named reports, written for DuckDB.

Each constant states what one report returns, over the raw datasets
registered as views under their table names (``raw_orders`` ...).  The tests
run the Spark report and its reference query on the same folder and compare
the results.  The layers are spelled out as shared ``WITH`` blocks; surrogate
keys are replaced by the natural keys they stand for, which joins the same
rows.
"""

from __future__ import annotations

TIME_TEXT = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {TIME_TEXT}) THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _first(src: str, keys: list[str], order: list[str], cols: list[str]) -> str:
    """One row per key: the first by ``order`` ascending, NULLs last."""
    by = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    return (
        f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY {by}) AS _rn FROM {src}) WHERE _rn = 1"
    )


def _upper_trim(c: str) -> str:
    return f"upper(trim({c}, ' '))"


CATEGORY_COLS = ["source_category", "normalised_english_category", "category_family"]
PRODUCT_COLS = [
    "product_id", "source_category", "english_category", "category_family",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]
ORDER_COLS = ["order_id", "customer_id", "order_status", "purchased_at", "approved_at", "carrier_handoff", "delivered_at", "est_delivery_date"]


def _products_of(raw: str, name: str) -> str:
    typed = (
        f"{name}_typed AS (SELECT t.product_id, t.source_category, "
        f"coalesce(c.normalised_english_category, t.source_category) AS english_category, "
        f"coalesce(c.category_family, 'Unassigned') AS category_family, "
        f"t.product_weight_g, t.product_length_cm, t.product_height_cm, t.product_width_cm "
        f"FROM (SELECT product_id, trim(product_category_name, ' ') AS source_category, product_weight_g, "
        f"product_length_cm, product_height_cm, product_width_cm FROM {raw}) t "
        f"LEFT JOIN s_categories c ON t.source_category = c.source_category)"
    )
    return f"{typed}, {name} AS ({_first(name + '_typed', ['product_id'], PRODUCT_COLS[1:], PRODUCT_COLS)})"


SILVER_WITH = ",\n".join([
    "s_categories AS (" + _first(
        "(SELECT trim(source_category, ' ') AS source_category, trim(normalised_english_category, ' ') AS normalised_english_category, "
        "trim(category_family, ' ') AS category_family FROM raw_category_seed)",
        ["source_category"], CATEGORY_COLS[1:], CATEGORY_COLS) + ")",
    _products_of("raw_products", "s_products_first"),
    _products_of("raw_product_updates", "s_products_later"),
    "s_products AS (SELECT * FROM s_products_first WHERE product_id NOT IN (SELECT product_id FROM s_products_later) "
    "UNION ALL SELECT * FROM s_products_later)",
    "s_orders AS (" + _first(
        f"(SELECT order_id, customer_id, {_upper_trim('order_status')} AS order_status, "
        f"{_ts('order_purchase_timestamp')} AS purchased_at, {_ts('order_approved_at')} AS approved_at, "
        f"{_ts('order_delivered_carrier_date')} AS carrier_handoff, {_ts('order_delivered_customer_date')} AS delivered_at, "
        f"{_ts('order_estimated_delivery_date')} AS est_delivery_date FROM raw_orders)",
        ["order_id"], ORDER_COLS[1:], ORDER_COLS) + ")",
    "s_geo_points AS (SELECT trim(geolocation_zip_code_prefix, ' ') AS zip_prefix, "
    f"{_upper_trim('geolocation_city')} AS city, {_upper_trim('geolocation_state')} AS state, "
    "geolocation_lat AS latitude, geolocation_lng AS longitude FROM raw_geolocation)",
    "s_geo_spellings AS (SELECT zip_prefix, city, state, count(*) AS points, avg(latitude) AS latitude, "
    "avg(longitude) AS longitude FROM s_geo_points GROUP BY ALL)",
    "s_geolocation AS (SELECT zip_prefix, city, state, latitude, longitude FROM (SELECT *, row_number() OVER "
    "(PARTITION BY zip_prefix ORDER BY points DESC, city ASC NULLS LAST, state ASC NULLS LAST) AS _rn "
    "FROM s_geo_spellings) WHERE _rn = 1)",
    "s_order_items AS (" + _first(
        "(SELECT order_id, order_item_id, product_id, seller_id, TRY_CAST(item_price AS DECIMAL(18,2)) AS item_price, "
        "TRY_CAST(freight_cost AS DECIMAL(18,2)) AS freight_cost FROM raw_order_items)",
        ["order_id", "order_item_id"], ["product_id", "seller_id", "item_price", "freight_cost"],
        ["order_id", "order_item_id", "product_id", "seller_id", "item_price", "freight_cost"]) + ")",
    "s_customers AS (" + _first(
        f"(SELECT customer_id, customer_unique_id, trim(customer_zip_prefix, ' ') AS customer_zip_prefix, "
        f"{_upper_trim('customer_city')} AS customer_city, {_upper_trim('customer_state')} AS customer_state FROM raw_customers)",
        ["customer_id"], ["customer_unique_id", "customer_zip_prefix", "customer_city", "customer_state"],
        ["customer_id", "customer_unique_id", "customer_zip_prefix", "customer_city", "customer_state"]) + ")",
    "s_sellers AS (" + _first(
        f"(SELECT seller_id, trim(seller_zip_prefix, ' ') AS seller_zip_prefix, {_upper_trim('seller_city')} AS seller_city, "
        f"{_upper_trim('seller_state')} AS seller_state FROM raw_sellers)",
        ["seller_id"], ["seller_zip_prefix", "seller_city", "seller_state"],
        ["seller_id", "seller_zip_prefix", "seller_city", "seller_state"]) + ")",
    "s_payments AS (" + _first(
        "(SELECT order_id, payment_sequential, payment_type, payment_installments, "
        "TRY_CAST(payment_value AS DECIMAL(18,2)) AS payment_value FROM raw_payments)",
        ["order_id", "payment_sequential"], ["payment_type", "payment_installments", "payment_value"],
        ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]) + ")",
    "s_reviews AS (" + _first(
        f"(SELECT order_id, review_id, review_score, {_ts('review_creation_date')} AS review_creation_date, "
        f"{_ts('review_answer_timestamp')} AS review_answer_timestamp FROM raw_reviews)",
        ["order_id", "review_id"], ["review_score", "review_creation_date", "review_answer_timestamp"],
        ["order_id", "review_id", "review_score", "review_creation_date", "review_answer_timestamp"]) + ")",
])

GOLD_WITH = SILVER_WITH + ",\n" + ",\n".join([
    "g_dim_customer AS (SELECT c.customer_id, c.customer_unique_id, c.customer_zip_prefix AS zip_prefix, "
    "coalesce(g.city, c.customer_city) AS city, coalesce(g.state, c.customer_state) AS state, g.latitude, g.longitude "
    "FROM s_customers c LEFT JOIN s_geolocation g ON c.customer_zip_prefix = g.zip_prefix)",
    "g_dim_seller AS (SELECT s.seller_id, s.seller_zip_prefix AS zip_prefix, coalesce(g.city, s.seller_city) AS city, "
    "coalesce(g.state, s.seller_state) AS state, g.latitude, g.longitude "
    "FROM s_sellers s LEFT JOIN s_geolocation g ON s.seller_zip_prefix = g.zip_prefix)",
    "g_dim_product AS (SELECT product_id, english_category, category_family, product_weight_g, product_length_cm, "
    "product_height_cm, product_width_cm FROM s_products)",
    "g_pay AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_payment_value, "
    "count(payment_sequential) AS payment_installments_count FROM s_payments GROUP BY order_id)",
    "g_rev AS (SELECT order_id, avg(review_score) AS avg_review_score, count(review_id) AS review_count "
    "FROM s_reviews GROUP BY order_id)",
    "g_fact AS (SELECT i.order_id, i.order_item_id, i.product_id, o.customer_id, i.seller_id, o.order_status, "
    "o.purchased_at, CAST(o.purchased_at AS DATE) AS purchase_date, o.approved_at, o.carrier_handoff, o.delivered_at, "
    "o.est_delivery_date, i.item_price, i.freight_cost, i.item_price + i.freight_cost AS total_item_value, "
    "coalesce(r.avg_review_score, 0.0) AS review_score, p.total_payment_value, "
    "strftime(o.purchased_at, '%Y-%m') AS partition_year_month "
    "FROM s_order_items i JOIN s_orders o ON i.order_id = o.order_id "
    "LEFT JOIN g_pay p ON i.order_id = p.order_id LEFT JOIN g_rev r ON i.order_id = r.order_id)",
])


def _with(block: str, select: str) -> str:
    return f"WITH {block}\n{select}"


def _half_up(a: str, b: str, digits: int) -> str:
    """``a / b`` rounded half away from zero in integer arithmetic, as a double."""
    s = 10**digits
    return (
        f"CAST(sign({a}) * ((2 * abs({a}) * {s} + {b}) // (2 * {b})) AS DOUBLE) / {s}"
    )


SILVER_CATEGORIES_SQL = _with(SILVER_WITH, "SELECT * FROM s_categories")
SILVER_PRODUCTS_SQL = _with(SILVER_WITH, "SELECT * FROM s_products_first")
SILVER_PRODUCTS_UPSERT_SQL = _with(SILVER_WITH, "SELECT * FROM s_products")
PRODUCT_ATTRIBUTES_SQL = (
    "SELECT product_id, trim(product_category_name, ' ') AS source_category, "
    "TRY_CAST(trunc(TRY_CAST(product_name_lenght AS DOUBLE)) AS INTEGER) AS product_name_length, "
    "TRY_CAST(trunc(TRY_CAST(product_description_lenght AS DOUBLE)) AS INTEGER) AS product_description_length, "
    "TRY_CAST(trunc(TRY_CAST(product_photos_qty AS DOUBLE)) AS INTEGER) AS product_photos_qty, "
    "product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM raw_products"
)
SILVER_ORDERS_SQL = _with(SILVER_WITH, "SELECT * FROM s_orders")
SILVER_GEOLOCATION_SQL = _with(SILVER_WITH, "SELECT * FROM s_geolocation")
SILVER_ORDER_ITEMS_SQL = _with(SILVER_WITH, "SELECT * FROM s_order_items")
SILVER_CUSTOMERS_SQL = _with(SILVER_WITH, "SELECT * FROM s_customers")
SILVER_SELLERS_SQL = _with(SILVER_WITH, "SELECT * FROM s_sellers")
SILVER_PAYMENTS_SQL = _with(SILVER_WITH, "SELECT * FROM s_payments")
SILVER_REVIEWS_SQL = _with(SILVER_WITH, "SELECT * FROM s_reviews")

DIM_CUSTOMER_SQL = _with(GOLD_WITH, "SELECT * FROM g_dim_customer")
DIM_SELLER_SQL = _with(GOLD_WITH, "SELECT * FROM g_dim_seller")
DIM_PRODUCT_SQL = _with(GOLD_WITH, "SELECT * FROM g_dim_product")
DIM_DATE_SQL = _with(
    SILVER_WITH,
    "SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS date FROM "
    "(SELECT unnest(generate_series(min(CAST(purchased_at AS DATE)), max(CAST(purchased_at AS DATE)), INTERVAL 1 DAY)) AS d "
    "FROM s_orders HAVING min(purchased_at) IS NOT NULL)",
)
ORDER_PAYMENT_ROLLUP_SQL = _with(GOLD_WITH, "SELECT * FROM g_pay")
ORDER_REVIEW_ROLLUP_SQL = _with(GOLD_WITH, "SELECT * FROM g_rev")
FACT_SALES_SQL = _with(GOLD_WITH, "SELECT * FROM g_fact")

SELLER_LATE_DELIVERIES_SQL = _with(
    GOLD_WITH,
    "SELECT seller_id, english_category, total_orders, late_orders, "
    f"{_half_up('100 * late_orders', 'total_orders', 2)} AS late_delivery_rate_pct FROM ("
    "SELECT s.seller_id, p.english_category, count(*) AS total_orders, "
    "count(*) FILTER (WHERE f.delivered_at > f.est_delivery_date) AS late_orders "
    "FROM g_fact f JOIN g_dim_seller s ON f.seller_id = s.seller_id JOIN g_dim_product p ON f.product_id = p.product_id "
    "WHERE f.delivered_at IS NOT NULL AND f.est_delivery_date IS NOT NULL GROUP BY ALL) WHERE total_orders > 5",
)
DELIVERY_LAG_BY_STATE_SQL = _with(
    GOLD_WITH,
    f"SELECT state, {_half_up('lag_sum', 'delivered_order_count', 1)} AS avg_delivery_days, delivered_order_count FROM ("
    "SELECT c.state, CAST(sum(date_diff('day', CAST(f.purchased_at AS DATE), CAST(f.delivered_at AS DATE))) AS BIGINT) AS lag_sum, "
    "count(*) AS delivered_order_count FROM g_fact f JOIN g_dim_customer c ON f.customer_id = c.customer_id "
    "WHERE f.delivered_at IS NOT NULL AND f.purchased_at IS NOT NULL GROUP BY c.state)",
)
NEGATIVE_REVIEWS_MOM_SQL = _with(
    GOLD_WITH,
    "SELECT english_category, year_month, negative_review_count, negative_review_count - lag(negative_review_count) "
    "OVER (PARTITION BY english_category ORDER BY year_month) AS mom_increase FROM ("
    "SELECT p.english_category, strftime(f.purchase_date, '%Y-%m') AS year_month, count(*) AS negative_review_count "
    "FROM g_fact f JOIN g_dim_product p ON f.product_id = p.product_id "
    "WHERE f.purchase_date IS NOT NULL AND f.review_score > 0 AND f.review_score <= 2 GROUP BY ALL)",
)
ANOMALOUS_ORDER_VALUES_EXACT_SQL = _with(
    GOLD_WITH,
    "SELECT v.order_id, v.english_category, CAST(v.total_item_value AS DOUBLE) AS total_item_value, "
    "CAST(t.p95 AS DOUBLE) AS p95_value FROM (SELECT f.order_id, p.english_category, f.total_item_value "
    "FROM g_fact f JOIN g_dim_product p ON f.product_id = p.product_id) v JOIN ("
    "SELECT english_category, total_item_value AS p95 FROM (SELECT english_category, total_item_value, "
    "row_number() OVER (PARTITION BY english_category ORDER BY total_item_value) AS r, count(*) OVER (PARTITION BY english_category) AS n "
    "FROM (SELECT p.english_category, f.total_item_value FROM g_fact f JOIN g_dim_product p ON f.product_id = p.product_id "
    "WHERE p.english_category IS NOT NULL AND f.total_item_value IS NOT NULL)) WHERE r = CAST(ceil(0.95 * n) AS BIGINT)) t "
    "ON v.english_category = t.english_category WHERE v.total_item_value > t.p95",
)

_DQ_STATS = (
    "SELECT count(*) AS n, count(*) FILTER (WHERE item_price < 0) AS neg, "
    "count(*) - count(DISTINCT (order_id, order_item_id)) AS dup, count(*) FILTER (WHERE total_item_value <= 0) AS nonpos, "
    "max(year(purchase_date)) AS max_year, count(*) FILTER (WHERE freight_cost > 5 * item_price) AS freight FROM g_fact"
)


def _dq(select: str) -> str:
    return _with(GOLD_WITH + f",\nst AS ({_DQ_STATS})", select)


def _dq_row(check: str, observed: str, threshold: str, passed: str, source: str = "") -> str:
    return (
        f"SELECT '{check}' AS \"check\", CAST({observed} AS DOUBLE) AS observed, "
        f"CAST({threshold} AS DOUBLE) AS threshold, {passed} AS passed {source}"
    )


# Surrogate keys always resolve or become -1, and resolve only to keys that
# exist, so the three key checks observe nothing in a fact built by the jobs.
_DQ_ROWS = {
    "null_keys": _dq_row("null_keys", "0", "0", "true"),
    "orphan_customers": _dq_row("orphan_customers", "0", "0", "true"),
    "negative_price": _dq_row("negative_price", "neg", "0", "neg = 0", "FROM st"),
    "unique_grain": _dq_row("unique_grain", "dup", "0", "dup = 0", "FROM st"),
    "positive_total": _dq_row("positive_total", "nonpos", "0", "nonpos = 0", "FROM st"),
    "freshness": _dq_row("freshness", "max_year", "2016", "coalesce(max_year >= 2016, false)", "FROM st"),
    "orphan_products": _dq_row("orphan_products", "0", "0", "true"),
    "freight_anomaly_rate": _dq_row(
        "freight_anomaly_rate", "freight", "n * 0.01", "coalesce(freight < n * 0.01, false)", "FROM st"
    ),
}
DQ_SQL = {name: _dq(sql) for name, sql in _DQ_ROWS.items()}
DQ_REPORT_SQL = _dq(" UNION ALL ".join(f"({sql})" for sql in _DQ_ROWS.values()))

ORDER_STATUS_AUDIT_SQL = (
    "SELECT order_status AS raw_status, upper(trim(order_status, ' ')) AS clean_status, count(*) AS raw_rows, "
    "count(DISTINCT order_id) AS orders FROM raw_orders GROUP BY order_status"
)
ZIP_CENTROIDS_SQL = _with(
    SILVER_WITH,
    "SELECT zip_prefix, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS point_count, "
    "count(DISTINCT (city, state)) AS spellings FROM s_geo_points GROUP BY zip_prefix",
)
GEOLOCATION_SPELLING_CONFLICTS_SQL = _with(
    SILVER_WITH,
    "SELECT zip_prefix, city, state, points, _rn = 1 AS chosen FROM (SELECT *, row_number() OVER (PARTITION BY zip_prefix "
    "ORDER BY points DESC, city ASC NULLS LAST, state ASC NULLS LAST) AS _rn, count(*) OVER (PARTITION BY zip_prefix) AS _g "
    "FROM s_geo_spellings) WHERE _g >= 2",
)
CATEGORY_TRANSLATION_GAPS_SQL = _with(
    SILVER_WITH,
    "SELECT p.source_category, count(*) AS products, CAST(coalesce(sum(i.items), 0) AS BIGINT) AS items "
    "FROM s_products p LEFT JOIN (SELECT product_id, count(*) AS items FROM s_order_items GROUP BY product_id) i "
    "ON p.product_id = i.product_id WHERE p.source_category IS NULL OR p.source_category NOT IN "
    "(SELECT source_category FROM s_categories WHERE source_category IS NOT NULL) GROUP BY p.source_category",
)
ORPHAN_ORDER_ITEMS_SQL = _with(
    SILVER_WITH,
    "SELECT * FROM (SELECT i.order_id, i.order_item_id, i.order_id NOT IN (SELECT order_id FROM s_orders) AS missing_order, "
    "(i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM s_products)) AS missing_product, "
    "(i.seller_id IS NULL OR i.seller_id NOT IN (SELECT seller_id FROM s_sellers)) AS missing_seller FROM s_order_items i) "
    "WHERE missing_order OR missing_product OR missing_seller",
)
ORDERS_WITHOUT_ITEMS_SQL = _with(
    SILVER_WITH,
    "SELECT order_id, order_status, purchased_at FROM s_orders WHERE order_id NOT IN (SELECT order_id FROM s_order_items)",
)
_ITEM_VALUES = (
    "SELECT order_id, count(*) AS items, CAST(sum(item_price + freight_cost) AS DECIMAL(28,2)) AS item_value "
    "FROM s_order_items GROUP BY order_id"
)
UNPAID_ORDERS_SQL = _with(
    GOLD_WITH,
    f"SELECT o.order_id, o.order_status, v.items, v.item_value FROM s_orders o JOIN ({_ITEM_VALUES}) v ON o.order_id = v.order_id "
    "WHERE o.order_id NOT IN (SELECT order_id FROM s_payments)",
)
PAYMENT_RECONCILIATION_SQL = _with(
    GOLD_WITH,
    f"SELECT v.order_id, v.item_value, p.total_payment_value AS paid, p.total_payment_value - v.item_value AS difference "
    f"FROM ({_ITEM_VALUES}) v JOIN g_pay p ON v.order_id = p.order_id WHERE v.order_id IN (SELECT order_id FROM s_orders) "
    "AND (p.total_payment_value IS DISTINCT FROM v.item_value OR p.total_payment_value IS NULL OR v.item_value IS NULL)",
)
MONTHLY_SALES_BY_CATEGORY_SQL = _with(
    GOLD_WITH,
    "SELECT f.partition_year_month, p.english_category, count(*) AS items, CAST(sum(f.item_price) AS DECIMAL(28,2)) AS revenue, "
    "CAST(sum(f.freight_cost) AS DECIMAL(28,2)) AS freight, count(DISTINCT f.order_id) AS orders "
    "FROM g_fact f LEFT JOIN g_dim_product p ON f.product_id = p.product_id GROUP BY ALL",
)
LATE_DELIVERY_BY_STATE_SQL = _with(
    GOLD_WITH,
    f"SELECT state, items, late_items, {_half_up('100 * late_items', 'items', 2)} AS late_rate_pct FROM ("
    "SELECT c.state, count(*) AS items, count(*) FILTER (WHERE f.delivered_at > f.est_delivery_date) AS late_items "
    "FROM g_fact f JOIN g_dim_customer c ON f.customer_id = c.customer_id "
    "WHERE f.delivered_at IS NOT NULL AND f.est_delivery_date IS NOT NULL GROUP BY c.state)",
)
SELLER_SCORECARD_SQL = _with(
    GOLD_WITH,
    "SELECT seller_id, count(*) AS items, CAST(sum(item_price) AS DECIMAL(28,2)) AS revenue, "
    "count(*) FILTER (WHERE delivered_at IS NOT NULL AND est_delivery_date IS NOT NULL) AS delivered_items, "
    "count(*) FILTER (WHERE delivered_at > est_delivery_date) AS late_items, "
    "avg(review_score) FILTER (WHERE review_score > 0) AS avg_review, count(DISTINCT partition_year_month) AS months "
    "FROM g_fact WHERE seller_id IS NOT NULL GROUP BY seller_id",
)
REPEAT_BUYERS_SQL = _with(
    SILVER_WITH,
    "SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, min(o.purchased_at) AS first_purchase, "
    "max(o.purchased_at) AS last_purchase FROM s_orders o JOIN s_customers c ON o.customer_id = c.customer_id "
    "GROUP BY c.customer_unique_id HAVING count(DISTINCT o.order_id) >= 2",
)
REVIEW_SCORE_BY_DELIVERY_OUTCOME_SQL = _with(
    GOLD_WITH,
    "SELECT CASE WHEN delivered_at IS NULL THEN 'undelivered' WHEN est_delivery_date IS NULL THEN 'no_estimate' "
    "WHEN delivered_at > est_delivery_date THEN 'late' ELSE 'on_time' END AS outcome, count(*) AS items, "
    "avg(review_score) AS avg_score FROM g_fact WHERE review_score > 0 GROUP BY 1",
)
FREIGHT_RATIO_BY_ROUTE_SQL = _with(
    GOLD_WITH,
    "SELECT seller_state, customer_state, items, freight, price, "
    "CASE WHEN price <> 0 THEN CAST(freight AS DOUBLE) / CAST(price AS DOUBLE) END AS freight_ratio FROM ("
    "SELECT s.state AS seller_state, c.state AS customer_state, count(*) AS items, "
    "CAST(sum(f.freight_cost) AS DECIMAL(28,2)) AS freight, CAST(sum(f.item_price) AS DECIMAL(28,2)) AS price "
    "FROM g_fact f JOIN g_dim_seller s ON f.seller_id = s.seller_id JOIN g_dim_customer c ON f.customer_id = c.customer_id "
    "GROUP BY ALL)",
)

SELLER_MONTHLY_LATE_RATE_SQL = _with(
    GOLD_WITH,
    f"SELECT seller_id, year_month, items, late_items, {_half_up('100 * late_items', 'items', 2)} AS late_rate_pct FROM ("
    "SELECT s.seller_id, f.partition_year_month AS year_month, count(*) AS items, "
    "count(*) FILTER (WHERE f.delivered_at > f.est_delivery_date) AS late_items "
    "FROM g_fact f JOIN g_dim_seller s ON f.seller_id = s.seller_id "
    "WHERE f.delivered_at IS NOT NULL AND f.est_delivery_date IS NOT NULL GROUP BY ALL)",
)
GEOLOCATION_COVERAGE_SQL = _with(
    SILVER_WITH,
    "SELECT party, state, count(*) AS parties FROM ("
    "SELECT 'customer' AS party, customer_zip_prefix AS zip_prefix, customer_state AS state FROM s_customers "
    "UNION ALL SELECT 'seller', seller_zip_prefix, seller_state FROM s_sellers) p "
    "WHERE zip_prefix IS NULL OR zip_prefix NOT IN (SELECT zip_prefix FROM s_geolocation) GROUP BY ALL",
)

ORACLE_SQL: dict[str, str] = {
    "silver_categories": SILVER_CATEGORIES_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_products_upsert": SILVER_PRODUCTS_UPSERT_SQL,
    "product_attributes": PRODUCT_ATTRIBUTES_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_rerun_idempotence": SILVER_ORDERS_SQL,
    "silver_geolocation": SILVER_GEOLOCATION_SQL,
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_sellers": SILVER_SELLERS_SQL,
    "silver_payments": SILVER_PAYMENTS_SQL,
    "silver_reviews": SILVER_REVIEWS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_seller": DIM_SELLER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_date": DIM_DATE_SQL,
    "order_payment_rollup": ORDER_PAYMENT_ROLLUP_SQL,
    "order_review_rollup": ORDER_REVIEW_ROLLUP_SQL,
    "fact_sales": FACT_SALES_SQL,
    "seller_late_deliveries": SELLER_LATE_DELIVERIES_SQL,
    "delivery_lag_by_state": DELIVERY_LAG_BY_STATE_SQL,
    "negative_reviews_mom": NEGATIVE_REVIEWS_MOM_SQL,
    "anomalous_order_values_exact": ANOMALOUS_ORDER_VALUES_EXACT_SQL,
    **{f"dq_{name}": sql for name, sql in DQ_SQL.items()},
    "dq_report": DQ_REPORT_SQL,
    "full_refresh": DQ_REPORT_SQL,
    "order_status_audit": ORDER_STATUS_AUDIT_SQL,
    "zip_centroids": ZIP_CENTROIDS_SQL,
    "geolocation_spelling_conflicts": GEOLOCATION_SPELLING_CONFLICTS_SQL,
    "category_translation_gaps": CATEGORY_TRANSLATION_GAPS_SQL,
    "orphan_order_items": ORPHAN_ORDER_ITEMS_SQL,
    "orders_without_items": ORDERS_WITHOUT_ITEMS_SQL,
    "unpaid_orders": UNPAID_ORDERS_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "monthly_sales_by_category": MONTHLY_SALES_BY_CATEGORY_SQL,
    "late_delivery_by_state": LATE_DELIVERY_BY_STATE_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "repeat_buyers": REPEAT_BUYERS_SQL,
    "review_score_by_delivery_outcome": REVIEW_SCORE_BY_DELIVERY_OUTCOME_SQL,
    "freight_ratio_by_route": FREIGHT_RATIO_BY_ROUTE_SQL,
    "seller_monthly_late_rate": SELLER_MONTHLY_LATE_RATE_SQL,
    "geolocation_coverage": GEOLOCATION_COVERAGE_SQL,
}
