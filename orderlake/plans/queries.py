"""Named reports and jobs over one raw delivery folder.

Each function takes a session and the folder holding the raw datasets
(``raw_orders.parquet`` ...) and returns a DataFrame.  Reports compose the
silver and gold layers lazily, so one plan runs from the raw scans to the
answer and Catalyst prunes it to what the report needs.  Jobs that must
store tables (landing, upserts, refreshes, partitioned reads) work in a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.keys import date_key
from orderlake.operators import service_reports
from orderlake.operators import gold as G
from orderlake.operators import quality as Q
from orderlake.operators import reports as R
from orderlake.operators import silver as S
from orderlake.operators import views as V
from orderlake.plans import jobs as J
from orderlake.plans.catalog import catalog_counts, point_tables, publish_catalog
from orderlake.plans.layers import GoldTables, SilverTables, build_gold, build_silver
from orderlake.sources.lake import new_work_dir, overwrite_table, read_table, upsert_table
from orderlake.sources.raw import RawTables, raw_path, read_raw
from orderlake.sources.schemas import DATASETS


def _silver(spark: SparkSession, raw_dir: str) -> SilverTables:
    return build_silver(read_raw(spark, raw_dir))


def _gold(spark: SparkSession, raw_dir: str) -> GoldTables:
    return build_gold(_silver(spark, raw_dir))


def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    return read_raw(spark, raw_dir)


# --- silver -----------------------------------------------------------------


def silver_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.clean_categories(_raw(spark, raw_dir).category_seed)


def product_attributes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.product_attributes(_raw(spark, raw_dir).products)


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return S.clean_products(raw.products, S.clean_categories(raw.category_seed))


def silver_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.clean_orders(_raw(spark, raw_dir).orders)


def silver_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.clean_geolocation(_raw(spark, raw_dir).geolocation)


def silver_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.clean_order_items(_raw(spark, raw_dir).order_items)


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.clean_customers(_raw(spark, raw_dir).customers)


def silver_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.clean_sellers(_raw(spark, raw_dir).sellers)


def silver_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.clean_payments(_raw(spark, raw_dir).payments)


def silver_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.clean_reviews(_raw(spark, raw_dir).reviews)


def silver_products_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create the products table from the product file, then upsert the later batch."""
    raw = _raw(spark, raw_dir)
    categories = S.clean_categories(raw.category_seed)
    path = new_work_dir(spark, "products-upsert") + "/silver/products"
    upsert_table(spark, S.clean_products(raw.products, categories), path, ["product_id"])
    upsert_table(spark, S.clean_products(raw.product_updates, categories), path, ["product_id"])
    return read_table(spark, path)


# --- gold -------------------------------------------------------------------


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return G.dim_customer(s.customers, s.geolocation)


def dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return G.dim_seller(s.sellers, s.geolocation)


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.dim_product(_silver(spark, raw_dir).products)


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.dim_date(_silver(spark, raw_dir).orders)


def surrogate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(dimension, natural_key, sk) for every dimension row; fails on a repeated sk."""
    g = _gold(spark, raw_dir)
    parts = []
    for name, table in (("customer", g.dim_customer), ("seller", g.dim_seller), ("product", g.dim_product)):
        checked = G.fail_on_duplicate_keys(table, f"{name}_sk", name)
        parts.append(
            checked.select(F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("natural_key"), F.col(f"{name}_sk").alias("sk"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def order_payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.payment_rollup(_silver(spark, raw_dir).payments)


def order_review_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.review_rollup(_silver(spark, raw_dir).reviews)


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).fact_sales


def fact_order_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).fact_order_item


def fact_month_read(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Store the sales fact by purchase month, then read one month's partition.

    Only that month's directory is scanned (partition pruning).  The default
    month is the latest one stored.
    """
    path = new_work_dir(spark, "fact-by-month") + "/gold/fact_sales"
    overwrite_table(_gold(spark, raw_dir).fact_sales, path, partition_by=J.FACT_PARTITION)
    stored = read_table(spark, path)
    if month is None:
        month = stored.agg(F.max(J.FACT_PARTITION)).first()[0]
    return stored.where(F.col(J.FACT_PARTITION) == month).select(
        "order_id", "order_item_id", "seller_id", "purchased_at", "total_item_value", J.FACT_PARTITION
    )


# --- analytical views -------------------------------------------------------


def seller_late_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return V.seller_late_deliveries(g.fact_sales, g.dim_seller, g.dim_product)


def delivery_lag_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return V.delivery_lag_by_state(g.fact_sales, g.dim_customer)


def negative_reviews_mom(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return V.negative_reviews_mom(g.fact_sales.withColumn("date_sk", date_key("purchase_date")), g.dim_product, g.dim_date)


def anomalous_order_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return V.anomalous_order_values(g.fact_sales, g.dim_product)


def anomalous_order_values_exact(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return V.anomalous_order_values_exact(g.fact_sales, g.dim_product)


# --- data quality -------------------------------------------------------------


def _quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return Q.run_checks(g.fact_order_item, g.dim_customer, g.dim_product)


def dq_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The eight checks as a report; :func:`~orderlake.operators.quality.enforce` fails on it."""
    return _quality_report(spark, raw_dir)


def _one_check(name: str):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        g = _gold(spark, raw_dir)
        f = g.fact_order_item
        if name == "orphan_customers":
            return Q.orphan_customers(f, g.dim_customer)
        if name == "orphan_products":
            return Q.orphan_products(f, g.dim_product)
        return getattr(Q, name)(f)

    run.__name__ = f"dq_{name}"
    run.__doc__ = f"The {name.replace('_', ' ')} check of the gold fact, as one report row."
    return run


dq_null_keys = _one_check("null_keys")
dq_orphan_customers = _one_check("orphan_customers")
dq_negative_price = _one_check("negative_price")
dq_unique_grain = _one_check("unique_grain")
dq_positive_total = _one_check("positive_total")
dq_freshness = _one_check("freshness")
dq_orphan_products = _one_check("orphan_products")
dq_freight_anomaly_rate = _one_check("freight_anomaly_rate")


# --- audits and reports -------------------------------------------------------


def order_status_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.order_status_audit(_raw(spark, raw_dir).orders)


def zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.zip_centroids(_raw(spark, raw_dir).geolocation)


def geolocation_spelling_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.geolocation_spelling_conflicts(_raw(spark, raw_dir).geolocation)


def category_translation_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return R.category_translation_gaps(s.products, s.categories, s.order_items)


def orphan_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return R.orphan_order_items(s.order_items, s.orders, s.products, s.sellers)


def orders_without_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return R.orders_without_items(s.orders, s.order_items)


def unpaid_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return R.unpaid_orders(s.orders, s.order_items, s.payments)


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return R.payment_reconciliation(s.orders, s.order_items, G.payment_rollup(s.payments))


def monthly_sales_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return R.monthly_sales_by_category(g.fact_sales, g.dim_product)


def late_delivery_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return R.late_delivery_by_state(g.fact_sales, g.dim_customer)


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.seller_scorecard(_gold(spark, raw_dir).fact_sales)


def repeat_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return R.repeat_buyers(s.customers, s.orders)


def review_score_by_delivery_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.review_score_by_delivery_outcome(_gold(spark, raw_dir).fact_sales)


def freight_ratio_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return R.freight_ratio_by_route(g.fact_sales, g.dim_seller, g.dim_customer)


def category_value_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return R.category_value_percentiles(g.fact_sales, g.dim_product)


def seller_monthly_late_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return R.seller_monthly_late_rate(g.fact_sales, g.dim_seller)


def geolocation_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return R.geolocation_coverage(s.customers, s.sellers, s.geolocation)


# --- refresh jobs over a fresh lake ------------------------------------------------

# The nine datasets of a delivery; the later product batch lands in the same
# bronze table as the product file, after it.
BRONZE_TABLE = {raw: name for name, raw in DATASETS.items()}
BRONZE_TABLE["raw_product_updates"] = "products"
FIRST_DELIVERY = [raw for raw in DATASETS.values() if raw != "raw_product_updates"]


def _sources(raw_dir: str, tables: list[str]) -> dict[str, str]:
    return {t: raw_path(raw_dir, t) for t in tables}


def _landed_lake(spark: SparkSession, raw_dir: str, purpose: str) -> J.Lake:
    lake = J.Lake(new_work_dir(spark, purpose))
    J.ingest(spark, _sources(raw_dir, list(DATASETS.values())), lake, fmt="parquet", labels=BRONZE_TABLE)
    return lake


def bronze_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the nine datasets into an empty bronze area; rows and columns per dataset."""
    lake = J.Lake(new_work_dir(spark, "bronze"))
    return J.ingest(spark, _sources(raw_dir, FIRST_DELIVERY), lake, fmt="parquet", labels=BRONZE_TABLE)


def silver_rerun_idempotence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the orders twice, as a careless rerun does, and clean them to silver."""
    lake = J.Lake(new_work_dir(spark, "rerun"))
    first = dt.datetime.now(dt.timezone.utc)
    for loaded_at in (first, first + dt.timedelta(seconds=1)):
        J.land(spark, raw_path(raw_dir, "raw_orders"), lake.bronze("orders"), "parquet", loaded_at=loaded_at)
    return S.clean_orders(read_table(spark, lake.bronze("orders"), merge_schema=True))


def silver_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return J.silver_job(spark, _landed_lake(spark, raw_dir, "silver-refresh"))


def gold_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = _landed_lake(spark, raw_dir, "gold-refresh")
    J.silver_job(spark, lake)
    return J.gold_job(spark, lake)


def analytics_views_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    lake = _landed_lake(spark, raw_dir, "views")
    J.silver_job(spark, lake)
    J.gold_job(spark, lake)
    return J.publish(spark, lake)


def delivery_by_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How freight and delivery time grow with the distance between seller and customer."""
    g = _gold(spark, raw_dir)
    return R.delivery_by_distance(g.fact_sales, g.dim_seller, g.dim_customer)


def quality_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items set aside because they break a row-level check, after storing them apart from the clean fact.

    The clean fact must pass these checks.
    """
    lake = J.Lake(new_work_dir(spark, "quarantine"))
    report = J.quarantine_job(spark, lake, _gold(spark, raw_dir))
    Q.enforce(report.where(F.col("check").isin(list(Q.ROW_RULES))))
    return read_table(spark, lake.gold("fact_quarantine")).select(
        "order_id", "order_item_id", "item_price", "freight_cost", "total_item_value", "failed_checks"
    )


def gold_catalog_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish gold under lasting names, refresh it with a later product file, and count rows from a new session."""
    lake, database = J.Lake(new_work_dir(spark, "catalog")), spark.catalog.currentDatabase()
    J.ingest(spark, _sources(raw_dir, FIRST_DELIVERY), lake, fmt="parquet", labels=BRONZE_TABLE)
    J.silver_job(spark, lake)
    J.gold_job(spark, lake)
    publish_catalog(spark, lake, database)
    J.ingest(spark, _sources(raw_dir, ["raw_product_updates"]), lake, fmt="parquet", labels=BRONZE_TABLE)
    J.silver_job(spark, lake, ["products"])
    J.gold_job(spark, lake, ["products"])
    point_tables(spark, lake, database)
    return catalog_counts(spark, database)


def full_refresh(spark: SparkSession, raw_dir: str, enforce: bool = False) -> DataFrame:
    """Refresh a fresh lake from the delivery and return the quality report.

    ``enforce=True`` raises on any failed check after all have run.
    """
    lake = J.Lake(new_work_dir(spark, "full-refresh"))
    return J.full_refresh(
        spark,
        _sources(raw_dir, list(DATASETS.values())),
        lake,
        fmt="parquet",
        labels=BRONZE_TABLE,
        enforce=enforce,
    )


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return service_reports.review_response_time(_silver(spark, raw_dir).reviews, g.fact_sales, g.dim_product)


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    silver = _silver(spark, raw_dir)
    return service_reports.late_delivery_causes(silver.order_items, silver.orders, read_raw(spark, raw_dir).order_items)


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    silver = _silver(spark, raw_dir)
    return service_reports.customer_cohort_retention(silver.customers, silver.orders)
