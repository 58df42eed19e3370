"""Plan shape and job laws: pruning, no Python or cartesian steps, reruns change nothing."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from orderlake.operators import views as V
from orderlake.plans import jobs as J
from orderlake.plans import queries as Q
from orderlake.sources.lake import read_table
from tests.conftest import data_dir

REPORTS = [
    "seller_late_deliveries", "delivery_lag_by_state", "negative_reviews_mom", "anomalous_order_values",
    "anomalous_order_values_exact", "dq_report", "monthly_sales_by_category", "seller_scorecard",
    "freight_ratio_by_route", "category_value_percentiles", "repeat_buyers", "payment_reconciliation",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, name):
    plan = _plan(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(Q.seller_late_deliveries(spark, data_dir("sf0.001")))
    assert "review_comment_message" not in plan
    assert "shipping_limit_date" not in plan


def test_month_read_touches_one_partition(spark):
    df = Q.fact_month_read(spark, data_dir("sf0.001"))
    months = {r[0] for r in df.select("partition_year_month").distinct().collect()}
    assert len(months) == 1
    month = months.pop()
    # The month is a partition filter of the scan, so only its directory is listed and read.
    assert re.search(r"PartitionFilters: \[[^\]]*partition_year_month#\d+ = " + month, _plan(df))


def _snapshot(spark, lake: J.Lake) -> dict[str, Counter]:
    tables = {f"silver/{t}": lake.silver(t) for t in J.SILVER_TABLES}
    tables.update({f"gold/{t}": lake.gold(t) for t in J.GOLD_TABLES})
    return {name: Counter(tuple(r) for r in read_table(spark, path).collect()) for name, path in tables.items()}


def test_full_refresh_twice_changes_no_silver_or_gold(spark, workdir):
    folder = data_dir("sf0.001")
    lake = J.Lake(workdir)
    sources = {t: f"{folder}/{t}.parquet" for t in Q.BRONZE_TABLE}
    first = J.full_refresh(spark, sources, lake, fmt="parquet", labels=Q.BRONZE_TABLE, enforce=False).collect()
    before = _snapshot(spark, lake)
    bronze_rows = read_table(spark, lake.bronze("orders")).count()
    second = J.full_refresh(spark, sources, lake, fmt="parquet", labels=Q.BRONZE_TABLE, enforce=False).collect()
    assert read_table(spark, lake.bronze("orders")).count() == 2 * bronze_rows
    assert _snapshot(spark, lake) == before
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_gold_refresh_counts_match_the_reports(spark):
    folder = data_dir("sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in Q.gold_refresh(spark, folder).collect()}
    assert counts["fact_order_item"] == Q.fact_order_item(spark, folder).count()
    assert counts["dim_customer"] == Q.dim_customer(spark, folder).count()
    assert counts["dim_date"] == Q.dim_date(spark, folder).count()


def test_published_views_count_like_the_reports(spark):
    folder = data_dir("sf0.001")
    counts = {r["view_name"]: r["row_count"] for r in Q.analytics_views_publish(spark, folder).collect()}
    assert counts["gold_vw_seller_late_deliveries"] == Q.seller_late_deliveries(spark, folder).count()
    assert counts["gold_vw_negative_reviews_mom"] == Q.negative_reviews_mom(spark, folder).count()
    assert spark.sql("SELECT count(*) FROM gold_vw_delivery_lag_by_state").collect()[0][0] == counts["gold_vw_delivery_lag_by_state"]


def test_bronze_ingest_lands_every_row(spark):
    folder = data_dir("sf0.001")
    got = {r["dataset"]: (r["rows_landed"], r["columns_landed"]) for r in Q.bronze_ingest(spark, folder).collect()}
    assert len(got) == 9
    raw_orders = spark.read.parquet(f"{folder}/raw_orders.parquet")
    assert got["raw_orders"] == (raw_orders.count(), len(raw_orders.columns) + 2)


def test_seed_join_is_broadcast_by_size_statistics(spark):
    plan = _plan(Q.silver_products(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_deduplication_combines_before_the_shuffle(spark):
    plan = _plan(Q.silver_orders(spark, data_dir("sf0.001")))
    partial = plan.find("partial_min")
    exchange = plan.find("Exchange hashpartitioning(order_id")
    # Printed top-down: the final aggregate and the exchange appear above the partial step.
    assert partial != -1 and exchange != -1 and exchange < partial


@pytest.fixture()
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize(
    "name, table", [("seller_late_deliveries", "sellers"), ("delivery_lag_by_state", "customers"), ("negative_reviews_mom", "products")]
)
def test_views_join_each_dimension_once(spark, name, table):
    assert len(re.findall(rf"FileScan.*raw_{table}\.parquet", _plan(getattr(Q, name)(spark, data_dir("sf0.001"))))) == 1


def test_items_are_not_shuffled_by_category(spark, no_broadcasts):
    fact = spark.createDataFrame([("o1", 1, 10.0), ("o2", -1, 90.0)], "order_id string, product_sk long, total_item_value double")
    products = spark.createDataFrame([(1, "toys")], "product_sk long, english_category string")
    plan = V.anomalous_order_values(fact, products)._jdf.queryExecution().executedPlan().treeString()
    by_category = plan.split("Exchange hashpartitioning(english_category")[1:]
    # What is shuffled by category is either products or partly combined quantile sketches.
    assert by_category and all("order_id" not in part.split("Exchange")[0] for part in by_category)
    assert "NOT (product_sk" in plan


def test_a_single_check_computes_only_its_own_statistic(spark):
    assert "count(distinct" in _plan(Q.dq_unique_grain(spark, data_dir("sf0.001")))
    assert "count(distinct" not in _plan(Q.dq_negative_price(spark, data_dir("sf0.001")))
