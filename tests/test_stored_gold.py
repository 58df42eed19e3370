"""The stored gold layer: published names, rows set aside, the sales fact after a late delivery, distances."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from conftest import data_dir

from orderlake.operators.quality import with_failed_checks
from orderlake.operators.reports import delivery_by_distance
from orderlake.operators.views import VIEW_NAMES
from orderlake.plans import jobs, queries
from orderlake.plans.sales_fact import refresh_sales_fact
from orderlake.sources import lake as storage
from orderlake.sources.schemas import RAW_SCHEMAS


def test_published_names_outlive_the_session_and_follow_refreshes(spark):
    folder = data_dir("sf0.001")
    found = {row.object_name: row.row_count for row in queries.gold_catalog_publish(spark, folder).collect()}
    later = spark.newSession()
    for name, count in found.items():
        plain = name.removeprefix("gold_vw_").removeprefix("gold_")
        whole = getattr(queries, plain)(spark, folder)
        assert whole.count() == count, name
        if name in VIEW_NAMES:
            assert Counter(map(tuple, later.table(f"default.{name}").collect())) == Counter(map(tuple, whole.collect())), name
    assert len(found) == 9 and found["gold_fact_order_item"] > 0


def test_rows_are_set_aside_with_their_reasons(spark):
    fact = spark.createDataFrame([(1, 5, 6), (2, -1, 2), (3, -3, 0), (4, 0, 0), (5, None, None)], "id int, item_price int, total_item_value int")
    assert {r.id: r.failed_checks for r in with_failed_checks(fact).collect()} == {
        1: [],
        2: ["negative_price"],
        3: ["negative_price", "positive_total"],
        4: ["positive_total"],
        5: [],
    }


def test_clean_fact_and_quarantine_hold_every_row_once(spark, workdir):
    gold, lake = queries._gold(spark, data_dir("sf0.001")), jobs.Lake(workdir)
    report = {row["check"]: row["passed"] for row in jobs.quarantine_job(spark, lake, gold).collect()}
    assert len(report) == 8 and report["negative_price"] and report["positive_total"]
    clean, aside = (storage.read_table(spark, lake.gold(name)) for name in ("fact_clean", "fact_quarantine"))
    columns = gold.fact_order_item.columns
    both = clean.select(*columns).unionAll(aside.select(*columns))
    assert Counter(map(tuple, both.collect())) == Counter(map(tuple, gold.fact_order_item.collect()))


def raw(spark, name, rows):
    columns = [field.strip().split()[0] for field in RAW_SCHEMAS[f"raw_{name}"].split(",")]
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], RAW_SCHEMAS[f"raw_{name}"])


def test_a_late_delivery_rewrites_only_its_months(spark, workdir, monkeypatch):
    """Made-up orders: one moves to another month, one gets a review, the third stays as it is."""
    lake = jobs.Lake(workdir)

    def land(name, rows, day):
        raw(spark, name, rows).write.parquet(f"{workdir}/in/{name}-{day}")
        jobs.land(spark, f"{workdir}/in/{name}-{day}", lake.bronze(name), "parquet", None, dt.datetime(2024, 5, day, tzinfo=dt.timezone.utc))

    def order(key, status, time):
        return {"order_id": key, "order_status": status, "order_purchase_timestamp": time}

    land("orders", [order("a", "shipped", "2018-01-31 23:00:00"), order("b", "x", "2018-02-01 00:00:00"), order("c", "x", "2018-03-01 00:00:00")], 1)
    land("order_items", [{"order_id": key, "order_item_id": 1, "item_price": 5.0, "freight_cost": 1.0} for key in "abc"], 1)
    land("payments", [{"order_id": "a", "payment_sequential": 1, "payment_value": 6.0}], 1)
    land("reviews", [{"order_id": "c", "review_id": "r", "review_score": 4}], 1)
    refresh_sales_fact(spark, lake)
    land("orders", [order("a", "delivered", "2018-02-02 00:00:00")], 2)
    land("reviews", [{"order_id": "b", "review_id": "s", "review_score": 2}, {"order_id": "c", "review_id": "r", "review_score": 4}], 2)
    since = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)

    def stored():
        fact = storage.read_table(spark, lake.gold("fact_sales"))
        return {r.order_id: (r.partition_year_month, r.order_status, r.review_score) for r in fact.collect()}

    before = stored()

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(storage, "_write_whole", stop)
        refresh_sales_fact(spark, lake, since)
    assert stored() == before
    assert {r[0] for r in refresh_sales_fact(spark, lake, since).collect()} == {"2018-02"}
    assert stored() == {"a": ("2018-02", "DELIVERED", 0.0), "b": ("2018-02", "X", 2.0), "c": ("2018-03", "X", 4.0)}
    assert refresh_sales_fact(spark, lake, since).count() == 0


def test_distances(spark):
    """One degree of latitude is 111.19 km, so 0.9 degrees cross a 100 km border and 0.899 don't."""
    places = {"here": (0.0, 0.0), "near": (0.899, 0.0), "far": (0.9, 0.0), "nowhere": (None, 1.0)}
    sellers = spark.createDataFrame([("here", 0.0, 0.0)], "seller_id string, latitude double, longitude double")
    customers = spark.createDataFrame([(k, *v) for k, v in places.items()], "customer_id string, latitude double, longitude double")
    bought = dt.datetime(2018, 1, 1, 23, 59)
    items = [("here", "here", 1.0, bought, dt.datetime(2018, 1, 2)), ("here", "near", 2.0, bought, None), ("here", "near", None, None, bought)]
    items += [("here", "far", None, bought, dt.datetime(2017, 12, 31)), ("here", "nowhere", 9.0, bought, bought), (None, "far", 9.0, bought, bought)]
    fact = spark.createDataFrame(items, "seller_id string, customer_id string, freight_cost double, purchased_at timestamp_ntz, delivered_at timestamp_ntz")
    assert {tuple(r) for r in delivery_by_distance(fact, sellers, customers).collect()} == {(0, 3, 1.5, 1, 1.0), (100, 1, None, 1, -1.0)}
