"""Small inputs with the expected rows worked out by hand."""

from __future__ import annotations

from orderlake.operators import service_reports as reports

TIME = "timestamp_ntz"


def table(spark, columns, rows):
    """Rows of text cast to the declared types."""
    names = [column.split()[0] for column in columns.split(", ")]
    text = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names))
    return text.selectExpr(*(f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}" for c in columns.split(", ")))


def test_a_review_counts_once_for_each_category(spark):
    reviews = table(
        spark,
        f"order_id string, review_creation_date {TIME}, review_answer_timestamp {TIME}",
        [("o1", "2017-01-01 23:59:00", "2017-01-02 00:01:00"), ("o1", "2017-01-01 00:00:00", None), ("o9", None, None)],
    )
    fact = spark.createDataFrame([("o1", "p1"), ("o1", "p1"), ("o1", "p2"), ("o1", "gone")], "order_id string, product_id string")
    products = spark.createDataFrame([("p1", "toys"), ("p2", None)], "product_id string, english_category string")
    found = {tuple(row) for row in reports.review_response_time(reviews, fact, products).collect()}
    assert found == {("toys", 2, 1, 1.0), (None, 2, 1, 1.0)}


def test_late_items_by_cause(spark):
    orders = table(
        spark,
        f"order_id string, delivered_at {TIME}, est_delivery_date {TIME}, carrier_handoff {TIME}",
        [("o1", "2017-02-02 00:00:01", "2017-02-02 00:00:00", "2017-01-05 00:00:00"), ("o2", "2017-02-02 00:00:00", "2017-02-02 00:00:00", None)],
    )
    items = spark.createDataFrame(
        [("o1", 1, "s"), ("o1", 2, "s"), ("o1", 3, "s"), ("o1", 4, None), ("o2", 1, "s")], "order_id string, order_item_id int, seller_id string"
    )
    raw = spark.createDataFrame(
        [("o1", 1, "2017-01-04 00:00:00"), ("o1", 1, "2017-01-03 00:00:00"), ("o1", 2, "2017-01-05 00:00:00"), ("o1", 3, "n/a")],
        "order_id string, order_item_id int, shipping_limit_date string",
    )
    assert [tuple(row) for row in reports.late_delivery_causes(items, orders, raw).collect()] == [("s", 3, 1, 1, 1)]


def test_buyers_return_in_later_months(spark):
    customers = spark.createDataFrame(
        [("c1", "ann"), ("c2", "ann"), ("c3", "bob"), ("c4", None)], "customer_id string, customer_unique_id string"
    )
    orders = table(
        spark,
        f"customer_id string, purchased_at {TIME}",
        [("c1", "2017-12-31 10:00:00"), ("c2", "2018-01-01 00:00:00"), ("c3", "2017-12-01 00:00:00"), ("c4", "2017-12-01 00:00:00"), ("c3", None)],
    )
    found = sorted(tuple(row) for row in reports.customer_cohort_retention(customers, orders).collect())
    assert found == [("2017-12", 0, 2, 2, 1.0), ("2017-12", 1, 1, 2, 0.5)]
