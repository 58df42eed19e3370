"""Hand-computed edge cases for the cleaning, modelling, view and check operators."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from orderlake.functions.numbers import round_half_up_ratio
from orderlake.operators import gold as G
from orderlake.operators import quality as Q
from orderlake.operators import silver as S
from orderlake.operators import views as V
from orderlake.operators.dedup import keep_first
from orderlake.sources.lake import append_table, read_table, upsert, upsert_table

D = decimal.Decimal
T = dt.datetime


def test_keep_first_is_order_free_and_nulls_last(spark):
    rows = [("a", None, 1), ("a", "x", 2), ("a", "x", 1), ("b", None, None), (None, "z", 1), (None, "y", 5)]
    df = spark.createDataFrame(rows, "k string, s string, n int")
    got = {tuple(r) for r in keep_first(df, ["k"]).collect()}
    assert got == {("a", "x", 1), ("b", None, None), (None, "y", 5)}
    shuffled = spark.createDataFrame(list(reversed(rows)), "k string, s string, n int").repartition(3)
    assert {tuple(r) for r in keep_first(shuffled, ["k"]).collect()} == got


def test_clean_categories_trims_spaces_only_and_keeps_case(spark):
    seed = spark.createDataFrame(
        [(" toys ", "Toys B", "fam"), ("toys", "Toys A", "fam"), ("Toys", "Upper", None), ("\ttab", "t", "f")],
        "source_category string, normalised_english_category string, category_family string",
    )
    got = {r["source_category"]: r["normalised_english_category"] for r in S.clean_categories(seed).collect()}
    assert got == {"toys": "Toys A", "Toys": "Upper", "\ttab": "t"}


def _products(spark, rows):
    return spark.createDataFrame(
        rows,
        "product_id string, product_category_name string, product_name_lenght string, "
        "product_description_lenght string, product_photos_qty string, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double",
    )


def test_product_counts_truncate_and_tolerate_junk(spark):
    raw = _products(spark, [("p1", " bed ", "40.0", "40.7", "", 1.0, 2.0, 3.0, 4.0), ("p2", None, "x", None, "-3.9", None, None, None, None)])
    got = {r["product_id"]: r for r in S.product_attributes(raw).collect()}
    assert (got["p1"]["source_category"], got["p1"]["product_name_length"], got["p1"]["product_description_length"]) == ("bed", 40, 40)
    assert got["p1"]["product_photos_qty"] is None
    assert (got["p2"]["product_name_length"], got["p2"]["product_photos_qty"]) == (None, -3)


def test_translation_fallbacks(spark):
    seed = spark.createDataFrame([("bed", "Bed", "home")], "source_category string, normalised_english_category string, category_family string")
    raw = _products(spark, [("p1", "bed", None, None, None, 1.0, 1.0, 1.0, 1.0), ("p2", "lamp", None, None, None, 1.0, 1.0, 1.0, 1.0), ("p3", None, None, None, None, 1.0, 1.0, 1.0, 1.0)])
    got = {r["product_id"]: (r["english_category"], r["category_family"]) for r in S.clean_products(raw, seed).collect()}
    assert got == {"p1": ("Bed", "home"), "p2": ("lamp", "Unassigned"), "p3": (None, "Unassigned")}


def test_orders_status_and_strict_times(spark):
    raw = spark.createDataFrame(
        [("o1", "c1", " shipped ", "2017-01-05 10:00:00", "n/a", "", "2017-1-05 10:00:00", "2017-02-30 00:00:00")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
    )
    r = S.clean_orders(raw).collect()[0]
    assert r["order_status"] == "SHIPPED"
    assert r["purchased_at"] == T(2017, 1, 5, 10)
    assert (r["approved_at"], r["carrier_handoff"], r["delivered_at"], r["est_delivery_date"]) == (None, None, None, None)


def test_geolocation_picks_most_frequent_spelling(spark):
    raw = spark.createDataFrame(
        [("01037", 1.0, 0.0, "b", "sp"), ("01037", 3.0, 0.0, " b", "SP"), ("01037", 9.0, 0.0, "a", "sp"), ("1037", 5.0, 0.0, "c", "sp")],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string",
    )
    got = {r["zip_prefix"]: (r["city"], r["state"], r["latitude"]) for r in S.clean_geolocation(raw).collect()}
    assert got == {"01037": ("B", "SP", 2.0), "1037": ("C", "SP", 5.0)}


def test_geolocation_ties_break_by_city_then_state(spark):
    raw = spark.createDataFrame(
        [("1", 1.0, 0.0, "b", "x"), ("1", 2.0, 0.0, "a", "y"), ("1", 3.0, 0.0, None, "a")],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string",
    )
    assert S.clean_geolocation(raw).collect()[0]["city"] == "A"


def test_money_rounds_to_exact_cents(spark):
    raw = spark.createDataFrame(
        [("o", 1, "p", "s", 34.45, 1.005), ("o", 2, "p", "s", None, -2.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, item_price double, freight_cost double",
    )
    got = {r["order_item_id"]: (r["item_price"], r["freight_cost"]) for r in S.clean_order_items(raw).collect()}
    assert got == {1: (D("34.45"), D("1.01")), 2: (None, D("-2.00"))}


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert sorted(tuple(r) for r in upsert(target, source, ["k"]).collect()) == [(1, "a"), (2, None), (3, "c")]


def test_upsert_table_creates_then_merges_idempotently(spark, workdir):
    path = f"{workdir}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    later = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert upsert_table(spark, first, path, ["k"]) == "created"
    assert upsert_table(spark, later, path, ["k"]) == "merged"
    once = sorted(tuple(r) for r in read_table(spark, path).collect())
    upsert_table(spark, later, path, ["k"])
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == once == [(1, "a"), (2, None), (3, "c")]


def test_upsert_rejects_null_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(None, "x")], "k int, v string")
    with pytest.raises(Exception, match="NULL"):
        upsert(target, source, ["k"]).collect()


def test_append_widens_schema(spark, workdir):
    path = f"{workdir}/t"
    append_table(spark, spark.createDataFrame([("x",)], "a string"), path)
    append_table(spark, spark.createDataFrame([("y", 1)], "a string, b int"), path)
    assert sorted(tuple(r) for r in read_table(spark, path, merge_schema=True).select("a", "b").collect()) == [("x", None), ("y", 1)]


def _fact(spark, rows):
    schema = (
        "order_id string, order_item_id int, customer_sk long, seller_sk long, product_sk long, date_sk int, "
        "purchased_at timestamp_ntz, delivered_at timestamp_ntz, est_delivery_date timestamp_ntz, review_score double, "
        "item_price decimal(18,2), freight_cost decimal(18,2), total_item_value decimal(19,2), order_year int"
    )
    return spark.createDataFrame(rows, schema)


def _row(oid, i=1, c=1, s=1, p=1, date_sk=20170105, bought=T(2017, 1, 5), delivered=None, due=None, score=0.0,
         price=D("10.00"), freight=D("1.00"), total=D("11.00"), year=2017):
    return (oid, i, c, s, p, date_sk, bought, delivered, due, score, price, freight, total, year)


def test_fact_sales_rolls_up_payments_and_reviews(spark):
    items = spark.createDataFrame([("o1", 1, "p", "s", D("5.00"), D("1.00")), ("o1", 2, "p", "s", D("6.00"), None), ("o2", 1, "p", "s", D("1.00"), D("1.00"))],
                                  "order_id string, order_item_id int, product_id string, seller_id string, item_price decimal(18,2), freight_cost decimal(18,2)")
    orders = spark.createDataFrame([("o1", "c1", "DELIVERED", T(2017, 1, 5, 23, 59), None, None, None, None), ("o2", "c2", "SHIPPED", None, None, None, None, None)],
                                   "order_id string, customer_id string, order_status string, purchased_at timestamp_ntz, approved_at timestamp_ntz, carrier_handoff timestamp_ntz, delivered_at timestamp_ntz, est_delivery_date timestamp_ntz")
    pays = G.payment_rollup(spark.createDataFrame([("o1", 1, D("10.00")), ("o1", 2, D("20.00"))], "order_id string, payment_sequential int, payment_value decimal(18,2)"))
    revs = G.review_rollup(spark.createDataFrame([("o1", "r1", 1), ("o1", "r2", 4)], "order_id string, review_id string, review_score int"))
    got = {(r["order_id"], r["order_item_id"]): r for r in G.fact_sales(items, orders, pays, revs).collect()}
    assert got[("o1", 1)]["total_payment_value"] == D("30.00") and got[("o1", 2)]["total_payment_value"] == D("30.00")
    assert got[("o1", 1)]["review_score"] == 2.5 and got[("o1", 2)]["total_item_value"] is None
    assert got[("o1", 1)]["partition_year_month"] == "2017-01" and got[("o1", 1)]["purchase_date"] == dt.date(2017, 1, 5)
    assert got[("o2", 1)]["total_payment_value"] is None and got[("o2", 1)]["review_score"] == 0.0


def test_dim_date_has_no_gaps(spark):
    orders = spark.createDataFrame([(T(2017, 2, 27, 23),), (T(2017, 3, 2, 1),), (None,)], "purchased_at timestamp_ntz")
    got = [(r["date_sk"], r["date"]) for r in G.dim_date(orders).orderBy("date").collect()]
    assert [k for k, _ in got] == [20170227, 20170228, 20170301, 20170302]


def test_surrogate_keys_are_stable_and_non_negative(spark):
    df = spark.createDataFrame([("c1",), ("c2",), ("c1",)], "customer_id string")
    keyed = G.with_surrogate_key(df, "customer_id", "customer_sk").collect()
    assert all(r["customer_sk"] >= 0 for r in keyed)
    assert keyed[0]["customer_sk"] == keyed[2]["customer_sk"] != keyed[1]["customer_sk"]


def test_duplicate_surrogate_keys_fail_the_job(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "sk long, v string")
    with pytest.raises(Exception, match="duplicate"):
        G.fail_on_duplicate_keys(df, "sk", "test").collect()


def test_seller_view_size_filter_and_strict_lateness(spark):
    due = T(2017, 1, 10)
    rows = [_row("a", i, s=1, delivered=T(2017, 1, 10, 0, 0), due=due) for i in range(5)]
    rows += [_row("b", i, s=2, delivered=T(2017, 1, 10, 9, 0) if i == 0 else T(2017, 1, 10), due=due) for i in range(6)]
    fact = _fact(spark, rows)
    sellers = spark.createDataFrame([(1, "s1"), (2, "s2")], "seller_sk long, seller_id string")
    products = spark.createDataFrame([(1, "cat")], "product_sk long, english_category string")
    got = [tuple(r) for r in V.seller_late_deliveries(fact, sellers, products).collect()]
    assert got == [("s2", "cat", 6, 1, 16.67)]


def test_delivery_lag_counts_date_boundaries(spark):
    fact = _fact(spark, [_row("a", bought=T(2017, 1, 5, 23, 59), delivered=T(2017, 1, 6, 0, 1)), _row("b", c=2, bought=T(2017, 1, 5), delivered=T(2017, 1, 4))])
    customers = spark.createDataFrame([(1, "SP"), (2, "RJ")], "customer_sk long, state string")
    got = {r["state"]: r["avg_delivery_days"] for r in V.delivery_lag_by_state(fact, customers).collect()}
    assert got == {"SP": 1.0, "RJ": -1.0}


def test_negative_reviews_compare_with_previous_month_present(spark):
    rows = [_row(f"j{i}", date_sk=20170110, score=2.0) for i in range(2)]
    rows += [_row("f", date_sk=20170210, score=2.5), _row("z", date_sk=20170212, score=0.0)]
    rows += [_row(f"m{i}", date_sk=20170310, score=1.0) for i in range(5)]
    fact = _fact(spark, rows)
    products = spark.createDataFrame([(1, "cat")], "product_sk long, english_category string")
    dates = spark.createDataFrame([(20170110, dt.date(2017, 1, 10)), (20170210, dt.date(2017, 2, 10)), (20170212, dt.date(2017, 2, 12)), (20170310, dt.date(2017, 3, 10))], "date_sk int, date date")
    got = sorted(tuple(r) for r in V.negative_reviews_mom(fact, products, dates).collect())
    assert got == [("cat", "2017-01", 2, None), ("cat", "2017-03", 5, 3)]


@pytest.mark.parametrize("exact", [True, False])
def test_anomalies_above_the_95th_percentile(spark, exact):
    rows = [_row(f"a{v}", i=1, p=1, total=D(v)) for v in range(1, 21)]
    rows += [_row(f"b{v}", i=1, p=2, total=D(v)) for v in range(1, 20)]
    rows += [_row("n", p=3, total=D(99))]
    fact = _fact(spark, rows)
    products = spark.createDataFrame([(1, "twenty"), (2, "nineteen"), (3, None)], "product_sk long, english_category string")
    view = V.anomalous_order_values_exact if exact else V.anomalous_order_values
    assert [tuple(r) for r in view(fact, products).collect()] == [("a20", "twenty", 20.0, 19.0)]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(1, 6), (1, 8), (-1, 8), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(round_half_up_ratio("a * 100", "b", 2)).collect()]
    assert got == [16.67, 12.5, -12.5, None]


def test_quality_checks_boundaries(spark):
    rows = [_row(f"o{i}", freight=D("50.01")) for i in range(1)] + [_row(f"x{i}") for i in range(99)]
    fact = _fact(spark, rows)
    dims = spark.createDataFrame([(1,)], "customer_sk long")
    prods = spark.createDataFrame([(1,)], "product_sk long")
    report = {r["check"]: r for r in Q.run_checks(fact, dims, prods).collect()}
    assert not report["freight_anomaly_rate"]["passed"]
    fact101 = _fact(spark, rows + [_row("y")])
    report = {r["check"]: r for r in Q.run_checks(fact101, dims, prods).collect()}
    assert report["freight_anomaly_rate"]["passed"]
    boundary = _fact(spark, [_row("f", price=D("1.00"), freight=D("5.00"))])
    assert Q.run_checks(boundary, dims, prods).where("check = 'freight_anomaly_rate'").collect()[0]["observed"] == 0.0


def test_quality_checks_on_damaged_fact(spark):
    fact = _fact(spark, [
        _row("a", c=None), _row("b", c=-2), _row("c", p=-2), _row("d", c=-1, p=-1),
        _row("e", price=D("-1.00")), _row("f", total=D("0.00")), _row("g"), _row("g"), _row("h", price=D("0.00")),
    ])
    dims = spark.createDataFrame([(1,)], "customer_sk long")
    prods = spark.createDataFrame([(1,)], "product_sk long")
    report = {r["check"]: (r["observed"], r["passed"]) for r in Q.run_checks(fact, dims, prods).collect()}
    assert report["null_keys"] == (1.0, False)
    assert report["orphan_customers"] == (1.0, False)
    assert report["orphan_products"] == (1.0, False)
    assert report["negative_price"] == (1.0, False)
    assert report["positive_total"] == (1.0, False)
    assert report["unique_grain"] == (1.0, False)
    assert report["freshness"] == (2017.0, True)
    with pytest.raises(Q.DataQualityError) as err:
        Q.enforce(Q.run_checks(fact, dims, prods))
    for name in ("null_keys", "orphan_customers", "orphan_products", "negative_price", "positive_total", "unique_grain"):
        assert name in str(err.value)


def test_empty_fact_fails_freshness_and_freight(spark):
    fact = _fact(spark, [])
    dims = spark.createDataFrame([(1,)], "customer_sk long")
    report = {r["check"]: r["passed"] for r in Q.run_checks(fact, dims, dims.withColumnRenamed("customer_sk", "product_sk")).collect()}
    assert report["freshness"] is False and report["freight_anomaly_rate"] is False
    assert report["negative_price"] is True
