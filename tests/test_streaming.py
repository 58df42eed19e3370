"""Streaming jobs: order-free survivors, rewrites of single months, and stops between any two steps."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.sources import lake
from orderlake.sources.schemas import RAW_SCHEMAS
from orderlake.streaming import jobs as SJ

SCHEMA = "order_id string, customer_id string, order_status string, purchased_at timestamp_ntz"


def _merge(spark, path, rows):
    batch = SJ.with_order_month(spark.createDataFrame(rows, SCHEMA))
    SJ.Merge(spark, batch, path, ["order_id"], SJ.ORDER_MONTH).write()


def test_month_partitioned_merge_handles_moves_and_nulls(spark, workdir):
    path = f"{workdir}/orders"
    _merge(spark, path, [("x", "c", "B", dt.datetime(2017, 1, 5)), ("y", "c", "A", dt.datetime(2017, 2, 5))])
    # x's new first row (status A before B) lives in March, leaving January empty.
    _merge(spark, path, [("x", "c", "A", dt.datetime(2017, 3, 5))])
    _merge(spark, path, [("y", "c", "Z", dt.datetime(2017, 2, 6)), ("z", "c", "A", None)])
    got = sorted(tuple(r) for r in SJ.read_orders_table(spark, path).collect())
    assert got == [
        ("x", "c", "A", dt.datetime(2017, 3, 5)),
        ("y", "c", "A", dt.datetime(2017, 2, 5)),
        ("z", "c", "A", None),
    ]


def test_merge_replay_changes_nothing(spark, workdir):
    path = f"{workdir}/orders"
    rows = [("a", "c", "B", dt.datetime(2017, 1, 5)), ("a", "c", "A", dt.datetime(2017, 1, 6))]
    _merge(spark, path, rows)
    once = sorted(tuple(r) for r in SJ.read_orders_table(spark, path).collect())
    _merge(spark, path, rows)
    assert sorted(tuple(r) for r in SJ.read_orders_table(spark, path).collect()) == once == [("a", "c", "A", dt.datetime(2017, 1, 6))]


def raw_orders(*orders):
    """Raw order rows, made up: id, status and purchase day."""
    return [(key, f"c-{key}", status, f"{day} 10:00:00", None, None, None, None) for key, status, day in orders]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("stop", ["never", "before the merge", "within the swap", "after the merge"])
def test_a_stopped_batch_is_applied_once(spark, workdir, monkeypatch, stop):
    """Whatever a stop leaves behind, the repeated batch ends with the same orders and counts."""

    def deliver(name, orders):
        spark.createDataFrame(orders, RAW_SCHEMAS["raw_orders"]).coalesce(1).write.parquet(f"{workdir}/in/{name}")

    def run():
        SJ.daily_orders_stream(
            spark, f"{workdir}/in/*/*.parquet", f"{workdir}/orders", f"{workdir}/daily", f"{workdir}/progress"
        )

    deliver("1", raw_orders(("a", "shipped", "2018-01-05"), ("b", "delivered", "2018-01-05"), ("c", "created", "2018-02-01")))
    run()
    deliver("2", raw_orders(("a", "delivered", "2018-01-06"), ("d", "delivered", "2018-01-06"), ("d", "delivered", "2018-01-06")))
    merge, whole = SJ.Merge.write, lake._write_whole

    def stopped(original, after):
        def write(*arguments):
            if after:
                original(*arguments)
            raise OSError("stopped")

        return write

    with monkeypatch.context() as patched:
        if stop == "within the swap":
            patched.setattr(lake, "_write_whole", stopped(whole, False))
        elif stop != "never":
            patched.setattr(SJ.Merge, "write", stopped(merge, stop == "after the merge"))
        if stop == "never":
            run()
        else:
            with pytest.raises(Exception, match="stopped"):
                run()
    run()
    stored = SJ.read_orders_table(spark, f"{workdir}/orders").select("order_id", "order_status")
    assert rows(stored) == [("a", "DELIVERED"), ("b", "DELIVERED"), ("c", "CREATED"), ("d", "DELIVERED")]
    counts = SJ.read_counts(spark, f"{workdir}/daily")
    assert rows(counts) == [
        (dt.date(2018, 1, 5), 1, 1),
        (dt.date(2018, 1, 6), 2, 2),
        (dt.date(2018, 2, 1), 1, 0),
    ]


def versions(spark, path):
    return len(lake.children(spark, f"{path}/{lake.VERSIONS}"))


def test_item_batches_are_merged_several_at_once(spark, workdir):
    """Six files, one a batch: the table is rewritten after 1, 2, 4 and 6, and each item counts once."""
    times = "purchased_at timestamp_ntz, delivered_at timestamp_ntz, est_delivery_date timestamp_ntz"
    day = [dt.datetime(2018, 1, number) for number in range(1, 10)]
    orders = spark.createDataFrame(
        [("on time", day[0], day[3], day[4]), ("late", day[0], day[5], day[4]), ("open", day[0], None, day[4])],
        f"order_id string, {times}",
    )
    sellers = spark.createDataFrame([("s",)], "seller_id string")
    products = spark.createDataFrame([("p", "toys"), ("q", None)], "product_id string, english_category string")
    items = [("on time", 1, "p", "s"), ("late", 1, "p", "s"), ("late", 1, "p", "s"), ("late", 2, "q", "s"), ("open", 1, "p", "s"), ("late", 3, "p", "unknown")]
    for number, item in enumerate(items):
        row = spark.createDataFrame([(*item, None, 1.0, 1.0)], RAW_SCHEMAS["raw_order_items"])
        row.coalesce(1).write.parquet(f"{workdir}/in/{number}")
    SJ.late_deliveries_stream(
        spark, f"{workdir}/in/*/*.parquet", orders, sellers, products,
        f"{workdir}/items", f"{workdir}/groups", f"{workdir}/progress", max_files_per_trigger=1,
    )
    assert rows(SJ.read_counts(spark, f"{workdir}/groups")) == [("s", "toys", 2, 1), ("s", None, 1, 1)]
    assert lake.read_table(spark, f"{workdir}/items").count() == 5
    assert versions(spark, f"{workdir}/items") == 4


def test_counts_are_right_when_files_arrive_after_a_stop(spark, workdir, monkeypatch):
    """The stopped merge is finished under its own number before new files are taken."""

    def deliver(name, *orders):
        spark.createDataFrame(raw_orders(*orders), RAW_SCHEMAS["raw_orders"]).coalesce(1).write.parquet(f"{workdir}/in/{name}")

    def run():
        SJ.daily_orders_stream(
            spark, f"{workdir}/in/*/*.parquet", f"{workdir}/orders", f"{workdir}/daily", f"{workdir}/progress", max_files_per_trigger=1
        )

    def stopped(merge):
        raise OSError("stopped")

    for number in range(3):
        deliver(number, (f"o{number}", "delivered", "2018-01-05"))
    with monkeypatch.context() as patched:
        patched.setattr(SJ.Merge, "write", stopped)
        with pytest.raises(Exception, match="stopped"):
            run()
    deliver(3, ("o0", "delivered", "2018-01-05"), ("o3", "created", "2018-01-05"))
    run()
    assert rows(SJ.read_counts(spark, f"{workdir}/daily")) == [(dt.date(2018, 1, 5), 4, 3)]
    assert versions(spark, f"{workdir}/orders") == 3  # after 1, 2 and 4 batches


def test_order_batches_are_merged_several_at_once(spark, workdir):
    """Six files, one a batch: the table is rewritten after 1, 2, 4 and 6."""
    for number in range(6):
        orders = raw_orders(("a", "shipped" if number else "delivered", "2018-01-05"), (f"o{number}", "created", "2018-02-05"))
        spark.createDataFrame(orders, RAW_SCHEMAS["raw_orders"]).coalesce(1).write.parquet(f"{workdir}/in/{number}")
    SJ.merge_orders_stream(spark, f"{workdir}/in/*/*.parquet", f"{workdir}/orders", f"{workdir}/progress", max_files_per_trigger=1)
    stored = SJ.read_orders_table(spark, f"{workdir}/orders").select("order_id", "order_status")
    assert rows(stored) == [("a", "DELIVERED"), *((f"o{number}", "CREATED") for number in range(6))]
    assert versions(spark, f"{workdir}/orders") == 4


def test_waiting_batches_are_read_in_one_scan(spark, workdir):
    """However many batches wait, a merge plans one scan of them and loses no row."""
    for number in range(7):
        orders = spark.createDataFrame(raw_orders((f"o{number}", "created", "2018-02-05")), RAW_SCHEMAS["raw_orders"])
        orders.coalesce(1).write.parquet(f"{workdir}/in/{number}")
    merged = []

    def merge(arrived, number):
        plan = arrived._jdf.queryExecution().analyzed().toString()
        merged.append((number, plan.count("Relation"), arrived.count()))

    stream = SJ.file_stream(spark, f"{workdir}/in/*/*.parquet", RAW_SCHEMAS["raw_orders"], "parquet", 1)
    SJ.run_merges(stream, merge, f"{workdir}/progress")
    assert merged == [(0, 1, 1), (1, 1, 1), (3, 1, 2), (6, 1, 3)]
