"""Failed writes, shared bronze tables and CSV headers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.functions.sql import count_text_to_int_sql, parse_timestamp_sql
from orderlake.plans.jobs import land
from orderlake.sources.lake import overwrite_table, read_table, upsert_table
from orderlake.streaming.jobs import land_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_failed_upsert_keeps_the_table(spark, workdir):
    path = f"{workdir}/t"
    upsert_table(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, ["k"])
    later = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    failing = later.withColumn("v", F.when(F.col("k") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        upsert_table(spark, failing, path, ["k"])
    assert rows(read_table(spark, path)) == [(1, "a"), (2, "b")]
    assert upsert_table(spark, later, path, ["k"]) == "merged"
    assert rows(read_table(spark, path)) == [(1, "a"), (2, "c"), (3, "d")]


def test_failed_first_write_leaves_no_table(spark, workdir):
    path = f"{workdir}/t"
    with pytest.raises(Exception, match="stopped"):
        overwrite_table(spark.range(3).select(F.raise_error(F.lit("stopped")).cast("int").alias("k")), path)
    assert upsert_table(spark, spark.createDataFrame([(1,)], "k int"), path, ["k"]) == "created"


def test_batches_and_streams_share_a_bronze_table(spark, workdir):
    def deliver(n):
        spark.range(n, n + 1).selectExpr("CAST(id AS STRING) AS order_id").write.parquet(f"{workdir}/in/{n}")

    def stream():
        land_stream(spark, f"{workdir}/in/*/*.parquet", f"{workdir}/orders", f"{workdir}/progress", "order_id string")

    spark.createDataFrame([("batch1",)], "order_id string").write.parquet(f"{workdir}/b1")
    spark.createDataFrame([("batch2",)], "order_id string").write.parquet(f"{workdir}/b2")
    land(spark, f"{workdir}/b1", f"{workdir}/orders", "parquet")
    deliver(1)
    stream()
    land(spark, f"{workdir}/b2", f"{workdir}/orders", "parquet")
    deliver(2)
    stream()
    assert rows(read_table(spark, f"{workdir}/orders").select("order_id")) == [("1",), ("2",), ("batch1",), ("batch2",)]


def test_text_that_is_nearly_a_number_or_time_is_null(spark):
    table = spark.createDataFrame(
        [("40", "2017-01-01 00:00:00"), ("40.0", None), ("40d", "2017-01-01 00:00:00\n"), ("0x1p3", "n/a")], "n string, t string"
    )
    found = table.selectExpr(count_text_to_int_sql("n"), f"{parse_timestamp_sql('t')} IS NULL").collect()
    assert [tuple(row) for row in found] == [(40, False), (40, True), (None, True), (None, True)]


def test_repeated_surrogate_keys_fail_the_query(spark, monkeypatch):
    from orderlake.plans import queries

    table = spark.createDataFrame([("a", 7), ("b", 7)], "id string, sk long")
    gold = type("Gold", (), {f"dim_{n}": table.toDF(f"{n}_id", f"{n}_sk") for n in ("customer", "seller", "product")})
    monkeypatch.setattr(queries, "_gold", lambda *_: gold)
    with pytest.raises(Exception, match="duplicate (customer|seller|product) surrogate key"):
        queries.surrogate_keys(spark, "").collect()
