"""Looking up a few keys in a large table."""

from __future__ import annotations

from orderlake.operators.lookup import mostly_wanted


def test_few_other_rows_are_left_beside_the_wanted_ones(spark):
    rows = spark.range(20_000).selectExpr("CAST(id % 10000 AS string) AS order_id", "id AS n")
    wanted = spark.createDataFrame([("7",), ("7",), ("9999",), (None,), ("unknown",)], "order_id string")
    found = mostly_wanted(rows, wanted, "order_id")
    assert found.columns == ["order_id", "n"]
    kept = sorted(row.n for row in found.collect())
    assert {7, 10_007, 9_999, 19_999} <= set(kept)
    assert len(kept) == len(set(kept)) < 20
