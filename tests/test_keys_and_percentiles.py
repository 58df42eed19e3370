"""Surrogate keys, the keyed fact, and approximate percentiles within their rank bound."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderlake.plans import queries as Q
from orderlake.plans.duckdb_sql import FACT_SALES_SQL, GOLD_WITH
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


def test_surrogate_keys_are_unique_and_stable_across_scales(spark):
    small = {(r["dimension"], r["natural_key"]): r["sk"] for r in Q.surrogate_keys(spark, data_dir("sf0.001")).collect()}
    large = {(r["dimension"], r["natural_key"]): r["sk"] for r in Q.surrogate_keys(spark, data_dir("sf0.01")).collect()}
    for dim in ("customer", "seller", "product"):
        sks = [sk for (d, _), sk in large.items() if d == dim]
        assert len(sks) == len(set(sks)) and min(sks) >= 0
    shared = small.keys() & large.keys()
    assert shared and all(small[k] == large[k] for k in shared)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_order_item_keys(spark, scale):
    folder = data_dir(scale)
    fact = Q.fact_order_item(spark, folder)
    sks = Q.surrogate_keys(spark, folder).collect()
    by_dim = {"customer": {}, "seller": {}, "product": {}}
    for r in sks:
        by_dim[r["dimension"]][r["natural_key"]] = r["sk"]
    rows = fact.collect()
    for r in rows:
        assert r["customer_sk"] == by_dim["customer"].get(r["customer_id"], -1)
        assert r["seller_sk"] == by_dim["seller"].get(r["seller_id"], -1)
        assert r["product_sk"] == by_dim["product"].get(r["product_id"], -1)
        d = r["purchase_date"]
        assert r["date_sk"] == (None if d is None else d.year * 10000 + d.month * 100 + d.day)
        assert r["order_year"] == (None if d is None else d.year)
    # Apart from the keys, the fact is the sales fact row for row.
    sales_cols = [c for c in fact.columns if c not in ("customer_sk", "seller_sk", "product_sk", "date_sk", "order_year")]
    _, expected = duckdb_rows(folder, FACT_SALES_SQL)
    assert_same_rows([tuple(r[c] for c in sales_cols) for r in rows], expected)


def _values_by_category(folder: str) -> dict[str, list[float]]:
    sql = (
        "WITH " + GOLD_WITH + "\nSELECT p.english_category, CAST(f.total_item_value AS DOUBLE) FROM g_fact f "
        "JOIN g_dim_product p ON f.product_id = p.product_id WHERE p.english_category IS NOT NULL AND f.total_item_value IS NOT NULL"
    )
    _, rows = duckdb_rows(folder, sql)
    out: dict[str, list[float]] = {}
    for cat, v in rows:
        out.setdefault(cat, []).append(v)
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values: list[float], value: float, q: float) -> bool:
    """Some occurrence of ``value`` has a rank within n/10000 + 1 of ceil(q n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, abs_tol=1e-9)]
    return any(abs(r - target) <= n / 10000 + 1 for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_percentiles_within_rank_bound(spark, scale):
    folder = data_dir(scale)
    values = _values_by_category(folder)
    got = Q.category_value_percentiles(spark, folder).collect()
    assert {r["english_category"] for r in got} == set(values)
    for r in got:
        vs = values[r["english_category"]]
        assert r["items"] == len(vs)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            assert _rank_ok(vs, r[col], q), (r["english_category"], col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_anomalies_are_exact_given_their_threshold(spark, scale):
    folder = data_dir(scale)
    values = _values_by_category(folder)
    got = Q.anomalous_order_values(spark, folder).collect()
    thresholds = {r["english_category"]: r["p95_value"] for r in got}
    for cat, p95 in thresholds.items():
        assert _rank_ok(values[cat], p95, 0.95)
        above = sum(1 for v in values[cat] if v > p95)
        assert sum(1 for r in got if r["english_category"] == cat) == above
    exact = Q.anomalous_order_values_exact(spark, folder)
    assert exact.count() > 0
    assert exact.where(F.col("total_item_value") <= F.col("p95_value")).count() == 0
