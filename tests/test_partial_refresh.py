"""A refresh after a delivery of products rebuilds only what is built from products."""

from __future__ import annotations

from conftest import data_dir

from orderlake.plans import jobs as J
from orderlake.plans import queries as Q
from orderlake.sources.lake import current_version, read_table


def test_only_tables_of_changed_products_are_rebuilt(spark, workdir):
    raw, lake = data_dir("sf0.001"), J.Lake(workdir)

    def land(tables):
        J.ingest(spark, Q._sources(raw, tables), lake, fmt="parquet", labels=Q.BRONZE_TABLE)

    def stored():
        paths = {t: lake.silver(t) for t in J.SILVER_TABLES} | {t: lake.gold(t) for t in ["fact_sales", *J.GOLD_TABLES]}
        return {table: current_version(spark, path) for table, path in paths.items()}

    def gold():
        return {t: sorted(map(str, read_table(spark, lake.gold(t)).collect())) for t in J.GOLD_TABLES}

    land(Q.FIRST_DELIVERY)
    J.silver_job(spark, lake)
    J.gold_job(spark, lake)
    before = stored()
    land(["raw_product_updates"])
    J.silver_job(spark, lake, ["products"])
    J.gold_job(spark, lake, ["products"])
    after, partly = stored(), gold()
    assert {t for t in after if after[t] != before[t]} == {"categories", "products", "dim_product", "fact_order_item"}
    J.silver_job(spark, lake)
    J.gold_job(spark, lake)
    assert gold() == partly
