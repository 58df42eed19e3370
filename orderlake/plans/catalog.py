"""Gold tables and analytical views under lasting names in the session's catalog.

Temporary views end with their session.  These names stay as long as the catalog
does: for good with a metastore, else until the application ends.  Views are stored as
SQL over the tables' names, so they show whatever the tables hold at the time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.sql import round_half_up_ratio_sql
from orderlake.operators.gold import UNKNOWN_KEY
from orderlake.operators.views import VIEW_NAMES
from orderlake.plans.jobs import FACT_PARTITION, GOLD_TABLES, Lake
from orderlake.sources.lake import current_version

#: Each view over tables in the database {db}; counts of orders are counts of items.
VIEW_SQL = dict(
    zip(
        VIEW_NAMES,
        [
            f"""
SELECT seller_id, english_category, total_orders, late_orders,
       {round_half_up_ratio_sql("late_orders * 100", "total_orders", 2)} AS late_delivery_rate_pct
FROM (SELECT s.seller_id, p.english_category, count(*) AS total_orders,
             count_if(f.delivered_at > f.est_delivery_date) AS late_orders
      FROM {{db}}.gold_fact_order_item f
      JOIN {{db}}.gold_dim_seller s ON f.seller_sk = s.seller_sk
      JOIN {{db}}.gold_dim_product p ON f.product_sk = p.product_sk
      WHERE f.delivered_at IS NOT NULL AND f.est_delivery_date IS NOT NULL
        AND f.seller_sk <> {UNKNOWN_KEY} AND f.product_sk <> {UNKNOWN_KEY}
      GROUP BY s.seller_id, p.english_category)
WHERE total_orders > 5
""",
            f"""
SELECT state, {round_half_up_ratio_sql("lag_sum", "delivered_order_count", 1)} AS avg_delivery_days, delivered_order_count
FROM (SELECT c.state, sum(datediff(to_date(f.delivered_at), to_date(f.purchased_at))) AS lag_sum,
             count(*) AS delivered_order_count
      FROM {{db}}.gold_fact_order_item f
      JOIN {{db}}.gold_dim_customer c ON f.customer_sk = c.customer_sk
      WHERE f.delivered_at IS NOT NULL AND f.purchased_at IS NOT NULL AND f.customer_sk <> {UNKNOWN_KEY}
      GROUP BY c.state)
""",
            f"""
SELECT english_category, year_month, negative_review_count,
       negative_review_count - lag(negative_review_count)
         OVER (PARTITION BY english_category ORDER BY year_month) AS mom_increase
FROM (SELECT p.english_category, date_format(d.date, 'yyyy-MM') AS year_month, count(*) AS negative_review_count
      FROM {{db}}.gold_fact_order_item f
      JOIN {{db}}.gold_dim_product p ON f.product_sk = p.product_sk
      JOIN {{db}}.gold_dim_date d ON f.date_sk = d.date_sk
      WHERE f.review_score > 0 AND f.review_score <= 2 AND f.product_sk <> {UNKNOWN_KEY}
      GROUP BY p.english_category, date_format(d.date, 'yyyy-MM'))
""",
            f"""
WITH items AS (
  SELECT f.order_id, p.english_category, f.total_item_value
  FROM {{db}}.gold_fact_order_item f JOIN {{db}}.gold_dim_product p ON f.product_sk = p.product_sk
  WHERE f.product_sk <> {UNKNOWN_KEY} AND p.english_category IS NOT NULL
), limits AS (
  SELECT english_category, percentile_approx(total_item_value, 0.95, 10000) AS p95_value FROM items GROUP BY english_category
)
SELECT i.order_id, i.english_category, CAST(i.total_item_value AS DOUBLE) AS total_item_value,
       CAST(l.p95_value AS DOUBLE) AS p95_value
FROM items i JOIN limits l ON i.english_category = l.english_category
WHERE i.total_item_value > l.p95_value
""",
        ],
        strict=True,
    )
)


def point_tables(spark: SparkSession, lake: Lake, database: str) -> list[str]:
    """Let the tables' names in ``database`` mean what the lake's gold tables hold now.

    Call it after each refresh.  The tables' files belong to the lake: replacing a name
    deletes none.
    """
    names = []
    for table in GOLD_TABLES:
        name = f"{database}.gold_{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        stored = spark.catalog.createTable(name, path=current_version(spark, lake.gold(table)), source="parquet")
        if FACT_PARTITION in stored.columns:
            spark.catalog.recoverPartitions(name)
        names.append(f"gold_{table}")
    return names


def publish_catalog(spark: SparkSession, lake: Lake, database: str) -> list[str]:
    """Publish the five gold tables and the four views in ``database``; returns their names."""
    names = point_tables(spark, lake, database)
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql.format(db=database)}")
    return [*names, *VIEW_NAMES]


def catalog_counts(spark: SparkSession, database: str) -> DataFrame:
    """Each published name with its kind and the rows behind it, as a new session finds them."""
    later = spark.newSession()
    found = {name: "table" for name in (f"gold_{table}" for table in GOLD_TABLES)} | dict.fromkeys(VIEW_NAMES, "view")
    parts = [
        later.table(f"{database}.{name}")
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count")
        for name, kind in found.items()
    ]
    return reduce(DataFrame.unionAll, parts)
