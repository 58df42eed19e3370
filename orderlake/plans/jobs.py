"""Refresh jobs: land bronze, rebuild silver and gold, publish views, check.

A lake is one root folder (any Hadoop-compatible URI) holding
``bronze/<dataset>``, ``silver/<table>`` and ``gold/<table>``.  Each job reads
the previous layer from storage and writes its own, so jobs can run as
separate applications, and a job that stops part way is simply run again:
bronze appends are never merged, silver and gold are rebuilt whole (products
through an idempotent upsert), so a rerun ends with the same silver and gold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.operators import gold as G
from orderlake.operators import quality as Q
from orderlake.operators import silver as S
from orderlake.operators.views import publish_views, register_tables
from orderlake.plans.layers import GoldTables, SilverTables, StoredGold, StoredSilver, build_gold
from orderlake.sources.files import read_csv
from orderlake.sources.lake import append_table, overwrite_table, read_table, upsert_table
from orderlake.sources.schemas import DATASETS, RAW_SCHEMAS

LOADED_AT = "_bronze_loaded_at"
SOURCE_FILE = "_source_file"

SILVER_TABLES = [
    "categories",
    "products",
    "orders",
    "geolocation",
    "order_items",
    "customers",
    "sellers",
    "payments",
    "reviews",
]
GOLD_TABLES = ["dim_customer", "dim_seller", "dim_product", "dim_date", "fact_order_item"]
FACT_PARTITION = "partition_year_month"
#: Datasets whose quoted fields may hold line breaks; their CSV files can't be split among tasks.
MULTILINE = {"reviews"}


def run_concurrently(tasks: Sequence[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Run independent Spark actions as concurrent jobs and wait for all.

    Writes of unrelated tables are small next to a cluster; submitted
    together they share the executors instead of queueing one after another.
    The first failure is re-raised after every task has finished.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    return [f.result() for f in futures]


@dataclass(frozen=True)
class Lake:
    """Paths of one lake's tables."""

    root: str

    def bronze(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/bronze/{dataset}"

    def silver(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/gold/{table}"


def with_audit(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stamp rows read from files with the load instant and their file's URI.

    ``df`` must name each row's file in the source-file column already, or come
    straight from a file reader, whose hidden ``_metadata`` column names it.
    """
    source = SOURCE_FILE if SOURCE_FILE in df.columns else "_metadata.file_path"
    return df.select(
        *(c for c in df.columns if c != SOURCE_FILE),
        F.lit(loaded_at).cast("timestamp").alias(LOADED_AT),
        F.col(source).alias(SOURCE_FILE),
    )


def file_base_name(col: str) -> Column:
    """The last path segment of a file URI (``.../part-0001.csv`` -> ``part-0001.csv``)."""
    return F.regexp_extract(F.col(col), r"([^/]+)$", 1)


def read_files(spark: SparkSession, path: str | list[str], fmt: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """Read raw files of ``fmt`` (``csv``, ``parquet``, ``json``...) as delivered."""
    if fmt == "csv":
        return read_csv(spark, path, schema=schema, file_column=SOURCE_FILE, **options)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def land(
    spark: SparkSession,
    source: str | list[str],
    bronze_path: str,
    fmt: str = "csv",
    schema: StructType | str | None = None,
    loaded_at: dt.datetime | None = None,
    **options,
) -> None:
    """Append one delivery of a dataset to its bronze table, unchanged.

    Every row lands -- repeats included, nothing trimmed, cast or filtered --
    with the load instant and its source file.  A delivery with an extra
    column widens the table; a changed column type is refused.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    batch = with_audit(read_files(spark, source, fmt, schema, **options), loaded_at)
    append_table(spark, batch, bronze_path)


def ingest(
    spark: SparkSession,
    sources: Mapping[str, str | list[str]],
    lake: Lake,
    fmt: str = "csv",
    schemas: Mapping[str, StructType | str] | None = None,
    loaded_at: dt.datetime | None = None,
    labels: Mapping[str, str] | None = None,
    **options,
) -> DataFrame:
    """Land each dataset (name -> files) into ``bronze/<name>``, in the given order.

    Each dataset load gets its own load instant (``loaded_at`` plus its position
    in microseconds, so loads of one call keep their order).

    Returns one row per dataset: ``dataset`` (its label, by default the name),
    ``rows_landed`` (rows now in the bronze table) and ``columns_landed``.
    Several names may map to one bronze table (a later product batch lands
    next to the first file) by listing them in ``labels`` with the same table.
    """
    schemas = schemas or {}
    base = loaded_at or dt.datetime.now(dt.timezone.utc)
    per_table: dict[str, list[tuple[str, str | list[str], dt.datetime]]] = {}
    for i, (name, files) in enumerate(sources.items()):
        table = (labels or {}).get(name, name)
        # One instant per dataset load, increasing in landing order, so a
        # later batch of the same table is always recognisably newer.
        per_table.setdefault(table, []).append((name, files, base + dt.timedelta(microseconds=i)))

    def land_all(table: str) -> None:
        # Loads of one table stay in order; different tables land concurrently.
        for name, files, instant in per_table[table]:
            lines = {"multiline": True} if fmt == "csv" and table in MULTILINE else {}
            land(spark, files, lake.bronze(table), fmt, schemas.get(name), instant, **{**lines, **options})

    run_concurrently([lambda t=t: land_all(t) for t in per_table])
    return bronze_summary(spark, lake, {table: loads[0][0] for table, loads in per_table.items()})


def bronze_summary(spark: SparkSession, lake: Lake, tables: Mapping[str, str]) -> DataFrame:
    """Rows and columns of each bronze table, counted in one Spark job."""
    parts = []
    for table, label in tables.items():
        df = read_table(spark, lake.bronze(table), merge_schema=True)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_landed")).select(
                F.lit(label).alias("dataset"), "rows_landed", F.lit(len(df.columns)).alias("columns_landed")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def read_bronze(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """Scan a bronze table for cleaning.

    Known datasets are read with their declared columns plus the audit
    columns, so a refresh never opens every file footer of an ever-growing
    append-only table to merge schemas; columns added later are not needed
    by the cleaners.  Unknown datasets fall back to merging file schemas.
    """
    raw_name = DATASETS.get(dataset)
    if raw_name in RAW_SCHEMAS:
        schema = f"{RAW_SCHEMAS[raw_name]}, {LOADED_AT} timestamp, {SOURCE_FILE} string"
        return read_table(spark, lake.bronze(dataset), schema=schema)
    return read_table(spark, lake.bronze(dataset), merge_schema=True)


def silver_job(spark: SparkSession, lake: Lake, tables: Collection[str] = SILVER_TABLES) -> DataFrame:
    """Rebuild the silver tables from bronze; products go through the upsert.

    ``tables`` names those whose bronze rows changed since the last run, by default all;
    the others stay as they are.  Products and categories are built together.  Returns one row per silver table: ``table_name`` and ``row_count``.
    """
    b = {name: read_bronze(spark, lake, name) for name in ("category_seed", "products", "orders", "geolocation",
                                                       "order_items", "customers", "sellers", "payments", "reviews")}
    def categories_then_products() -> None:
        # Products translate through the stored categories, so this chain is
        # ordered; every other table is independent and written alongside it.
        overwrite_table(S.clean_categories(b["category_seed"]), lake.silver("categories"))
        categories = read_table(spark, lake.silver("categories"))
        products = products_latest_load(b["products"], categories)
        upsert_table(spark, products, lake.silver("products"), ["product_id"])

    cleaners = {
        "orders": S.clean_orders,
        "geolocation": S.clean_geolocation,
        "order_items": S.clean_order_items,
        "customers": S.clean_customers,
        "sellers": S.clean_sellers,
        "payments": S.clean_payments,
        "reviews": S.clean_reviews,
    }
    writes = [categories_then_products] if {"categories", "products"} & set(tables) else []
    writes += [lambda t=t, c=c: overwrite_table(c(b[t]), lake.silver(t)) for t, c in cleaners.items() if t in tables]
    run_concurrently(writes)
    return table_counts(spark, {t: lake.silver(t) for t in SILVER_TABLES}, "table_name")


def products_latest_load(bronze_products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product: its version in the latest load that carries it.

    Within a load, repeated ids keep the first row by the product columns.
    Creating the table from the first load and upserting each later load in
    turn gives the same table, and landing a load twice changes nothing.
    """
    stamped = bronze_products.withColumn("_newest_first", -F.unix_micros(F.col(LOADED_AT)))
    return S.latest_products(stamped, categories, "_newest_first")


def table_counts(spark: SparkSession, paths: Mapping[str, str], label: str) -> DataFrame:
    """Row count of each stored table, in one Spark job."""
    parts = [
        read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_silver(spark: SparkSession, lake: Lake) -> SilverTables:
    return StoredSilver({t: read_table(spark, lake.silver(t)) for t in SILVER_TABLES})


def read_gold(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {t: read_table(spark, lake.gold(t)) for t in GOLD_TABLES}


#: The silver tables that each gold table is built from; the item fact is built from the others.
GOLD_SOURCES = {
    "fact_sales": {"order_items", "orders", "payments", "reviews"},
    "dim_customer": {"customers", "geolocation"},
    "dim_seller": {"sellers", "geolocation"},
    "dim_product": {"products", "categories"},
    "dim_date": {"orders"},
}


def gold_job(spark: SparkSession, lake: Lake, changed: Collection[str] = SILVER_TABLES) -> DataFrame:
    """Rebuild the gold star schema from silver and register it for SQL.

    ``changed`` names the silver tables that were rebuilt since the last run, by default
    all; a gold table that is built from none of them stays as it is.

    Dimensions carry surrogate keys (a job fails if a key repeats); the fact
    is written with one directory per purchase month.  Returns one row per
    gold table: ``table_name`` and ``row_count``.
    """
    gold = build_gold(read_silver(spark, lake))
    # The item fact reads the sales fact and the dimensions as they were just
    # stored, so nothing is built twice; a dimension fails on a repeated key.
    writes = {
        "fact_sales": lambda: overwrite_table(gold.fact_sales, lake.gold("fact_sales"), partition_by=FACT_PARTITION),
        "dim_customer": lambda: overwrite_table(G.fail_on_duplicate_keys(gold.dim_customer, "customer_sk", "customer"), lake.gold("dim_customer")),
        "dim_seller": lambda: overwrite_table(G.fail_on_duplicate_keys(gold.dim_seller, "seller_sk", "seller"), lake.gold("dim_seller")),
        "dim_product": lambda: overwrite_table(G.fail_on_duplicate_keys(gold.dim_product, "product_sk", "product"), lake.gold("dim_product")),
        "dim_date": lambda: overwrite_table(gold.dim_date, lake.gold("dim_date")),
    }
    run_concurrently([write for table, write in writes.items() if GOLD_SOURCES[table] & set(changed)])
    sales, *dimensions = [read_table(spark, lake.gold(t)) for t in ("fact_sales", "dim_customer", "dim_seller", "dim_product")]
    overwrite_table(G.fact_order_item(sales, *dimensions), lake.gold("fact_order_item"), partition_by=FACT_PARTITION)
    register_tables(read_gold(spark, lake))
    return table_counts(spark, {t: lake.gold(t) for t in GOLD_TABLES}, "table_name")


def publish(spark: SparkSession, lake: Lake) -> DataFrame:
    """Register the gold tables as ``gold_<name>`` and (re)define the four views.

    Returns one row per view: ``view_name`` and the rows a ``SELECT *`` of it
    returns, counted in one Spark job.
    """
    register_tables(read_gold(spark, lake))
    names = publish_views(spark)
    parts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in names
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_report(spark: SparkSession, lake: Lake, freshness_bound: int = 2016, freight_rate: float = 0.01) -> DataFrame:
    """The eight data-quality checks over the stored gold fact."""
    gold = read_gold(spark, lake)
    return Q.run_checks(gold["fact_order_item"], gold["dim_customer"], gold["dim_product"], freshness_bound, freight_rate)


def quarantine_job(spark: SparkSession, lake: Lake, gold: GoldTables | None = None) -> DataFrame:
    """Split the gold fact into rows that pass every row-level check and rows set aside with the reason.

    Stores ``fact_clean``, one partition per purchase month, and ``fact_quarantine``, and
    returns the report of the eight checks on the clean fact.  Every row goes to exactly
    one of the two, by its own values, so a rerun splits alike.
    """
    gold = gold or StoredGold(read_gold(spark, lake))
    judged = Q.with_failed_checks(gold.fact_order_item)
    fails = F.size("failed_checks") > 0
    run_concurrently([
        lambda: overwrite_table(judged.where(~fails).drop("failed_checks"), lake.gold("fact_clean"), FACT_PARTITION),
        lambda: overwrite_table(judged.where(fails), lake.gold("fact_quarantine")),
    ])
    return Q.run_checks(read_table(spark, lake.gold("fact_clean")), gold.dim_customer, gold.dim_product)


def full_refresh(
    spark: SparkSession,
    sources: Mapping[str, str | list[str]],
    lake: Lake,
    fmt: str = "csv",
    schemas: Mapping[str, StructType | str] | None = None,
    labels: Mapping[str, str] | None = None,
    enforce: bool = True,
    **options,
) -> DataFrame:
    """Land bronze, rebuild silver and gold, publish views, run the checks.

    With ``enforce`` a failed check raises one
    :class:`~orderlake.operators.quality.DataQualityError` naming every
    failure, after all checks have run.  Returns the check report.
    """
    ingest(spark, sources, lake, fmt, schemas, labels=labels, **options)
    silver_job(spark, lake)
    gold_job(spark, lake)
    publish(spark, lake)
    report = quality_report(spark, lake)
    if enforce:
        Q.enforce(report)
    return report


__all__ = [
    "Lake",
    "bronze_summary",
    "full_refresh",
    "gold_job",
    "ingest",
    "land",
    "publish",
    "quarantine_job",
    "quality_report",
    "silver_job",
    "with_audit",
]
