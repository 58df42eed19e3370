"""Reading the raw datasets of one delivery folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.schemas import DATASETS, RAW_SCHEMAS


class RawTables:
    """The ten raw datasets of one delivery folder, each scanned on first use.

    Opening a Parquet table lists its files and reads a footer, so a report
    that needs two datasets opens only those two.
    """

    def __init__(self, spark: SparkSession, raw_dir: str):
        self._spark = spark
        self._raw_dir = raw_dir

    def _scan(self, name: str) -> DataFrame:
        return read_raw_table(self._spark, self._raw_dir, DATASETS[name])

    orders = cached_property(lambda self: self._scan("orders"))
    order_items = cached_property(lambda self: self._scan("order_items"))
    customers = cached_property(lambda self: self._scan("customers"))
    sellers = cached_property(lambda self: self._scan("sellers"))
    products = cached_property(lambda self: self._scan("products"))
    product_updates = cached_property(lambda self: self._scan("product_updates"))
    payments = cached_property(lambda self: self._scan("payments"))
    reviews = cached_property(lambda self: self._scan("reviews"))
    geolocation = cached_property(lambda self: self._scan("geolocation"))
    category_seed = cached_property(lambda self: self._scan("category_seed"))


def raw_path(raw_dir: str, table: str) -> str:
    """Location of one raw table (``<raw_dir>/<table>.parquet``)."""
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Scan one raw Parquet table with its declared schema.

    Declaring the schema skips reading file footers to infer it; filters and
    projections still push into the scan.
    """
    schema = RAW_SCHEMAS.get(table)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(raw_path(raw_dir, table))


def read_raw(spark: SparkSession, raw_dir: str) -> RawTables:
    """Scan every raw dataset of ``raw_dir``."""
    return RawTables(spark, raw_dir)
