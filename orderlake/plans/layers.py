"""Silver and gold layers composed as lazy DataFrames.

:func:`build_silver` and :func:`build_gold` wire the operators together
without writing anything: the result is one logical plan from the raw scans to
the requested table, which Catalyst prunes to the columns and joins a report
actually needs.  The refresh jobs in :mod:`orderlake.plans.jobs` write the same
tables to the lake.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import gold as G
from orderlake.operators import silver as S
from orderlake.sources.raw import RawTables


class SilverTables:
    """The silver tables over one raw delivery, each built on first use.

    A report that needs only orders never plans the products upsert.
    """

    def __init__(self, raw: RawTables):
        self._raw = raw

    @cached_property
    def categories(self) -> DataFrame:
        return S.clean_categories(self._raw.category_seed)

    @cached_property
    def products(self) -> DataFrame:
        return upserted_products(self._raw, self.categories)

    @cached_property
    def orders(self) -> DataFrame:
        return S.clean_orders(self._raw.orders)

    @cached_property
    def geolocation(self) -> DataFrame:
        return S.clean_geolocation(self._raw.geolocation)

    @cached_property
    def order_items(self) -> DataFrame:
        return S.clean_order_items(self._raw.order_items)

    @cached_property
    def customers(self) -> DataFrame:
        return S.clean_customers(self._raw.customers)

    @cached_property
    def sellers(self) -> DataFrame:
        return S.clean_sellers(self._raw.sellers)

    @cached_property
    def payments(self) -> DataFrame:
        return S.clean_payments(self._raw.payments)

    @cached_property
    def reviews(self) -> DataFrame:
        return S.clean_reviews(self._raw.reviews)


class StoredSilver(SilverTables):
    """Silver tables read from storage, with the same attribute names."""

    def __init__(self, tables: dict[str, DataFrame]):
        for name, df in tables.items():
            self.__dict__[name] = df


class GoldTables:
    """The gold tables over silver, each built on first use."""

    def __init__(self, silver: SilverTables):
        self._silver = silver

    @cached_property
    def _dims(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return build_dimensions(self._silver)

    @property
    def dim_customer(self) -> DataFrame:
        return self._dims[0]

    @property
    def dim_seller(self) -> DataFrame:
        return self._dims[1]

    @property
    def dim_product(self) -> DataFrame:
        return self._dims[2]

    @cached_property
    def dim_date(self) -> DataFrame:
        return G.dim_date(self._silver.orders)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return build_fact_sales(self._silver)

    @cached_property
    def fact_order_item(self) -> DataFrame:
        return G.fact_order_item(self.fact_sales, self.dim_customer, self.dim_seller, self.dim_product)


class StoredGold(StoredSilver):
    """Gold tables read from storage, with the attribute names of :class:`GoldTables`."""


def upserted_products(raw: RawTables, categories: DataFrame) -> DataFrame:
    """Products after the first file and then the later batch, upserted by id.

    Planned as one aggregate over both files, the later batch ranked newer.
    """
    both = raw.products.withColumn("_newest_first", F.lit(1)).unionByName(
        raw.product_updates.withColumn("_newest_first", F.lit(0))
    )
    return S.latest_products(both, categories, "_newest_first")


def build_silver(raw: RawTables) -> SilverTables:
    """Every silver table from the raw datasets."""
    return SilverTables(raw)


def build_dimensions(silver: SilverTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Customer, seller and product dimensions with their surrogate keys."""
    customers = G.with_surrogate_key(G.dim_customer(silver.customers, silver.geolocation), "customer_id", "customer_sk")
    sellers = G.with_surrogate_key(G.dim_seller(silver.sellers, silver.geolocation), "seller_id", "seller_sk")
    products = G.with_surrogate_key(G.dim_product(silver.products), "product_id", "product_sk")
    return customers, sellers, products


def build_fact_sales(silver: SilverTables) -> DataFrame:
    return G.fact_sales(
        silver.order_items,
        silver.orders,
        G.payment_rollup(silver.payments),
        G.review_rollup(silver.reviews),
    )


def build_gold(silver: SilverTables) -> GoldTables:
    """Every gold table from the silver tables."""
    return GoldTables(silver)
