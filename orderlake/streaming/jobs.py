"""Streaming jobs: land, merge and aggregate raw files as they arrive.

Landing is exactly-once.  A ``foreachBatch`` step replaces its tables, or single
months of them, at once, so a stop at any point leaves each as it was or as it
shall be, and the batch can be applied again.  Aggregates are kept by what each
merge changes, under the number of its latest batch, so a repeated merge counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.numbers import round_half_up_ratio
from orderlake.operators import silver as S
from orderlake.operators.dedup import keep_first
from orderlake.operators.views import is_late
from orderlake.plans.jobs import LOADED_AT, SOURCE_FILE
from orderlake.sources.lake import (
    STREAMS,
    children,
    current_version,
    overwrite_table,
    read_table,
    replace_partitions,
    scratch_root,
    table_exists,
    upsert_table,
    widen_columns,
    write_mark,
)
from orderlake.sources.schemas import RAW_SCHEMAS
from orderlake.streaming.files import FILE_PATH, FILE_TIME, file_stream, run_batches


# --- bronze -----------------------------------------------------------------------


def land_stream(
    spark: SparkSession,
    folder: str,
    bronze_path: str,
    checkpoint: str,
    schema: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every new file of ``folder`` to a bronze table, unchanged.

    Rows keep their raw columns and gain the load instant (one per batch) and
    their source file.  Spark's file sink commits each batch once, so across
    stops and restarts every raw row lands exactly once.  Each stream, told
    apart by its checkpoint folder, lands in a folder of its own within the
    table, so batch loads and other streams can fill the same table.
    """
    own = hashlib.md5(checkpoint.rstrip("/").encode()).hexdigest()[:12]
    stream = file_stream(spark, folder, schema, fmt, max_files_per_trigger)
    raw_cols = [c for c in stream.columns if c not in (FILE_PATH, FILE_TIME)]
    stamped = stream.select(
        *raw_cols, F.current_timestamp().alias(LOADED_AT), F.col(FILE_PATH).alias(SOURCE_FILE)
    )
    widen_columns(spark, bronze_path, stamped.schema)
    query = (
        stamped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{bronze_path}/{STREAMS}/{own}")
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- keyed merges ---------------------------------------------------------------------


@dataclass
class Merge:
    """Cleaned rows about to be merged into a table with one row per key.

    The survivor of a key is chosen among the stored row and the new ones by the same
    first-by-columns rule as in the cleaners, so the final table does not depend on how
    files were split into batches, their arrival order, or replays.

    The table is laid out by ``month``, a column of the rows, and only the months
    that hold a key's old or new row are read whole and written again.  Of other
    months just the keys are read, or nothing where a key never ``moves`` to another
    month.
    """

    spark: SparkSession
    batch: DataFrame
    path: str
    keys: Sequence[str]
    month: str
    moves: bool = True

    def __post_init__(self) -> None:
        scratch_root(self.spark)
        self.batch = self.batch.checkpoint(eager=True)
        self.stored = read_table(self.spark, self.path) if table_exists(self.spark, self.path) else None
        self.months = self.batch.select(self.month).distinct().checkpoint(eager=True)  # as many rows as months
        if self.stored is not None and self.moves:
            elsewhere = self.stored.where(~self._touched()).select(*self.keys, self.month)
            left = elsewhere.join(self.batch.select(*self.keys), list(self.keys), "left_semi").select(self.month)
            self.months = self.months.unionByName(left.distinct()).checkpoint(eager=True)

    def _touched(self) -> Column:
        """Whether a stored row lies in a month that these rows change."""
        values = [row[0] for row in self.months.collect()]
        known = F.coalesce(F.col(self.month).isin([value for value in values if value is not None]), F.lit(False))
        return known | F.col(self.month).isNull() if None in values else known

    def before(self) -> DataFrame:
        """The stored rows of the changed months."""
        return self.batch.limit(0) if self.stored is None else self.stored.where(self._touched()).select(*self.batch.columns)

    def after(self) -> DataFrame:
        """All rows that these months hold from now on."""
        return keep_first(self.before().unionByName(self.batch), list(self.keys))

    def write(self) -> None:
        if self.stored is None:
            overwrite_table(self.after(), self.path, self.month)
        else:
            replace_partitions(self.after(), self.path, self.month, self.months)


def run_merges(stream: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Apply ``merge(rows, number)`` to the files available now, to several batches at once.

    A merge rewrites whole months, however few rows it brings.  So a batch is only stored
    when it arrives, and all that wait are merged once they are as many as were merged
    before, and at the end of the run.  The months are then rewritten a few times, not
    once for each batch.

    Waiting batches lie in the checkpoint folder.  After a stop, the next run first merges
    what still waits, under the same number, before it takes new files.
    """
    spark = stream.sparkSession
    waiting, merged = f"{checkpoint}/waiting", f"{checkpoint}/merged"
    arriving = stream.drop(FILE_PATH, FILE_TIME)

    # The folders are listed once a run, so a batch costs the same however many came before it.
    last = max((name for name in children(spark, merged) if name.isdigit()), default="")
    before = int(last) + 1 if last else 0
    new = [name for name in children(spark, waiting) if name.isdigit() and name > last and table_exists(spark, f"{waiting}/{name}")]

    def merge_waiting(at_least: int) -> None:
        nonlocal before
        if new and len(new) >= at_least:
            folders = [current_version(spark, f"{waiting}/{name}") for name in new]
            merge(spark.read.schema(arriving.schema).parquet(*folders), int(new[-1]))
            write_mark(spark, f"{merged}/{new[-1]}")
            before = int(new[-1]) + 1
            new.clear()

    def step(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        if not table_exists(spark, f"{waiting}/{name}"):
            overwrite_table(batch.select(*arriving.columns), f"{waiting}/{name}")
            new.append(name)
        merge_waiting(before)

    merge_waiting(1)
    run_batches(stream, step, checkpoint)
    merge_waiting(1)


ORDER_MONTH = "purchase_month"


def with_order_month(orders: DataFrame) -> DataFrame:
    """Cleaned orders with their purchase month, the layout of stream-kept order tables."""
    return orders.withColumn(ORDER_MONTH, F.date_format("purchased_at", "yyyy-MM"))


def read_orders_table(spark: SparkSession, path: str) -> DataFrame:
    """A stream-kept orders table without its layout column."""
    return read_table(spark, path).drop(ORDER_MONTH)


def merge_orders_stream(spark: SparkSession, folder: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep silver orders current from raw order files as they arrive.

    The table is laid out by purchase month; orders arrive roughly in purchase
    order, so a merge rewrites the recent months it touches (plus the month of
    any late row), not the whole table.  Read it with :func:`read_orders_table`.
    """
    def merge(rows: DataFrame, number: int) -> None:
        Merge(spark, with_order_month(S.clean_orders(rows)), table_path, ["order_id"], ORDER_MONTH).write()

    stream = file_stream(spark, folder, RAW_SCHEMAS["raw_orders"], "parquet", max_files_per_trigger)
    run_merges(stream, merge, checkpoint)


def upsert_products_stream(
    spark: SparkSession,
    folder: str,
    categories: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Upsert product files into silver products in arrival order.

    A batch holding several files applies them in file order (modification
    time, then path): per product the last file wins, and within one file
    the first row by the product columns.  The stream's checkpoint keeps a
    file from being applied again after a later one.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        # Rank the batch's files (a handful of names, not their rows): the
        # newest file gets the smallest rank, so it comes first per product.
        files = batch.select(FILE_PATH, FILE_TIME).distinct()
        ranked = files.withColumn("_newest_first", -F.row_number().over(Window.orderBy(FILE_TIME, FILE_PATH)))
        ordered = batch.join(ranked, [FILE_PATH, FILE_TIME])
        typed = S.translate_products(
            S.product_attributes(ordered, carry=["_newest_first"]), categories, carry=["_newest_first"]
        )
        order = ["_newest_first"] + [c for c in S.PRODUCT_COLUMNS if c != "product_id"]
        latest = keep_first(typed, ["product_id"], order_by=order).select(*S.PRODUCT_COLUMNS)
        upsert_table(spark, latest, table_path, ["product_id"])

    stream = file_stream(spark, folder, RAW_SCHEMAS["raw_products"], "parquet", max_files_per_trigger)
    run_batches(stream, step, checkpoint)


# --- aggregates kept current -------------------------------------------------------------


def read_counts(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    """The counts after the latest batch, or the latest one before a given batch; None without any."""
    for batch in reversed(children(spark, path)):
        if (before_batch is None or int(batch) < before_batch) and table_exists(spark, f"{path}/{batch}"):
            return read_table(spark, f"{path}/{batch}")
    return None


def keep_counts(merge: Merge, count: Callable[[DataFrame], DataFrame], groups: Sequence[str], path: str, batch_id: int) -> None:
    """Merge rows and bring counts per group up to date with what they change.

    The counts after a merge are those before it, less what ``count`` finds in the old
    rows of the changed months, plus what it finds in their new rows.  They are stored
    under the number of the latest batch before the merge.  So if the job stops in
    between, the same rows come again, find their counts complete and are only merged.
    """
    own = f"{path}/{batch_id:012d}"
    if not table_exists(merge.spark, own):
        new, old = count(merge.after()), count(merge.before())
        counted = [name for name in new.columns if name not in groups]
        changes = new.unionByName(old.select(*groups, *[(-F.col(name)).alias(name) for name in counted]))
        earlier = read_counts(merge.spark, path, batch_id)
        rows = changes if earlier is None else changes.unionByName(earlier)
        sums = rows.groupBy(*groups).agg(*[F.sum(name).alias(name) for name in counted])
        overwrite_table(sums.where(F.greatest(*counted) > 0 if len(counted) > 1 else F.col(counted[0]) > 0), own)
    merge.write()


def daily_orders_stream(
    spark: SparkSession,
    folder: str,
    orders_path: str,
    daily_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Orders and delivered orders per purchase day, kept current as files arrive.

    Orders are merged into a one-row-per-order table, so an order that arrives again,
    or late after newer days, counts once with its surviving row.  Read the counts
    with :func:`read_counts`.
    """
    def day_counts(orders: DataFrame) -> DataFrame:
        return (
            orders.where(F.col("purchased_at").isNotNull())
            .groupBy(F.to_date("purchased_at").alias("purchase_date"))
            .agg(F.count("order_id").alias("orders"), F.count_if(F.col("order_status") == "DELIVERED").alias("delivered"))
        )

    def merge(rows: DataFrame, number: int) -> None:
        changes = Merge(spark, with_order_month(S.clean_orders(rows)), orders_path, ["order_id"], ORDER_MONTH)
        keep_counts(changes, day_counts, ["purchase_date"], daily_path, number)

    stream = file_stream(spark, folder, RAW_SCHEMAS["raw_orders"], "parquet", max_files_per_trigger)
    run_merges(stream, merge, checkpoint)


def late_delivery_groups(items: DataFrame) -> DataFrame:
    """Per (seller_id, english_category): items that count for the rate, and late ones."""
    return items.where(F.col("late").isNotNull()).groupBy("seller_id", "english_category").agg(
        F.count("late").alias("total_orders"), F.count_if("late").alias("late_orders")
    )


def late_deliveries_stream(
    spark: SparkSession,
    folder: str,
    orders: DataFrame,
    dim_seller: DataFrame,
    dim_product: DataFrame,
    items_path: str,
    groups_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Seller and category late-delivery counts, kept current as item files arrive.

    Items are cleaned and merged into a one-row-per-item table laid out by
    their order's purchase month, so a repeated item counts once, and a merge reads
    and writes only the months it touches.  What the rate needs -- the order's delivery
    and estimate, the seller and the category -- is looked up as the fact does (unknown
    order, seller or product: the item doesn't count) and stored with the item.  Read
    the counts with :func:`read_counts`.

    The counts hold for the orders, sellers and products of the first run; where these
    change, start again with new paths.
    """
    # The lookups are fixed while the stream runs: materialise them once in
    # the shared checkpoint folder instead of re-deriving them every batch.
    scratch_root(spark)
    month, late = F.date_format("purchased_at", "yyyy-MM").alias(ORDER_MONTH), is_late().alias("late")
    o = orders.select("order_id", month, late).checkpoint(eager=True)
    s = dim_seller.select("seller_id", F.lit(True).alias("sold")).checkpoint(eager=True)
    p = dim_product.select("product_id", "english_category", F.lit(True).alias("listed")).checkpoint(eager=True)

    def with_lookups(items: DataFrame) -> DataFrame:
        # An item is stored under its order's purchase month (NULL for an
        # unknown order); the order lookup is fixed, so an item never moves.
        found = items.join(o, "order_id", "left").join(s, "seller_id", "left").join(p, "product_id", "left")
        counts = F.when(F.col("sold") & F.col("listed"), F.col("late"))
        return found.select(*items.columns, "english_category", counts.alias("late"), ORDER_MONTH)

    def merge(rows: DataFrame, number: int) -> None:
        items = with_lookups(S.clean_order_items(rows))
        changes = Merge(spark, items, items_path, ["order_id", "order_item_id"], ORDER_MONTH, moves=False)
        keep_counts(changes, late_delivery_groups, ["seller_id", "english_category"], groups_path, number)

    stream = file_stream(spark, folder, RAW_SCHEMAS["raw_order_items"], "parquet", max_files_per_trigger)
    run_merges(stream, merge, checkpoint)


def late_delivery_rates(groups: DataFrame, more_than: int = 5) -> DataFrame:
    """The seller view's output from maintained group counts."""
    return groups.where(F.col("total_orders") > more_than).select(
        "seller_id",
        "english_category",
        "total_orders",
        "late_orders",
        round_half_up_ratio("late_orders * 100", "total_orders", 2).alias("late_delivery_rate_pct"),
    )
