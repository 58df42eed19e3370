"""Data-quality checks on the gold item fact.

Each check yields one report row ``(check, observed, threshold, passed)``.
The whole report is one aggregate over one pass of the fact: the two
key-membership checks are left joins to the dimensions' keys.
:func:`enforce` evaluates every check before failing, and names all failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.operators.gold import UNKNOWN_KEY

CHECK_ORDER = [
    "null_keys",
    "orphan_customers",
    "negative_price",
    "unique_grain",
    "positive_total",
    "freshness",
    "orphan_products",
    "freight_anomaly_rate",
]


class DataQualityError(AssertionError):
    """One or more data-quality checks failed."""


def _row(check: str, observed: Column, threshold: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        observed.cast("double").alias("observed"),
        threshold.cast("double").alias("threshold"),
        passed.alias("passed"),
    )


def _stats() -> list[Column]:
    grain = F.struct("order_id", "order_item_id")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_sk").isNull() | F.col("product_sk").isNull()).alias("null_keys"),
        F.count_if(F.col("item_price") < 0).alias("negative_price"),
        F.count_distinct(grain).alias("distinct_grain"),
        F.count_if(F.col("total_item_value") <= 0).alias("non_positive_total"),
        F.max("order_year").alias("max_year"),
        F.count_if(F.col("freight_cost") > F.col("item_price") * 5).alias("freight_anomalies"),
    ]


def _row_checks(freshness_bound: int, freight_rate: float) -> dict[str, Column]:
    zero = F.lit(0)
    freight_threshold = F.col("rows") * F.lit(freight_rate)
    bound = F.lit(freshness_bound)
    rows = {
        "null_keys": (F.col("null_keys"), zero, F.col("null_keys") == 0),
        "negative_price": (F.col("negative_price"), zero, F.col("negative_price") == 0),
        "unique_grain": (F.col("rows") - F.col("distinct_grain"), zero, F.col("rows") == F.col("distinct_grain")),
        "positive_total": (F.col("non_positive_total"), zero, F.col("non_positive_total") == 0),
        "freshness": (F.col("max_year"), bound, F.coalesce(F.col("max_year") >= bound, F.lit(False))),
        "freight_anomaly_rate": (
            F.col("freight_anomalies"),
            freight_threshold,
            F.coalesce(F.col("freight_anomalies") < freight_threshold, F.lit(False)),
        ),
    }
    return {check: _row(check, *row) for check, row in rows.items()}


def _row_level_check(fact: DataFrame, check: str, freshness_bound: int = 2016, freight_rate: float = 0.01) -> DataFrame:
    """One row-level check.  Spark computes only the statistics that its row uses."""
    row = _row_checks(freshness_bound, freight_rate)[check]
    return fact.agg(*_stats()).select(row.alias("row")).select("row.*")


def _orphaned(sk: str, hit: str) -> Column:
    return F.col(sk).isNotNull() & (F.col(sk) != UNKNOWN_KEY) & F.col(hit).isNull()


def _orphan_check(fact: DataFrame, dim: DataFrame, sk: str, check: str) -> DataFrame:
    """Fact rows whose key is non-NULL, not -1 and absent from the dimension."""
    keyed = fact.select(sk).where(F.col(sk).isNotNull() & (F.col(sk) != UNKNOWN_KEY))
    orphans = keyed.join(dim.select(sk), sk, "left_anti")
    observed = orphans.agg(F.count(F.lit(1)).alias("observed"))
    return observed.select(F.inline(F.array(_row(check, F.col("observed"), F.lit(0), F.col("observed") == 0))))


def null_keys(fact: DataFrame) -> DataFrame:
    return _row_level_check(fact, "null_keys")


def negative_price(fact: DataFrame) -> DataFrame:
    return _row_level_check(fact, "negative_price")


def unique_grain(fact: DataFrame) -> DataFrame:
    return _row_level_check(fact, "unique_grain")


def positive_total(fact: DataFrame) -> DataFrame:
    return _row_level_check(fact, "positive_total")


def freshness(fact: DataFrame, bound: int = 2016) -> DataFrame:
    return _row_level_check(fact, "freshness", freshness_bound=bound)


def freight_anomaly_rate(fact: DataFrame, rate: float = 0.01) -> DataFrame:
    return _row_level_check(fact, "freight_anomaly_rate", freight_rate=rate)


def orphan_customers(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return _orphan_check(fact, dim_customer, "customer_sk", "orphan_customers")


def orphan_products(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return _orphan_check(fact, dim_product, "product_sk", "orphan_products")


def run_checks(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    freshness_bound: int = 2016,
    freight_rate: float = 0.01,
) -> DataFrame:
    """All eight checks as one report DataFrame (lazy; nothing runs yet).

    The fact is read once: the two key-membership checks are left joins to
    the dimensions' keys (unique, so no fact row repeats) feeding the same
    aggregate as the row-level checks.
    """
    customers = dim_customer.select(F.col("customer_sk").alias("_c_sk"), F.lit(True).alias("_c_hit"))
    products = dim_product.select(F.col("product_sk").alias("_p_sk"), F.lit(True).alias("_p_hit"))
    joined = fact.join(customers, fact["customer_sk"] == customers["_c_sk"], "left").join(
        products, F.col("product_sk") == products["_p_sk"], "left"
    )
    stats = joined.agg(
        *_stats(),
        F.count_if(_orphaned("customer_sk", "_c_hit")).alias("orphan_customers"),
        F.count_if(_orphaned("product_sk", "_p_hit")).alias("orphan_products"),
    )
    zero = F.lit(0)
    rows = [
        *_row_checks(freshness_bound, freight_rate).values(),
        _row("orphan_customers", F.col("orphan_customers"), zero, F.col("orphan_customers") == 0),
        _row("orphan_products", F.col("orphan_products"), zero, F.col("orphan_products") == 0),
    ]
    report = stats.select(F.inline(F.array(*rows)))
    position = F.array_position(F.array(*[F.lit(c) for c in CHECK_ORDER]), F.col("check"))
    return report.orderBy(position).select("check", "observed", "threshold", "passed")


#: Checks that judge single rows, by the rows that fail them; a NULL fails none.
ROW_RULES = {"negative_price": "item_price < 0", "positive_total": "total_item_value <= 0"}


def with_failed_checks(fact: DataFrame) -> DataFrame:
    """The fact with ``failed_checks``: the names, in order, of the row-level checks that a row breaks."""
    names = [F.when(F.expr(rule), F.lit(name)) for name, rule in sorted(ROW_RULES.items())]
    return fact.withColumn("failed_checks", F.array_compact(F.array(*names)))


def failed_checks(rows: Sequence[Row]) -> list[str]:
    return [r["check"] for r in rows if not r["passed"]]


def enforce(report: DataFrame) -> list[Row]:
    """Evaluate the report (eight rows reach the driver) and raise one
    :class:`DataQualityError` naming every failed check."""
    rows = report.collect()
    failed = failed_checks(rows)
    if failed:
        details = "; ".join(
            f"{r['check']}: observed {r['observed']}, threshold {r['threshold']}" for r in rows if r["check"] in failed
        )
        raise DataQualityError(f"{len(failed)} data-quality check(s) failed: {details}")
    return rows
