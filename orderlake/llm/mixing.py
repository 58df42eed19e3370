"""Mixing sources to target weights under a token budget.

Weights hang on a tree, such as domain, language and source.  A node's budget is
shared among its children by weight.  What a child cannot supply goes to its
siblings, and only what all of them lack goes to the parent's siblings.  Each
leaf then gives documents in a seeded order, one pass after another, until their
tokens meet its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.shared_files import stored

#: Slots that a leaf's seeded order is cut into; a running sum is needed in one of them alone.
SLOT_BITS = 14


def token_count(text: str) -> Column:
    """Tokens as runs without white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def share_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Share each parent's ``budget`` among its children by ``weight``, none above its ``supply``.

    Children are taken in the order in which a rising level of budget per weight
    fills them; those that are full leave the rest to the others.
    """
    level = Window.partitionBy(*parent).orderBy(F.try_divide("supply", "weight").asc_nulls_last(), "node")
    earlier, later = level.rowsBetween(Window.unboundedPreceding, -1), level.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("supply").over(earlier), F.lit(0))
    full = (F.col("weight") > 0) & (F.col("supply") * F.sum("weight").over(later) <= F.col("weight") * left)
    family = Window.partitionBy(*parent)
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("supply"))).over(family), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    rest = F.coalesce(F.col("weight") * F.try_divide(F.col("budget") - taken, open_weight), F.lit(0))
    return nodes.withColumn("full", full).withColumn(
        "budget", F.when(F.col("full"), F.col("supply")).otherwise(rest).cast("double")
    ).drop("full")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float | None, max_epochs: int
) -> DataFrame:
    """Budgets of leaves with columns ``levels`` and ``tokens``; ``budget`` None means all tokens."""
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("all"))
    asked = F.lit(float(budget)) if budget is not None else F.col("all").cast("double")
    plan = total.select(F.least(asked, F.col("all") * float(max_epochs)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        node = F.concat_ws("/", *path)
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("supply")).withColumn("node", node)
        weight = F.coalesce(F.try_element_at(table, F.col("node")), F.lit(1.0)) if weights else F.lit(1.0)
        nodes = nodes.withColumn("weight", weight.cast("double"))
        # One row for the root; above leaves, a row for every inner node.
        nodes = nodes.join(plan, parent) if parent else nodes.join(plan, F.lit(True))
        plan = share_budget(nodes, parent or [F.lit(0)]).select(*path, "budget")
    return plan


def mix_sources(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Choose documents so that every node of the tree ``levels`` gets its share of ``budget`` tokens.

    ``levels`` names the tree's levels from the top, each with the column that
    assigns a document to it; null counts as ``unknown``.  ``weights`` are by
    path, such as ``web/en``, and 1 where none is given.  A leaf is used
    ``max_epochs`` times at most.  Returns a row for each use of a document:
    ``id``, the levels, ``epoch`` from 1 and ``n_tokens``.

    The document that meets a leaf's budget is whole, so a leaf exceeds it by less
    than that document.  Null and empty texts have no tokens: they come along as
    long as their leaf's budget isn't met.  Repeated rows count one by one, and an
    empty table gives no rows.
    """
    names = list(levels)
    counted = stored(
        documents.select(
            F.col(id_column).cast("long").alias("id"),
            *(F.coalesce(column.cast("string"), F.lit("unknown")).alias(name) for name, column in levels.items()),
            token_count(text_column).alias("n_tokens"),
        ),
        "token-counts",
    )
    leaves = stored(counted.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")), "leaves")
    budgets = leaf_budgets(leaves, names, weights, budget, max_epochs)
    whole = F.floor(F.try_divide(F.col("budget") + 0.5, F.col("tokens")))
    plan = stored(
        leaves.join(budgets, names)
        .withColumn("passes", F.coalesce(whole, F.lit(0)).cast("int"))
        .withColumn("rest", F.greatest(F.col("budget") - F.col("passes") * F.col("tokens"), F.lit(0.0)))
        .drop("tokens", "budget"),
        "leaf-plan",
    )
    placed = counted.join(plan, names).withColumn("place", F.xxhash64("id", F.lit(seed), F.col("passes") + 1))
    placed = placed.withColumn("slot", F.shiftrightunsigned("place", 64 - SLOT_BITS))

    repeats = placed.where("passes > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("passes"))))
    slots = placed.where("rest >= 0.5").groupBy(*names, "rest", "slot").agg(F.sum("n_tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("slot"))
    last = stored(
        slots.withColumn("before", so_far - F.col("tokens"))
        .where("before < rest")
        .groupBy(*names)
        .agg(F.max(F.struct("slot", "before")).alias("last"))
        .select(*names, "last.*")
        .withColumnRenamed("slot", "last_slot"),
        "last-slots",
    )
    partial = placed.join(last, names).withColumn("epoch", F.col("passes") + 1)
    order = Window.partitionBy(*names).orderBy("place", "id", "n_tokens")
    before = F.col("before") + F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    edge = partial.where("slot = last_slot").withColumn("before", before).where("before < rest")
    columns = ["id", *names, "epoch", "n_tokens"]
    return repeats.select(columns).unionAll(partial.where("slot < last_slot").select(columns)).unionAll(edge.select(columns))
