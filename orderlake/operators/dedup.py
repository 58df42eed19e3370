"""Deterministic one-row-per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by`` ascending, NULLs last.

    ``order_by`` defaults to every non-key column in the frame's order, so the
    survivor is a function of the set of rows alone -- the same whatever the
    input order, partitioning, batch split or number of repeats.  A NULL key is
    one group, as in ``GROUP BY``.

    The choice is an aggregate (``min`` of a struct that puts NULLs last), not
    a window: Spark combines rows map-side before the shuffle, so a key that
    holds a large share of the rows never lands whole in a single task.
    Columns that are not in ``order_by`` come from the same chosen row; among
    rows equal on ``order_by`` they are ordered too, so the pick stays exact.
    """
    keys = list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    tail = [c for c in rest if c not in order]
    positions = {c: i for i, c in enumerate(order + tail)}
    # The aggregate and the projection are written as SQL text: one call each
    # to plan, however many columns the rows carry.
    fields = ", ".join(f"{_q(c)} IS NULL AS n{i}, {_q(c)} AS v{i}" for c, i in positions.items())
    picked = F.expr(f"min(struct({fields}))").alias("_first")
    out = [_q(c) if c in keys else f"_first.v{positions[c]} AS {_q(c)}" for c in columns]
    return df.groupBy(*keys).agg(picked).selectExpr(*out)


def _q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"
