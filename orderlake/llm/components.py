"""Connected components of links between rows, computed by Spark from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.shared_files import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``links`` (columns ``a`` and ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours
    link to its smallest neighbour, then every node and its smaller neighbours
    do.  Both need only minima, which combine before the shuffle, and joins,
    which adaptive execution splits where one node has most of the links.
    Links of a node with itself or with null count for nothing.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    state = _fingerprint(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.where("v > u")
            .join(nearest, "u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
            .distinct()
        )
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionAll(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("component_id"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionAll(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first())
