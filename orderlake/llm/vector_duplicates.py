"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label again and again along random directions;
a vector close to a split goes to both sides.  Vectors are compared within the
leaves, and the links found there are counted and joined to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.shared_files import stored
from orderlake.llm.vectors import is_finite

#: A label that is split gets as many trees as its links need, within these bounds; where the most
#: don't do, its leaves are larger instead.
FEWEST_TREES, MOST_TREES = 10, 40
#: Pairs at the least cosine that a label's trees are tried on, and the share of them that has to meet.
TRIED_PAIRS = 1000
LEAST_MET = 0.96
#: Vectors that a leaf should hold; splits stop there.
LEAF_ROWS = 512
#: Vectors compared at once; a larger leaf is compared block by block.
BLOCK_ROWS = 2048
#: Vectors within this distance of a split, of length one, go to both sides.
SPILL = 0.03
#: The splits are fitted on at most this many vectors; every vector is indexed.
FITTED_ROWS = 16_384
FITTED_LEAF_ROWS = 16


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Tree:
    """Splits at the centre of each node's fitted vectors, along one direction a level.

    Nodes below the fitted ones split at the centre of their last fitted ancestor,
    and at zero where no vectors are fitted.
    """

    def __init__(self, number: int, fitted: np.ndarray, depth: int):
        width = fitted.shape[1]
        self.directions = np.random.default_rng([width, number]).normal(size=(depth, width))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.levels = min(max(int(np.log2(max(len(fitted), 1) / FITTED_LEAF_ROWS)), 0), depth)
        self.splits: list[np.ndarray] = []
        node = np.zeros(len(fitted), np.int64)
        centres = fitted.mean(axis=0, keepdims=True) if len(fitted) else np.zeros((1, width))
        for level, direction in enumerate(self.directions):
            self.splits.append(centres @ direction)
            if level < self.levels:
                node = 2 * node + (fitted @ direction > self.splits[-1][node])
                order = np.argsort(node, kind="stable")
                filled, first, counts = np.unique(node[order], return_index=True, return_counts=True)
                centres = np.repeat(centres, 2, axis=0)
                centres[filled] = np.add.reduceat(fitted[order], first) / counts[:, None]

    def leaves(self, units: np.ndarray, depth: int) -> np.ndarray:
        """Each vector's leaf at ``depth``, and the leaf across its closest split.

        The second is the same as the first unless that split is within ``SPILL``.
        """
        node = other = np.zeros(len(units), np.int64)
        closest = np.full(len(units), SPILL)
        for level in range(depth):
            splits, below = self.splits[level], max(level - self.levels, 0)
            along = units @ self.directions[level]
            distance = along - splits[node >> below]
            nearer = np.abs(distance) < closest
            side = distance > 0
            other = np.where(nearer, 2 * node + ~side, 2 * other + (along > splits[other >> below]))
            closest = np.where(nearer, np.abs(distance), closest)
            node = 2 * node + side
        return np.stack([node, other], axis=1)


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether vectors with the leaves ``a`` and ``b`` of a tree share one."""
    return (a[:, 0] == b[:, 0]) | (a[:, 0] == b[:, 1]) | (a[:, 1] == b[:, 0]) | (a[:, 1] == b[:, 1])


def grow_forest(fitted: np.ndarray, depth: int, least: float) -> tuple[list[Tree], int]:
    """Trees in which nearly all pairs with the cosine ``least`` meet, and the depth of their leaves.

    Deep trees and vectors that lie close together part more pairs.  The trees are
    tried on fitted vectors, each turned towards another one as far as a link
    allows, and added until enough pairs meet.  If ``MOST_TREES`` don't do, the
    leaves are taken from a level higher up.
    """
    random = np.random.default_rng(fitted.shape[1])
    known = fitted if len(fitted) else _units(random.normal(size=(TRIED_PAIRS, fitted.shape[1])))
    one, towards = known[random.integers(len(known), size=(2, TRIED_PAIRS))]
    away = towards + 1e-6 * random.normal(size=one.shape)
    away -= (away * one).sum(axis=1, keepdims=True) * one
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    pairs = np.concatenate([one, least * one + np.sqrt(max(1 - least**2, 0)) * away])
    trees: list[Tree] = []
    full_depth = depth
    while True:
        apart = np.ones(TRIED_PAIRS, bool)
        for number in range(MOST_TREES):
            if number == len(trees):
                trees.append(Tree(number, fitted, full_depth))
            places = trees[number].leaves(pairs, depth)
            apart &= ~_meet(places[:TRIED_PAIRS], places[TRIED_PAIRS:])
            if depth == 0 or (number + 1 >= FEWEST_TREES and apart.mean() <= 1 - LEAST_MET):
                return trees[: number + 1], depth
        depth -= 1


def _matrix(vectors: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(len(vectors), -1).astype(np.float64)


def compare_leaf(
    tree: int,
    leaf: int,
    ids: np.ndarray,
    copies: np.ndarray,
    units: np.ndarray,
    leaves: np.ndarray,
    side: np.ndarray,
    least: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links in a leaf: the linked rows, how many vectors each gains and the smallest id of its group.

    ``side`` tells the two blocks of a large leaf apart; pairs are compared across
    sides, or all with all where there is one side.  A pair that already met in an
    earlier tree, by ``leaves``, adds nothing to the counts, and one that shares two
    leaves of this tree adds to them in the smaller one alone.
    """
    one = side.min() == side.max()
    left = np.arange(len(ids)) if one else np.flatnonzero(side == side.min())
    right = left if one else np.flatnonzero(side == side.max())
    i, j = np.nonzero(units[left] @ units[right].T >= least)
    i, j = left[i], right[j]
    if one:
        i, j = i[i < j], j[i < j]
    different = ids[i] != ids[j]
    i, j = i[different], j[different]
    second = leaves[:, tree].sum(axis=1) - leaf
    new = (second[i] != second[j]) | (second[i] >= leaf)
    for earlier in range(tree):
        new &= ~_meet(leaves[i, earlier], leaves[j, earlier])
    gained = np.bincount(i[new], copies[j[new]], len(ids)) + np.bincount(j[new], copies[i[new]], len(ids))
    group, before = ids.copy(), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, i, before[j])
        np.minimum.at(group, j, before[i])
    linked = np.unique(np.concatenate([i, j]))
    return linked, gained[linked].astype(np.int64), group[linked]


def near_duplicate_vectors(
    rows: DataFrame, id_column: str, vector_column: str, label_column: str, least_cosine: float = 0.93
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns per row ``id``, ``n_links`` (other vectors it links with directly),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether
    that is its own id).  Vectors are compared in double precision.  Links found
    are true, but a pair that no tree puts in one leaf is missed.  A row without
    an id or label, or whose vector is null, empty, zero or not finite, links with
    nothing and is kept, and so do vectors of different lengths.  Ids should be
    unique; rows that repeat one count as vectors of their own.  Equal vectors are
    compared once for all, so a vector that is very common costs no more.
    """
    kind = "<f4" if rows.schema[vector_column].dataType.simpleString() == "array<float>" else "<f8"
    number = "float" if kind == "<f4" else "double"
    table = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast(f"array<{number}>").alias("vector"),
    )
    usable = is_finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    keys = ["label", "vector"]
    distinct = stored(
        table.where(usable).groupBy(*keys).agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    depth = F.greatest(F.ceil(F.log2(F.col("size") / LEAF_ROWS)), F.lit(0)).cast("int")
    groups = distinct.groupBy("label", F.size("vector").alias("width")).agg(F.count("*").alias("size"))
    groups = stored(groups.select("label", "width", depth.alias("depth")), "vector-groups")
    sized = distinct.withColumn("width", F.size("vector")).join(groups, ["label", "width"])

    sample: dict[tuple[str, int, int], list] = {}
    drawn = sized.where("depth > 0").orderBy(F.xxhash64("id")).limit(FITTED_ROWS)
    for row in drawn.select("label", "width", "depth", "vector").toLocalIterator():
        sample.setdefault((row["label"], row["width"], row["depth"]), []).append(row["vector"])
    forests: dict[tuple[str | None, int, int], tuple[list[Tree], int]] = {
        (None, width, depth): grow_forest(np.empty((0, width)), depth, least_cosine)
        for width, depth in groups.select("width", "depth").distinct().collect()
    }
    for (label, width, depth), vectors in sample.items():
        if len(vectors) >= FITTED_LEAF_ROWS:
            forests[label, width, depth] = grow_forest(_units(np.array(vectors, np.float64)), depth, least_cosine)
    shared = rows.sparkSession.sparkContext.broadcast(forests)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for (label, width, level), part in frame.groupby(["label", "width", "depth"], sort=False):
                trees, depth = shared.value.get((label, width, level)) or shared.value[None, width, level]
                raw = np.stack(part["vector"].to_numpy())
                units = _units(raw.astype(np.float64))
                leaves = np.stack([tree.leaves(units, depth) for tree in trees], axis=1)
                vectors = [row.tobytes() for row in raw.astype(kind)]
                places = [row.tobytes() for row in leaves.astype("<i8")]
                for tree in range(len(trees)):
                    for which in (0, 1):
                        leaf = leaves[:, tree, which]
                        take = np.flatnonzero((leaf != leaves[:, tree, 0]) | (which == 0))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([label] * len(take), pa.string()),
                                pa.array(np.full(len(take), width, np.int32)),
                                pa.array(np.full(len(take), tree, np.int32)),
                                pa.array(leaf[take]),
                                pa.array(part["id"].to_numpy()[take]),
                                pa.array(part["copies"].to_numpy()[take]),
                                pa.array([vectors[i] for i in take], pa.binary()),
                                pa.array([places[i] for i in take], pa.binary()),
                            ],
                            names=["label", "width", "tree", "leaf", "id", "copies", "vector", "leaves"],
                        )

    placed = stored(
        sized.select("label", "width", "depth", "id", "copies", "vector").mapInArrow(
            plant,
            "label string, width int, tree int, leaf long, id long, copies long, vector binary, leaves binary",
        ),
        "leaves",
    )
    leaf = ["label", "width", "tree", "leaf"]
    large = placed.groupBy(*leaf).count().where(F.col("count") > BLOCK_ROWS)
    blocks = placed.join(
        large.select(*leaf, F.ceil(F.col("count") / (BLOCK_ROWS // 2)).cast("int").alias("blocks")), leaf, "left"
    ).withColumn("side", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int"))
    paired = blocks.withColumn("across", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    paired = paired.withColumns({"low": F.least("side", "across"), "high": F.greatest("side", "across")})

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group["id"].to_numpy()
        side = group["side"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        if low != high and side.min() == side.max():  # the other block is empty
            linked = gained = root = np.empty(0, np.int64)
        else:
            linked, gained, root = compare_leaf(
                group["tree"][0].as_py(),
                group["leaf"][0].as_py(),
                ids,
                group["copies"].to_numpy(),
                _units(_matrix(group["vector"], kind)),
                np.frombuffer(b"".join(group["leaves"].to_pylist()), "<i8").reshape(len(ids), -1, 2),
                side,
                least_cosine,
            )
        return pa.table([pa.array(ids[linked]), pa.array(gained), pa.array(root)], names=["id", "gained", "root"])

    found = stored(
        paired.groupBy(*leaf, "low", "high").applyInArrow(compare, "id long, gained long, root long"), "vector-links"
    )
    gained = found.groupBy("id").agg(F.sum("gained").alias("gained"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.join(gained, "id", "left")
        .join(components, "id", "left")
        .select(
            *keys,
            (F.col("copies") - 1 + F.coalesce("gained", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    with_links = table.where(usable).join(classes, keys).select("id", "n_links", "component_id")
    without = table.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return with_links.unionAll(without).withColumn(
        "kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    )
