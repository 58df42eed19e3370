"""The vector queries against brute force over whole tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.vector_duplicates import grow_forest, near_duplicate_vectors


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def vectors_of(spark, folder):
    """Usable rows as ids, labels and a matrix, and how many rows there are."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    usable = [r for r in rows if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    usable.sort(key=lambda r: r["vec_id"])
    return np.array([r["vec_id"] for r in usable]), [r["label"] for r in usable], [r["embedding"] for r in usable], len(rows)


def test_top_rows_are_exact(spark, folder):
    ids, _, vectors, _ = vectors_of(spark, folder)
    numbers = np.floor(64 * np.array(vectors, np.float64)).astype(np.int64)
    expected = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = numbers @ numbers[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        expected += [(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    rows = queries.nearest_embeddings(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_links_are_true_and_nearly_all_found(spark, folder):
    ids, labels, vectors, n = vectors_of(spark, folder)
    matrix = np.array(vectors, np.float64)
    length = np.linalg.norm(matrix, axis=1)
    cosine = matrix @ matrix.T / np.maximum(np.outer(length, length), 1e-300)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (cosine >= 0.93) & same & (length[:, None] > 0) & (length > 0)
    np.fill_diagonal(linked, False)
    expected = dict(zip(ids.tolist(), linked.sum(axis=1).tolist(), strict=True))
    rows = queries.near_duplicate_embeddings(spark, folder).collect()
    assert len(rows) == n
    assert all(row["n_links"] <= expected.get(row["vec_id"], 0) for row in rows)
    assert sum(row["n_links"] for row in rows) >= 0.9 * sum(expected.values())


def linked_pairs(n, width, mean_cosine, cosine):
    """Vectors of length one about a common direction, and a partner for each at ``cosine``."""
    random = np.random.default_rng(n)
    own, other = random.normal(size=(2, n, width - 1))
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    other -= (own * other).sum(axis=1, keepdims=True) * own
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    turned = (cosine - mean_cosine) / (1 - mean_cosine)
    sides = (own, turned * own + np.sqrt(1 - turned**2) * other)
    common = np.full((n, 1), np.sqrt(mean_cosine))
    return [np.hstack([common, np.sqrt(1 - mean_cosine) * side]) for side in sides]


@pytest.mark.parametrize("mean_cosine", [0.0, 0.6])
def test_links_in_large_labels_count_once_and_are_nearly_all_found(spark, mean_cosine):
    vectors = np.concatenate(linked_pairs(4000, 64, mean_cosine, 0.935))
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, 0)
    expected = (cosine >= 0.93).sum(axis=1)
    rows = [(i, "a", vector.tolist()) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "key long, label string, vector array<double>")
    found = {r["id"]: r["n_links"] for r in near_duplicate_vectors(table, "key", "vector", "label").collect()}
    assert len(found) == len(rows)
    assert all(found[i] <= n for i, n in enumerate(expected))
    assert sum(found.values()) >= 0.9 * expected.sum()


@pytest.mark.parametrize("mean_cosine", [0.0, 0.5, 0.7])
def test_trees_for_millions_of_vectors_keep_links_together(mean_cosine):
    fitted, _ = linked_pairs(16_384, 64, mean_cosine, 0.93)
    one, other = linked_pairs(2000, 64, mean_cosine, 0.93)
    trees, depth = grow_forest(fitted, 15, 0.93)
    met = np.zeros(len(one), bool)
    for tree in trees:
        a, b = tree.leaves(one, depth), tree.leaves(other, depth)
        met |= (a[:, :, None] == b[:, None, :]).any(axis=(1, 2))
    assert met.mean() >= 0.9
