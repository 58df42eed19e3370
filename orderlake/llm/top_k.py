"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is stored as bitmaps: one for every component and binary
digit, with a bit for each vector.  A query's scores for the whole block are the
sum of the bitmaps its components select, added with bitwise operations, and the
best rows are picked from the most significant digit of that sum downward.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.vectors import is_finite

#: Vectors in a block of the index, and queries that meet it in one task, on average.
INDEX_ROWS, QUERY_ROWS = 32_768, 4_096


class SlicedIndex:
    """Vectors of whole numbers as bitmaps, in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.lowest = int(vectors.min())
        raised = vectors - self.lowest
        self.digits = max(int(raised.max()).bit_length(), 1)
        self.every = self._bitmap(np.ones((len(ids), 1), bool))[0]
        #: By component and digit; the second half holds the complements.
        slices = np.stack([self._bitmap(raised >> digit & 1) for digit in range(self.digits)], axis=1)
        self.slices = np.concatenate([slices, ~slices & self.every])

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        rows = np.zeros((-(-len(bits) // 64) * 64, bits.shape[1]), np.uint8)
        rows[: len(bits)] = bits
        return np.packbits(np.ascontiguousarray(rows.T), axis=1, bitorder="little").view("<u8")

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Bitmaps of the digits of every row's score, and what to add to the number they spell.

        A negative component multiplies the complement instead, which only shifts the sum.
        """
        size = np.abs(query)
        source = np.arange(len(query)) + len(query) * (query < 0)
        digits = int(size.max()).bit_length()
        addends: dict[int, list[np.ndarray]] = {}
        for place in range(digits):
            chosen = source[(size >> place & 1).astype(bool)]
            for digit in range(self.digits):
                addends.setdefault(place + digit, []).append(self.slices[chosen, digit])
        out, place = [], 0
        while place in addends:
            rows = np.concatenate(addends[place])
            while len(rows) > 1:
                third = max(len(rows) // 3, 1)
                a, b = rows[:third], rows[third : 2 * third]
                half = a ^ b
                if len(rows) == 2:
                    rows, carry = half, a & b
                else:
                    c = rows[2 * third : 3 * third]
                    carry = (a & b) | (half & c)
                    rows = np.concatenate([half ^ c, rows[3 * third :]])
                addends.setdefault(place + 1, []).append(carry)
            out.append(rows[0] if len(rows) else np.zeros_like(self.every))
            place += 1
        shift = self.lowest * int(query.sum()) - ((1 << self.digits) - 1) * int(size[query < 0].sum())
        return np.array(out).reshape(-1, len(self.every)), shift

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows with another id, ties to smaller ids."""
        sums, shift = self.scores(query)
        tied = self.every.copy()
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            tied[own // 64] &= ~np.uint64(1 << own % 64)
        sure, n_sure = np.zeros_like(tied), 0
        for digit in sums[::-1]:
            high = tied & digit
            n = n_sure + int(np.bitwise_count(high).sum())
            if n > k:
                tied = high
            else:
                sure, n_sure, tied = sure | high, n, tied & ~digit
                if n == k:
                    break
        rows = np.concatenate([_positions(sure), _positions(tied)[: k - n_sure]])
        bits = sums[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        return self.ids[rows], (bits.astype(np.int64) << np.arange(len(sums))[:, None]).sum(axis=0) + shift


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _whole_numbers(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.stack(vectors.to_pandas().to_numpy()).astype(np.int64)


def _one_of(n: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_k(
    vectors: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int = 20, scale: int = 64
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Components x count as floor(scale * x).  Returns ``query_id``, ``rank`` from
    1, ``id`` and ``score``; ties go to the smaller id, and rows with the query's
    own id are left out.  Rows without an id, or whose vector is null, empty or
    not finite, take no part, and neither do vectors of another length than the
    query's.  Queries and vectors meet block by block, and each block returns no
    more than ``k`` rows a query.
    """

    def numbers(table: DataFrame) -> DataFrame:
        return table.where(is_finite(vector_column) & F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("long").alias("id"),
            F.size(vector_column).alias("width"),
            F.transform(vector_column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("vector"),
        )

    rows, asked = numbers(vectors), numbers(queries)
    n_blocks = vectors.count() // INDEX_ROWS + 1
    n_query_blocks = queries.count() // QUERY_ROWS + 1
    left = rows.withColumn("block", _one_of(n_blocks)).withColumn("part", _each_of(n_query_blocks))
    right = asked.withColumn("part", _one_of(n_query_blocks)).withColumn("block", _each_of(n_blocks))
    key = ["width", "block", "part"]

    def search(block_rows: pa.Table, block_queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
        if block_rows.num_rows and block_queries.num_rows:
            index = SlicedIndex(block_rows["id"].to_numpy(), _whole_numbers(block_rows["vector"]))
            for query_id, query in zip(
                block_queries["id"].to_pylist(), _whole_numbers(block_queries["vector"]), strict=True
            ):
                ids, scores = index.top(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], names=["query_id", "id", "score"])

    best = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
