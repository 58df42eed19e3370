"""A large group of near copies, many of them linked with few others or none, against all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from orderlake.llm import near_duplicates
from orderlake.llm.near_duplicates import near_duplicate_groups


def near_copies(draw: random.Random, n: int, length: int) -> list[str]:
    base = [f"w{draw.randrange(5000)}" for _ in range(length)]
    texts = []
    for _ in range(n):
        words = list(base)
        for _ in range(draw.randint(0, length // 15)):
            words[draw.randrange(length)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
        if draw.random() < 0.2:  # one that is near this copy alone
            words[draw.randrange(length)] = "own"
            texts.append(" ".join(words))
    return texts


def plain_components(texts: list[str]) -> list[int]:
    sets = [set(zip(*[t.split()[i:] for i in range(5)], strict=False)) for t in texts]
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("chunk", [1024, 40])
def test_no_link_is_lost(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    draw = random.Random(chunk)
    texts = near_copies(draw, 300, 150) + near_copies(draw, 60, 900)
    draw.shuffle(texts)
    expected = plain_components(texts)
    rows = near_duplicate_groups(spark.createDataFrame(enumerate(texts), "id long, text string"), "id", "text").collect()
    assert len(set(expected)) > 40 and {r["id"]: r["component_id"] for r in rows} == dict(enumerate(expected))


def test_rows_are_worked_on_in_small_batches():
    """A task never holds what it makes of a whole large batch."""
    numbers = pa.RecordBatch.from_pydict({"id": list(range(1234))})
    parts = list(near_duplicates._slices(iter([numbers, numbers.slice(0, 0)])))
    assert max(part.num_rows for part in parts) <= near_duplicates.ROWS_AT_ONCE
    assert [row for part in parts for row in part.column(0).to_pylist()] == list(range(1234))
