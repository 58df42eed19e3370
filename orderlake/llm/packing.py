"""Packing examples into fixed-length training sequences.

Vector bin packing: an example demands tokens, one segment and loss-bearing
tokens, and a sequence has room for so much of each.  The next example is the
one whose demand has the largest dot product with the room that is left; where
none fits, one is cut to fill it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tokens import ID_BYTES, shared_encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class _Example:
    key: int | None
    ids: bytes
    loss_from: int
    start: int = 0

    def demand(self) -> tuple[int, int, int]:
        left = len(self.ids) // ID_BYTES
        return left - self.start, 1, left - max(self.start, self.loss_from)


#: Tokens held back in a task before it packs, as a multiple of a sequence's tokens, and examples likewise.
BUFFERED_SEQUENCES, BUFFERED_EXAMPLES = 256, 50_000

SCHEMA = (
    "example_id long, start long, length long, example_tokens long, loss_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_examples(
    examples: DataFrame,
    id_column: str,
    text_column: str,
    tokenizer_path: str,
    end_id: int,
    prompt_column: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Pack every example's token ids into sequences under ``limits``; one row per piece.

    An example is its prompt, its text and ``end_id``; the prompt bears no loss.
    ``start`` and ``length`` say which of the example's ids a piece holds,
    ``sequence_id`` and ``offset`` where they lie, and ``ids`` holds them as
    little-endian unsigned 32-bit integers.

    Null or empty texts leave the end id alone.  Repeated rows are packed once
    each, other columns are ignored, and an empty table gives no rows.  Each
    input partition is packed in one pass with a bounded buffer, without a
    shuffle.  At its end, sequences shrink to powers of two instead of being
    padded.  Sequence ids are unique but not consecutive, and the same on a retry.
    """
    prompt = F.col(prompt_column) if prompt_column else F.lit(None)
    rows = examples.select(
        F.col(id_column).cast("long").alias("example_id"),
        prompt.cast("string").alias("prompt"),
        F.col(text_column).cast("string").alias("text"),
    )
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, TaskContext.get().partitionId())
        encoder = shared_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                keys, prompts, texts = (column.to_pylist() for column in batch.slice(at, 500).columns)
                heads = encoder.encode(prompts)
                for key, head, ids in zip(keys, heads, encoder.encode(texts), strict=True):
                    packer.add(_Example(key, head + ids + end, len(head) // ID_BYTES))
                most = BUFFERED_SEQUENCES * limits.tokens
                if packer.waiting >= 2 * most or packer.examples >= 2 * BUFFERED_EXAMPLES:
                    packer.fill(min(most, packer.waiting // 2))
                    yield packer.take()
        encoder.forget()
        packer.fill(0)
        yield packer.take()

    return rows.mapInArrow(pack, SCHEMA)


class _Packer:
    """Examples waiting in one task, gathered by their demand, and the pieces placed so far."""

    def __init__(self, limits: Limits, partition: int):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.next_sequence = partition << 32
        self.waiting = self.examples = 0
        self.by_demand: dict[tuple[int, int, int], list[_Example]] = {}
        self.placed: list[tuple] = []

    def add(self, example: _Example) -> None:
        demand = example.demand()
        self.by_demand.setdefault(demand, []).append(example)
        self.waiting += demand[0]
        self.examples += 1

    def fill(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` tokens wait."""
        while self.waiting > keep:
            room = self.limits.copy()
            if self.waiting < room[0]:
                room[0] = 1 << (self.waiting.bit_length() - 1)
            offset = 0
            demands = np.array(list(self.by_demand))
            while room.min() > 0 and self.waiting:
                i, length = self._choose(demands, room)
                if not length:
                    break
                demand = tuple(demands[i].tolist())
                example = self.by_demand[demand].pop()
                if not self.by_demand[demand]:
                    del self.by_demand[demand]
                    demands[i] = 0
                room -= self._place(example, length, offset)
                offset += length
            self.next_sequence += 1

    def _choose(self, demands: np.ndarray, room: np.ndarray) -> tuple[int, int]:
        """The demand to meet next and how many ids of such an example."""
        score = demands @ (room / self.limits**2)
        whole = (demands <= room).all(axis=1) & (demands[:, 0] > 0)
        if room[1] == 1:  # the last segment has to fill the sequence
            whole &= demands[:, 0] == room[0]
        if whole.any():
            i = int(np.argmax(np.where(whole, score, -1.0)))
            return i, int(demands[i, 0])
        i = int(np.argmax(demands[:, 0]))
        tokens, _, loss = demands[i]
        return i, int(min(tokens, room[0], tokens - loss + room[2]))

    def _place(self, example: _Example, length: int, offset: int) -> np.ndarray:
        end = example.start + length
        loss = max(end - max(example.start, example.loss_from), 0)
        ids = example.ids[example.start * ID_BYTES : end * ID_BYTES]
        total = len(example.ids) // ID_BYTES
        self.placed.append((example.key, example.start, length, total, loss, self.next_sequence, offset, ids))
        self.waiting -= length
        self.examples -= 1
        if end < total:  # the rest waits on, for a later sequence
            example.start = end
            self.waiting -= total - end
            self.add(example)
        return np.array([length, 1, loss])

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.placed, strict=True)) or [[]] * 8
        self.placed = []
        names = ["example_id", "start", "length", "example_tokens", "loss_tokens", "sequence_id", "offset"]
        arrays = [pa.array(column, pa.int64()) for column in columns[:-1]]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(columns[-1], pa.binary())], names=[*names, "ids"])
