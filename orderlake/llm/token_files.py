"""Token files: every document's ids in document order, compressed by a grammar.

Re-Pair compression: within a shard, frequent pairs of neighbouring symbols are
replaced by new symbols, again and again until no pair saves space.  A shard stores these rules, how many
ids each of them expands to, the remaining symbols and where documents begin,
so a document can be decoded without the rest of its shard.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm import shared_files
from orderlake.llm.tokens import ID_BYTES, shared_encoder
from orderlake.sources.lake import new_work_dir

MAGIC = b"IDGRAM02"
#: Ids in a shard, give or take a document.
SHARD_IDS = 1 << 20
#: Uses from which a rule saves space: it takes 12 bytes, and each use saves a symbol of about 2.
LEAST_COUNT = 8
#: Pairs are counted in 2 to this power of bins at most.
_BIN_BITS = 20
_NULL_KEY = -(1 << 63)


def grammar(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Compress documents of the given ``lengths``, stored one after another in ``ids``.

    Returns the symbols, the number of symbols of each document, the rules as
    rows of two symbols, and the first symbol that stands for a rule.
    """
    symbols = ids.astype(np.int64)
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(lengths) - 1] = True
    first_rule = size = int(symbols.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    # Where pairs begin that may be frequent; the others only become rarer.
    active = ~last
    while len(at := np.flatnonzero(active)):
        bits = min(_BIN_BITS, len(at).bit_length() + 2)
        pairs = symbols[at] << 32
        pairs |= symbols[1:][at]
        bins = pairs * 0x9E3779B97F4A7C1
        bins &= 0xFFFFFFFFFFFF
        bins >>= 48 - bits
        counts = np.bincount(bins, minlength=1 << bits)
        often = (counts >= LEAST_COUNT)[bins]
        active[at] = often
        often = np.flatnonzero(often)
        at, pairs, bins = at[often], pairs[often], bins[often]
        # Of pairs that share a bin, one is replaced now and the others in later rounds.
        owner = np.zeros(1 << bits, np.int64)
        owner[bins] = pairs
        owned = np.flatnonzero(owner[bins] == pairs)
        at, bins = at[owned], bins[owned]
        left = _best(at, (counts << _BIN_BITS | np.arange(1 << bits))[bins])
        bins = bins[left]
        uses = np.bincount(bins, minlength=1 << bits)
        worth = uses[bins] >= LEAST_COUNT
        left, bins = at[left[worth]], bins[worth]
        if not len(left):
            break
        used = np.flatnonzero(uses >= LEAST_COUNT)
        number = np.zeros(1 << bits, np.int64)
        number[used] = np.arange(size, size + len(used))
        rules.append(np.stack([owner[used] >> 32, owner[used] & 0xFFFFFFFF], axis=1))
        size += len(used)
        symbols[left] = number[bins]
        last[left] = last[left + 1]
        active[left] = active[np.maximum(left - 1, 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        keep = np.flatnonzero(keep)
        symbols, last = symbols[keep], last[keep]
        active = active[keep] & ~last
    ends = np.flatnonzero(last)
    return symbols, np.diff(ends, prepend=-1), np.concatenate([*rules, np.empty((0, 2), np.int64)]), first_rule


def _best(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the pairs at ascending positions to replace: of touching ones those of highest rank.

    The choice depends on nearby pairs alone, so copies of a passage are replaced alike.
    """
    if not len(at):
        return at
    apart = np.diff(at) > 1
    peak = np.ones(len(at), bool)
    peak[1:] &= apart | (rank[1:] >= rank[:-1])
    peak[:-1] &= apart | (rank[:-1] >= rank[1:])
    chosen = np.flatnonzero(peak)
    return chosen[_apart(at[chosen])]


def _apart(at: np.ndarray) -> np.ndarray:
    """Which of the ascending positions to take, so that no two touch: every other one of those in a row."""
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    run = np.repeat(at[starts], np.diff(starts, append=len(at)))
    return (at - run) % 2 == 0


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for, replacing rules by their sides until only ids are left."""
    while (compound := symbols >= first_rule).any():
        left = np.arange(len(symbols)) + np.cumsum(compound) - compound
        out = np.empty(len(symbols) + int(compound.sum()), np.int64)
        out[left[~compound]] = symbols[~compound]
        pair = rules[symbols[compound] - first_rule]
        out[left[compound]], out[left[compound] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to; rules only name earlier symbols."""
    lengths = np.zeros(len(rules), np.int64)
    while (open_rules := np.flatnonzero(lengths == 0)).size:
        sides = rules[open_rules] - first_rule
        size = np.where(sides < 0, 1, lengths[np.maximum(sides, 0)])
        lengths[open_rules] = np.where(size.all(axis=1), size.sum(axis=1), 0)
    return lengths


def pack_symbols(symbols: np.ndarray, size: int) -> bytes:
    """Symbols below ``size``: 16 bits of each, then one bitmap for every further bit."""
    high = [np.packbits((symbols >> bit & 1).astype(bool)).tobytes() for bit in range(16, (size - 1).bit_length())]
    return b"".join([(symbols & 0xFFFF).astype("<u2").tobytes(), *high])


def unpack_symbols(data: bytes, n: int, size: int) -> np.ndarray:
    """The ``n`` symbols that :func:`pack_symbols` wrote."""
    symbols, at = np.frombuffer(data, "<u2", n).astype(np.int64), 2 * n
    for bit in range(16, (size - 1).bit_length()):
        plane = np.frombuffer(data, np.uint8, -(-n // 8), at)
        symbols |= np.unpackbits(plane, count=n).astype(np.int64) << bit
        at += len(plane)
    if at != len(data):
        raise ValueError(f"{len(data)} bytes of symbols, {at} expected")
    return symbols


def write_shard(stream, keys: list[int | None], parts: list[bytes]) -> None:
    """Write the documents ``keys`` with their ids ``parts`` as one shard."""
    ids = np.frombuffer(b"".join(parts), "<u4")
    symbols, per_document, rules, first_rule = grammar(ids, np.array([len(p) // ID_BYTES for p in parts]))
    stream.write(MAGIC + struct.pack("<4q", len(keys), len(rules), first_rule, len(symbols)))
    stream.write(np.array([_NULL_KEY if key is None else key for key in keys], "<i8").tobytes())
    stream.write(np.cumsum(per_document).astype("<u4").tobytes())
    stream.write(rules.astype("<u4").tobytes())
    stream.write(expansion_lengths(rules, first_rule).astype("<u4").tobytes())
    stream.write(pack_symbols(symbols, first_rule + len(rules)))


class Shard:
    """A shard read back; ``document`` decodes one document alone."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        n, n_rules, self.first_rule, n_symbols = struct.unpack_from("<4q", data, 8)
        at = 40
        layout = [("<i8", n), ("<u4", n), ("<u4", 2 * n_rules), ("<u4", n_rules)]
        arrays = []
        for kind, count in layout:
            arrays.append(np.frombuffer(data, kind, count, at))
            at += arrays[-1].nbytes
        keys, self.ends, rules, self.lengths = arrays
        self.symbols = unpack_symbols(data[at:], n_symbols, self.first_rule + n_rules)
        self.keys = [None if key == _NULL_KEY else key for key in keys.tolist()]
        self.rules = rules.astype(np.int64).reshape(-1, 2)

    def document(self, i: int) -> np.ndarray:
        begin = int(self.ends[i - 1]) if i else 0
        return expand(self.symbols[begin : self.ends[i]], self.rules, self.first_rule)

    def document_lengths(self) -> np.ndarray:
        """Ids of each document, from the stored expansion lengths."""
        symbols = self.symbols - self.first_rule
        sizes = np.ones(len(symbols), np.int64)
        sizes[symbols >= 0] = self.lengths[symbols[symbols >= 0]]
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[self.ends], prepend=0)

    def documents(self) -> list[bytes]:
        """The ids of every document as little-endian unsigned 32-bit integers."""
        made = expand(np.arange(len(self.rules)) + self.first_rule, self.rules, self.first_rule)
        table = np.concatenate([np.arange(self.first_rule), made]).astype("<u4")
        lengths = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        sizes = lengths[self.symbols]
        shift = (np.cumsum(lengths) - lengths)[self.symbols] - (np.cumsum(sizes) - sizes)
        at = np.repeat(shift, sizes)
        at += np.arange(len(at))
        ids = table[at].tobytes()
        ends = np.cumsum(self.document_lengths()) * ID_BYTES
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def write_token_files(
    documents: DataFrame, id_column: str, text_column: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Encode all texts and write them as shards in ascending id order.

    Returns the manifest, one row per shard: its ``path`` and ``start``, the
    number of ids in all documents before it.  Null and empty texts hold
    ``end_id`` alone, null ids come first, repeated rows are written once each
    and an empty table gives an empty manifest.
    """
    folder = new_work_dir(documents.sparkSession, "token-files")
    end = np.array([end_id], dtype="<u4").tobytes()
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = shared_encoder(tokenizer_path), TaskContext.get().partitionId()
        keys, parts, waiting, before = [], [], 0, 0
        made: list[tuple] = []

        def flush() -> None:
            uri, stream = shared_files.create(folder, ".ids")
            with stream:
                write_shard(stream, keys, parts)
            made.append((partition, uri, before, waiting))

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some, texts = (column.to_pylist() for column in batch.slice(at, 500).columns)
                for key, ids in zip(some, encoder.encode(texts), strict=True):
                    keys.append(key)
                    parts.append(ids + end)
                    waiting += len(parts[-1]) // ID_BYTES
                    if waiting >= SHARD_IDS:
                        flush()
                        keys, parts, waiting, before = [], [], 0, before + waiting
        if keys:
            flush()
        encoder.forget()
        columns = list(zip(*made, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)],
            names=["part", "path", "before", "n_ids"],
        )

    # Range partitions hold ascending ids, so a shard's start is the sum of earlier partitions
    # and of earlier shards of its own.
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    shards = shared_files.stored(
        ordered.mapInArrow(write, "part long, path string, before long, n_ids long"), "token-manifest"
    )
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return shards.join(starts, "part").select("path", (F.col("first") + F.col("before")).alias("start"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the shards in ``manifest``: id, start among all ids, and its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with shared_files.open_input(path) as stream:
                    shard = Shard(stream.read())
                lengths = shard.document_lengths()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.keys, pa.int64()),
                        pa.array(start + np.cumsum(lengths) - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(shard.documents(), pa.binary()),
                    ],
                    names=["id", "start", "n_tokens", "ids"],
                )

    spread = shared_files.one_to_a_task(manifest.select("path", "start"))
    return spread.mapInArrow(read, "id long, start long, n_tokens long, ids binary")
