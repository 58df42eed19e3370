"""Removing long passages that repeat anywhere in a corpus, exactly to the byte.

Every window of a match's length belongs to one segment: the run of windows that
share the smallest hash among their ``ANCHOR``-byte strings.  Equal windows share
it too, so only segments with the same smallest hash can repeat one another.
Such segments are gathered in bounded shards, and each shard gets a run-length
index: within a run of equal letters of its Burrows-Wheeler transform, a match
with the neighbouring suffix only moves along, so the suffixes sampled at the
ends of runs tell all long matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.shared_files import stored

#: Bytes of a match, and the fewest that the index can look for.
MATCH, SHORTEST_MATCH = 400, 224
#: Repeated passages of more words than this are cut.
MOST_WORDS = 50
#: Bytes that every word counts for at least when passages are looked for, without the space behind it.
WORD_BYTES = 7
#: A passage of ``MATCH`` bytes can begin within a short word, whose letters then don't count.
PASSAGE = MATCH - WORD_BYTES + 1
ANCHOR = 128
#: Window starts in a segment; periodic texts would have longer ones.
SEGMENT_STARTS = 512
#: Bytes of a document that are hashed at once.
CHUNK = 1 << 18
SHARD_BYTES = 2 << 20
#: Segments of one smallest hash that come to more than this are compared window by window instead.
LARGEST_KEY_BYTES = 8 << 20
#: Rows with texts that a task turns into Python objects at once.
ROWS_AT_ONCE = 1000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = 0xD1342543DE82EF95
_UP, _DOWN = _powers(_BASE, CHUNK + MATCH), _powers(pow(_BASE, -1, 1 << 64), CHUNK + MATCH)
_LETTERS = np.random.default_rng(11).integers(0, 2**64 - 1, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(31))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    out, size = values, 1
    while 2 * size <= width:
        out = pick(out[:-size], out[size:])
        size *= 2
    return pick(out[: len(values) - width + 1], out[width - size :]) if size < width else out


def _sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * _UP[: len(data)], dtype=np.uint64)])


def _string_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """The hash of every string of ``width`` bytes."""
    return _mixed((sums[width:] - sums[:-width]) * _DOWN[: len(sums) - width])


def segments(data: np.ndarray, match: int = MATCH) -> tuple[np.ndarray, ...]:
    """Segments of at most ``CHUNK + match - 1`` bytes of a text.

    Returns their starts, lengths, smallest hashes, hashes of their bytes, and
    whether a window may repeat within the segment itself.
    """
    sums = _sums(data)
    hashes = _string_hashes(sums, ANCHOR)
    width = match - ANCHOR + 1
    smallest = _sliding(hashes, width, np.minimum)
    begins = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    sizes = np.diff(begins, append=len(smallest))
    parts = -(-sizes // SEGMENT_STARTS)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(begins, parts) + nth * SEGMENT_STARTS
    lengths = np.diff(starts, append=len(smallest)) + match - 1
    keys = smallest[starts]
    padding = np.zeros(width - 1, np.uint64)
    chosen = hashes[_sliding(np.concatenate([padding, smallest, padding]), width, np.maximum) == hashes]
    values, counts = np.unique(chosen, return_counts=True)
    again = np.isin(keys, values[counts > 1])
    content = _mixed((sums[starts + lengths] - sums[starts]) * _DOWN[starts] + lengths.astype(np.uint64))
    return starts, lengths, keys.view(np.int64), content.view(np.int64), again


def suffix_order(letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, each reaching to its segment's end, and for every position
    the rank of its first 224 bytes.  Equal suffixes come by position."""
    n, at = len(letters), np.arange(len(letters), dtype=np.int32)
    symbols = np.concatenate([letters.astype(np.int16) + 1, np.zeros(7, np.int16)])
    key = np.zeros(n, np.int64)
    for j in range(7):
        key <<= 9
        key |= np.where(at + j < ends, symbols[j : j + n], 0)
    length, named = 7, np.zeros(n, np.int32)
    while True:
        order = np.argsort(key)
        changed = np.diff(key[order], prepend=-1) != 0
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(changed, dtype=np.int32)
        del order, key
        if length <= 224:
            named = rank
        if length >= SEGMENT_STARTS + MATCH or (changed.all() and length >= 224):
            return np.argsort(rank, kind="stable"), named
        later = at + length
        key = rank.astype(np.int64)
        key *= n + 1
        key += np.where(later < ends, rank[np.minimum(later, n - 1)], 0)
        length *= 2


def repeated(parts: list[bytes], match: int = MATCH) -> list[tuple[int, int, int]]:
    """Runs of bytes of ``parts`` that are covered by a string of ``match`` bytes found twice.

    Each run is (part, start, end).
    """
    letters = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(part) for part in parts])
    offsets = np.cumsum(sizes) - sizes
    part = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
    ends = (offsets + sizes).astype(np.int32)[part]
    suffixes, named = suffix_order(letters, ends)
    first = np.zeros(len(letters), bool)
    first[offsets] = True
    transform = np.where(first[suffixes], -1, letters[suffixes - 1].astype(np.int16))
    run_ends = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] < 0))
    p, q = suffixes[run_ends], suffixes[run_ends + 1]
    far = match - 224
    long = np.flatnonzero((ends[p] - p >= match) & (ends[q] - q >= match) & (named[p] == named[q]))
    long = long[named[p[long] + far] == named[q[long] + far]]
    p, q = p[long], q[long]
    lengths = np.full(len(p), match)
    growing = np.arange(len(p))
    while len(growing):
        i, j = p[growing] + lengths[growing], q[growing] + lengths[growing]
        inside = (i < ends[p[growing]]) & (j < ends[q[growing]])
        growing, i, j = growing[inside], i[inside], j[inside]
        growing = growing[letters[i] == letters[j]]
        lengths[growing] += 1
    depth = np.zeros(len(letters) + 1, np.int64)
    for side in (p, q):
        np.add.at(depth, side, 1)
        np.add.at(depth, side + lengths, -1)
    covered = np.cumsum(depth)[:-1] > 0
    begin = np.flatnonzero(covered & (first | ~np.concatenate([[False], covered[:-1]])))
    last = np.flatnonzero(covered & (np.concatenate([first[1:], [True]]) | ~np.concatenate([covered[1:], [False]])))
    at = offsets[part[begin]]
    return list(zip(part[begin].tolist(), (begin - at).tolist(), (last + 1 - at).tolist(), strict=True))


_DOCUMENT = ["doc", "text_key"]
_SPANS = "doc long, text_key long, start long, end long"
_SHORT_WORD = re.compile(rb"(?<!\S)\S{1,%d}(?!\S)" % (WORD_BYTES - 1))


def _padded(text: pa.StringScalar) -> bytes:
    """The bytes of a text with every short word filled up to ``WORD_BYTES``."""
    return _SHORT_WORD.sub(lambda word: word[0].ljust(WORD_BYTES, b"\0"), text.as_buffer().to_pybytes())


def _segment_rows(documents: DataFrame, match: int, pad: bool) -> DataFrame:
    kinds = [pa.int64()] * 6 + [pa.bool_()]
    names = [*_DOCUMENT, "start", "length", "key", "content", "again"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in kinds]
            for doc, text_key, text in zip(*batch.columns, strict=True):
                data = np.frombuffer(_padded(text) if pad else text.as_buffer(), np.uint8)
                for at in range(0, len(data) - match + 1, CHUNK):
                    starts, *rest = segments(data[at : at + CHUNK + match - 1], match)
                    same = [np.full(len(starts), value.as_py()) for value in (doc, text_key)]
                    for column, values in zip(found, [*same, starts + at, *rest], strict=True):
                        column.append(values)
            columns = [pa.array(np.concatenate(c).astype(k.to_pandas_dtype()), k) for c, k in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    long_enough = documents if pad else documents.where(F.octet_length("text") >= match)
    return long_enough.mapInArrow(
        cut, "doc long, text_key long, start long, length long, key long, content long, again boolean"
    )


def _indexed(rows: DataFrame, n_shards: int, match: int) -> DataFrame:
    """Long matches among segments, found in shards that each hold all segments of a key."""

    def index(shard: pa.Table) -> pa.Table:
        runs = repeated(shard["bytes"].to_pylist(), match)
        which = pa.array([part for part, _, _ in runs], pa.int64())
        at = shard["start"].take(which).to_numpy()
        return pa.table(
            [shard["doc"].take(which), shard["text_key"].take(which)]
            + [pa.array(at + np.array([run[side] for run in runs], np.int64)) for side in (1, 2)],
            names=[*_DOCUMENT, "start", "end"],
        )

    shard = F.pmod(F.xxhash64("key"), F.lit(n_shards)).alias("shard")
    return rows.select(shard, *_DOCUMENT, "start", "bytes").groupBy("shard").applyInArrow(index, _SPANS)


def _window_by_window(rows: DataFrame, match: int) -> DataFrame:
    """The same for keys with too many segments for a shard: counts the hashes of their windows."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc, text_key, start, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = _string_hashes(_sums(np.frombuffer(data, np.uint8)), match).view(np.int64)
                same = [pa.array(np.full(len(hashes), value)) for value in (key, doc, text_key)]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(start + np.arange(len(hashes))), pa.array(hashes)],
                    names=["key", *_DOCUMENT, "start", "hash"],
                )

    found = rows.select("key", *_DOCUMENT, "start", "bytes").mapInArrow(
        windows, "key long, doc long, text_key long, start long, hash long"
    )
    found = stored(found, "windows")
    twice = found.groupBy("key", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return found.join(twice, ["key", "hash"]).select(*_DOCUMENT, "start", (F.col("start") + match).alias("end"))


def _bytes(documents: DataFrame, pad: bool) -> DataFrame:
    """The texts as ``data``, padded in the same way as for their segments."""

    def padded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                doc, text_key, text = batch.slice(at, ROWS_AT_ONCE).columns
                data = pa.array(map(_padded, text), pa.binary())
                yield pa.RecordBatch.from_arrays([doc, text_key, data], names=[*_DOCUMENT, "data"])

    if pad:
        return documents.mapInArrow(padded, "doc long, text_key long, data binary")
    return documents.select(*_DOCUMENT, F.encode("text", "UTF-8").alias("data"))


def _with_keys(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``text`` with what tells documents apart: ``doc`` and ``text_key``."""
    return documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    ).select(
        "id", F.coalesce("id", F.lit(0)).alias("doc"), F.xxhash64("text", F.col("id").isNull()).alias("text_key"), "text"
    )


def _repeated_spans(texts: DataFrame, match: int, pad: bool = False) -> DataFrame:
    """Of each text that repeats anything, the spans covered by a string of ``match`` bytes found twice.

    Spans may overlap.  With ``pad`` they are places in the padded text.  Padding is
    part of the steps that read the texts, so that a task never needs two Python
    processes at once.
    """
    texts = texts.select(*_DOCUMENT, "text")
    cut = stored(_segment_rows(texts, match, pad), "segments")
    variants = stored(
        cut.groupBy("key", "content")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct(*_DOCUMENT, "start", "length")).alias("first"),
            F.max("again").alias("again"),
        ),
        "segment-variants",
    )
    whole = cut.join(variants.where("n > 1").select("key", "content"), ["key", "content"]).select(
        *_DOCUMENT, "start", (F.col("start") + F.col("length")).alias("end")
    )
    keys = stored(
        variants.groupBy("key")
        .agg(F.count("*").alias("variants"), F.max("again").alias("again"), F.sum("first.length").alias("size"))
        .where("variants > 1 OR again")
        .select("key", "size"),
        "segment-keys",
    )
    wanted = variants.join(keys, "key").select("key", "size", "first.*")
    pieces = stored(
        _bytes(texts, pad)
        .join(wanted, _DOCUMENT)
        .select("key", "size", *_DOCUMENT, "start", F.expr("substring(data, int(start) + 1, int(length))").alias("bytes")),
        "segment-bytes",
    )
    small = F.col("size") <= LARGEST_KEY_BYTES
    total, largest = keys.agg(F.sum(F.when(small, F.col("size"))), F.max("size")).first()
    spans = whole.unionAll(_indexed(pieces.where(small), (total or 0) // SHARD_BYTES + 1, match))
    if largest and largest > LARGEST_KEY_BYTES:
        spans = spans.unionAll(_window_by_window(pieces.where(~small), match))
    return spans.distinct().groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(documents: DataFrame, id_column: str, text_column: str, match: int = MATCH) -> DataFrame:
    """Remove every byte covered by a string of ``match`` bytes that also starts anywhere else.

    ``match`` is from 224 to 400.

    Returns per row ``id``, ``n_bytes``, ``removed`` (the maximal removed runs as
    byte positions, end exclusive) and ``kept`` (the other bytes, joined).  A
    null text is empty, and shorter texts than a match stay whole.  Matches never
    cross documents.  Repeated rows repeat one another, so both lose their long
    passages; null ids are treated as any other.  An empty table gives no rows.
    """
    if not SHORTEST_MATCH <= match <= MATCH:
        raise ValueError(f"a match has from {SHORTEST_MATCH} to {MATCH} bytes, not {match}")
    texts = _with_keys(documents, id_column, text_column)
    return (
        texts.join(_repeated_spans(texts, match), _DOCUMENT, "left")
        .select("id", "text", "spans.start", "spans.end")
        .mapInArrow(_without_spans, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    )


_RESULT = pa.schema(
    [("id", pa.int64()), ("n_bytes", pa.int64())]
    + [("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]
)


def _runs(starts: list[int] | None, ends: list[int] | None) -> list[dict]:
    """The maximal runs that spans cover."""
    runs: list[dict] = []
    for start, end in sorted(zip(starts or [], ends or [], strict=True)):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(end, runs[-1]["end"])
        else:
            runs.append({"start": start, "end": end})
    return runs


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = []
            for key, text, starts, ends in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns), strict=True):
                data, runs = text.encode(), _runs(starts, ends)
                edges = [0, *(edge for run in runs for edge in (run["start"], run["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append({"id": key, "n_bytes": len(data), "removed": runs, "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, schema=_RESULT)


def _passages(data: bytes, runs: list[dict]) -> list[tuple[int, int]]:
    """Where runs of the padded text lie in ``data``, for those that are long enough to be cut."""
    padding = np.zeros(len(data) + 1, np.int64)
    for word in _SHORT_WORD.finditer(data):
        padding[word.end()] = WORD_BYTES - len(word[0])
    places = np.arange(len(data) + 1) + np.cumsum(padding)
    found = []
    for run in runs:
        start, end = np.searchsorted(places, [run["start"], run["end"]]).tolist()
        parted = sum(re.fullmatch(rb"\S\S", data[max(at - 1, 0) : at + 1]) is not None for at in (start, end))
        if end - start >= PASSAGE or len(data[start:end].split()) - parted > MOST_WORDS:
            found.append((start, end))
    return found


def cut_repeated_passages(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Texts without their passages of over 50 words, or of 400 bytes, that repeat anywhere.

    Returns ``id`` and ``kept`` (the other bytes) for the texts that have such
    passages.  Ids must be unique and not null.  Short words are padded while
    repeats are looked for, so that 51 words are always long enough for a match.
    """
    texts = _with_keys(documents, id_column, text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, kept = [], []
                for key, text, *spans in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns), strict=True):
                    data = text.encode()
                    if passages := _passages(data, _runs(*spans)):
                        edges = [0, *(edge for passage in passages for edge in passage), len(data)]
                        ids.append(key)
                        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(kept, pa.binary())], names=["id", "kept"])

    found = texts.join(_repeated_spans(texts, PASSAGE, pad=True), _DOCUMENT)
    return found.select("id", "text", "spans.start", "spans.end").mapInArrow(cut, "id long, kept binary")
