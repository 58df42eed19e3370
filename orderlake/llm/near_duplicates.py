"""Near-duplicate documents by b-bit MinHash over word shingles.

A document's set holds its distinct five-word shingles.  Minima under many hash
functions are cut into bands; documents that agree on a band are candidates.
Only the low bits of the minima are kept, and counting equal ones estimates a
candidate's similarity, which the full sets then confirm.

Copies of one text are often near it without being near each other.  So most links
are found by comparing each bucket with one of its documents, and the documents that
these leave apart are compared with the rest inside tasks, where only pairs that a
closer estimate finds likely become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.shared_files import stored
from orderlake.operators.lookup import mostly_wanted

WORDS = 5
#: Links need a similarity of this many hundredths or more.
PERCENT = 75
BANDS, ROWS = 32, 4
BITS = 2
#: Candidates with a lower estimate are dropped: five standard errors below the similarity asked for.
LEAST_ESTIMATE = 0.5
#: The smallest hashes kept of each set for the closer estimate, and the least such estimate, five standard errors down.
SAMPLED, LEAST_SAMPLED = 512, 0.65
#: Documents of a bucket that one task compares with as many others at most.
CHUNK = 1024
#: Characters of texts whose shingles a task keeps while it confirms pairs.
MOST_KEPT = 4_000_000
#: Rows that a task turns into Python objects at once.
ROWS_AT_ONCE = 500
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _odd_numbers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)


_PLACES = _odd_numbers(WORDS, 1)
_FACTORS, _SHIFTS = _odd_numbers(BANDS * ROWS, 2), _odd_numbers(BANDS * ROWS, 3)
_ROW_FACTORS, _BAND_SHIFTS = _odd_numbers(ROWS, 4), _odd_numbers(BANDS, 5)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class ShingleHasher:
    """Hashes texts to the sorted 64-bit hashes of their distinct shingles."""

    class _Words(dict):
        def __missing__(self, word: bytes) -> int:
            self[word] = found = xxhash.xxh3_64_intdigest(word)
            return found

    def __init__(self, max_cached: int = 100_000):
        self.hashes, self.max_cached = self._Words(), max_cached

    def __call__(self, text: str | None) -> np.ndarray:
        """Words are runs without white space, A-Z in lower case; fewer than five make one shingle."""
        words = (text or "").encode().lower().split()
        if len(self.hashes) > self.max_cached:
            self.hashes.clear()
        codes = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        size = min(WORDS, len(words))
        if not size:
            return codes
        n = len(words) - size + 1
        total = np.full(n, size, np.uint64)
        for j in range(size):
            total += codes[j : j + n] * _PLACES[j]
        return np.unique(_mixed(total))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function."""
    out = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        out = np.minimum(out, (shingles[at : at + 1024, None] * _FACTORS + _SHIFTS).min(axis=0))
    return out


def low_bits(smallest: np.ndarray) -> np.ndarray:
    """The low bits of the minima, packed into 64-bit integers."""
    per_word = 64 // BITS
    places = (np.arange(per_word) * BITS).astype(np.uint64)
    kept = _mixed(smallest) & np.uint64((1 << BITS) - 1)
    return (kept.reshape(-1, per_word) << places).sum(axis=1, dtype=np.uint64).view(np.int64)


def band_keys(smallest: np.ndarray) -> np.ndarray:
    rows = _mixed(smallest).reshape(BANDS, ROWS)
    return _mixed((rows * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_SHIFTS).view(np.int64)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from two packed signatures, corrected for bits that are equal by chance."""
    n_words, functions = BANDS * ROWS * BITS // 64, BANDS * ROWS
    low = int("01" * (64 // BITS), 2)  # one place for each minimum, as BITS is 2
    differ = " + ".join(
        f"bit_count((({a}[{i}] ^ {b}[{i}]) | shiftrightunsigned({a}[{i}] ^ {b}[{i}], 1)) & {low}L)"
        for i in range(n_words)
    )
    chance = 0.5**BITS
    return F.expr(f"(1 - ({differ}) / {functions}D - {chance}D) / (1 - {chance}D)")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what is made of them takes little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _sketches(documents: DataFrame) -> DataFrame:
    schema = pa.schema(
        [("id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary())]
        + [("signature", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())]
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in _slices(batches):
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = hasher(text.as_py())
                row = {"id": key, "n_shingles": len(found)}
                if len(found):
                    smallest = minima(found)
                    row["set_key"] = xxhash.xxh3_128_digest(found.tobytes())
                    row["signature"], row["bands"] = low_bits(smallest), band_keys(smallest)
                    sample = (found[:SAMPLED] >> np.uint64(32)).astype("<u4")  # sorted, so the smallest come first
                    row["sketch"] = row["signature"].tobytes() + row["bands"].tobytes() + sample.tobytes()
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return documents.mapInArrow(
        sketch, "id long, n_shingles long, set_key binary, signature array<long>, bands array<long>, sketch binary"
    )


class _Bucket:
    """Sketches of documents that agree on a band."""

    def __init__(self, sketches: list[bytes]):
        signature = BANDS * ROWS * BITS // 8
        head = np.array([np.frombuffer(sketch, np.uint64, signature // 8 + BANDS) for sketch in sketches])
        self.signatures, self.bands = head[:, : signature // 8], head[:, signature // 8 :].view(np.int64)
        samples = [np.frombuffer(sketch, "<u4", offset=signature + 8 * BANDS) for sketch in sketches]
        self.sizes = np.array([len(sample) for sample in samples])
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.codes = np.unique(np.concatenate(samples), return_inverse=True)
        self.marked = np.zeros(len(values) + 1, bool)
        #: Up to which value a sample holds all of its set.
        last = self.codes[self.starts + self.sizes - 1]
        self.complete = np.where(self.sizes < SAMPLED, len(values), last)

    def likely(self, i: int, others: np.ndarray, band: int) -> np.ndarray:
        """Which of ``others`` may be linked with document ``i``, and agree with it on no band before this one."""
        differ = self.signatures[others] ^ self.signatures[i]
        low = np.uint64(int("01" * (64 // BITS), 2))
        differ = np.bitwise_count((differ | differ >> np.uint64(1)) & low).sum(axis=1)
        chance = 0.5**BITS
        others = others[(1 - differ / (BANDS * ROWS) - chance) / (1 - chance) >= LEAST_ESTIMATE]
        equal = self.bands[others] == self.bands[i]
        others = others[self.bands[i][equal.argmax(axis=1)] == band]
        if not len(others):
            return others
        own = self.codes[self.starts[i] : self.starts[i] + self.sizes[i]]
        upto = np.minimum(self.complete[others], self.complete[i])
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        codes = self.codes[np.arange(ends[-1]) + np.repeat(self.starts[others] - ends + sizes, sizes)]
        within = codes <= np.repeat(upto, sizes)
        self.marked[own] = True
        shared = np.add.reduceat(within & self.marked[codes], ends - sizes, dtype=np.int64)
        self.marked[own] = False
        both = np.add.reduceat(within, ends - sizes, dtype=np.int64) + np.searchsorted(own, upto, "right") - shared
        return others[shared >= LEAST_SAMPLED * both]


def _compare_bucket(members: pa.Table) -> pa.Table:
    """Likely pairs of different components among the documents of one bucket, or of two chunks of it."""
    ids, components, chunks, band = (members[name].to_numpy() for name in ("id", "component", "chunk", "band"))
    across, outside = members["across"][0].as_py(), members["outside"].to_numpy()
    bucket = _Bucket(members["sketch"].to_pylist())
    pairs = [np.zeros((0, 2), np.int64)]
    for i in np.flatnonzero(outside):
        wanted = (components != components[i]) & (~outside | (np.arange(len(ids)) > i))
        if across:
            wanted &= chunks != chunks[i]
        found = ids[bucket.likely(i, np.flatnonzero(wanted), band[0])]
        pairs.append(np.stack([np.minimum(found, ids[i]), np.maximum(found, ids[i])], axis=1))
    a, b = np.concatenate(pairs).T
    return pa.table({"a": a, "b": b})


def _apart(members: DataFrame, representatives: DataFrame, found: DataFrame) -> DataFrame:
    """Likely pairs of one bucket and two components, neither of them the bucket's first document."""
    placed = stored(
        members.join(found, "id", "left").select(
            "band", "first", "id", F.coalesce("component_id", "id").alias("component")
        ),
        "placed",
    )
    firsts = placed.where("id = first").select("band", F.col("component").alias("first_component")).distinct()
    flagged = placed.where("id <> first").join(firsts, "band").withColumn("outside", F.expr("component <> first_component"))
    open_buckets = flagged.groupBy("band").agg(F.count("*").alias("size"), F.max("outside").alias("any")).where("any AND size > 1")
    chunked = (
        flagged.join(open_buckets, "band")
        .withColumn("chunks", F.ceil(F.col("size") / CHUNK).cast("int"))
        .withColumn("chunk", F.expr("CAST(pmod(xxhash64(id), chunks) AS int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    )
    tiles = (
        chunked.join(representatives.select("id", "sketch"), "id")
        .withColumn("left_chunk", F.least("chunk", "other"))
        .withColumn("right_chunk", F.greatest("chunk", "other"))
        .withColumn("across", F.expr("left_chunk <> right_chunk"))
        .select("band", "left_chunk", "right_chunk", "across", "id", "component", "outside", "chunk", "sketch")
    )
    found = tiles.groupBy("band", "left_chunk", "right_chunk").applyInArrow(_compare_bucket, "a long, b long")
    return found.distinct()


def _confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("id")).unionAll(pairs.select(F.col("b").alias("id"))).distinct()
    texts = stored(mostly_wanted(documents, wanted, "id").join(wanted, "id"), "candidate-texts")
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sets, kept = ShingleHasher(), {}, 0

        def shingles(text: str) -> np.ndarray:
            nonlocal kept
            if text not in sets:
                if kept > MOST_KEPT:
                    sets.clear()
                    kept = 0
                sets[text] = hasher(text)
                kept += len(text)
            return sets[text]

        for batch in _slices(batches):
            similar = []
            for text_a, text_b in zip(batch.column(2), batch.column(3), strict=True):
                left, right = shingles(text_a.as_py() or ""), shingles(text_b.as_py() or "")
                shared = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(shared > 0 and 100 * shared >= PERCENT * (len(left) + len(right) - shared))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def near_duplicate_groups(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Group documents whose shingle sets share 75 hundredths or more of their union.

    Returns per row ``id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over such links) and ``kept`` (whether that is the row's own id).
    Texts that are null or hold no word link with nothing.  Rows that repeat an
    id count as one document with the links of all its texts; a null id links
    with nothing and is kept.  An empty table gives no rows.

    Documents with equal sets are one class.  In each band's bucket, every class
    is compared with the smallest one; classes that are still in another
    component than that one are then compared with the rest of the bucket, in
    blocks.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    )
    sketches = stored(_sketches(texts), "sketches")
    classes = stored(
        sketches.where("set_key IS NOT NULL AND id IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("class_id")),
        "classes",
    )
    representatives = sketches.join(classes, (F.col("id") == F.col("class_id")) & sketches.set_key.eqNullSafe(classes.set_key), "left_semi")
    members = stored(
        representatives.select("id", "signature", F.explode("bands").alias("band")), "bands"
    )
    shared = members.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")

    likely = estimated_similarity("signature", "other") >= LEAST_ESTIMATE
    signatures = representatives.select(F.col("id").alias("a"), F.col("signature").alias("other"))
    with_first = (
        members.join(shared, "band")
        .where("id <> first")
        .groupBy(F.col("first").alias("a"), F.col("id").alias("b"))
        .agg(F.first("signature").alias("signature"))
    )
    pairs = stored(with_first.join(signatures, "a").where(likely).select("a", "b").distinct(), "pairs")
    links = stored(_confirmed(pairs, texts), "confirmed")

    found = connected_components(links)
    larger = members.join(shared.where("size > 2"), "band").select("band", "first", "id")
    more = stored(_apart(larger, representatives, found), "pairs")
    if not more.isEmpty():
        known = found.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
        found = connected_components(known.unionAll(_confirmed(more, texts)))

    by_class = sketches.select("id", "n_shingles", "set_key").join(classes, "set_key", "left")
    return (
        by_class.join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("id", "n_shingles", F.coalesce("component_id", "class_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )
