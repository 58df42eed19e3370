"""Spelling variants: words one edit away from a far more frequent word.

Words within one edit have nearly the same letters, so the squared distance of
their letter counts is at most two.  A product of a block's count matrix with
itself (its Gram matrix) gives all squared distances of the block at once, and
only pairs that pass are compared letter by letter.

One edit leaves either the first or the second half of the shorter word as it
is.  A block therefore holds words of two adjacent lengths that share such a
half, and every pair of near words meets in a block.  Blocks with more letters
than ``BLOCK_LETTERS`` are cut into chunks, and every two chunks are compared in
a task of their own, so a common beginning or ending is never gathered whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.shared_files import stored

#: Maximal runs of these characters are words.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Letters in one chunk of a block, unless a single word has more.
BLOCK_LETTERS = 8192
#: The largest squared distance between the letter counts of two words one edit apart.
MOST_SQUARED = 2

_PAIRS = "word string, near string, near_n long"


def lower_ascii(text: str) -> str:
    """SQL that lower-cases only A-Z in the column ``text``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate({text}, '{upper}', '{upper.lower()}')"


def word_counts(documents: DataFrame, text: str, min_length: int, min_count: int) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs, from ``min_count`` on."""
    words = documents.select(F.expr(lower_ascii(f"`{text}`")).alias("text")).select(
        F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")
    )
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _blocks(words: DataFrame) -> DataFrame:
    """Words dealt out to blocks, one row per two chunks of a block that are to be compared."""
    half = "CAST(base div 2 AS int)"
    parts = (
        words.withColumn("length", F.length("word"))
        .withColumn("base", F.explode(F.expr("array(length - 1, length)")))
        .withColumn("second", F.explode(F.expr("array(false, true)")))
        .withColumn("part", F.expr(f"IF(second, right(word, base - {half}), left(word, {half}))"))
    )
    key = ["base", "second", "part"]
    fits = F.greatest(F.lit(1), F.expr(f"{BLOCK_LETTERS} div (base + 1)"))
    large = parts.groupBy(*key).agg(F.count("*").alias("size")).where(F.col("size") > fits)
    chunked = (
        parts.join(large, key, "left")
        .withColumn("chunks", F.coalesce(F.ceil(F.col("size") / fits), F.lit(1)).cast("int"))
        .withColumn("chunk", F.expr("CAST(pmod(xxhash64(word), chunks) AS int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    )
    tile = [F.least("chunk", "other").alias("left_chunk"), F.greatest("chunk", "other").alias("right_chunk")]
    return (
        chunked.groupBy(*key, *tile)
        .agg(F.collect_list(F.struct("word", "n", "chunk")).alias("members"), F.min("length").alias("shortest"))
        .where("size(members) > 1 AND shortest = base")
        .select("base", "second", (F.col("left_chunk") != F.col("right_chunk")).alias("across"), "members")
    )


def letter_distances(letters: np.ndarray) -> np.ndarray:
    """Squared distances between the letter counts of words, given as rows of code points padded with 0."""
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    places = np.arange(len(letters))[:, None] * len(alphabet) + codes
    counts = np.bincount(places.ravel(), minlength=len(letters) * len(alphabet)).reshape(len(letters), -1).astype(float)
    counts[:, alphabet == 0] = 0
    gram = counts @ counts.T
    squares = gram.diagonal()
    return squares[:, None] + squares[None, :] - 2 * gram


def near_pairs(words: list[str], base: int, second: bool, chunks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of words of ``base`` letters and of words one edit away, with ``base`` or one more letter.

    Words of equal length are paired once.  ``second`` says that the words share
    their second halves; pairs that share the first half too are left to that
    half's block.  With ``chunks`` only words of different chunks are paired.
    """
    lengths = np.fromiter(map(len, words), int, len(words))
    padded = "".join([word.ljust(base + 1, "\0") for word in words])
    letters = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(len(words), base + 1)
    close = letter_distances(letters) <= MOST_SQUARED
    short = lengths == base
    close &= short[:, None] & (~short[None, :] | np.tri(len(words), k=-1, dtype=bool).T)
    if chunks is not None:
        close &= chunks[:, None] != chunks[None, :]
    a, b = np.nonzero(close)
    same = letters[a, :base] == letters[b, :base]
    shifted = letters[a, :base] == letters[b, 1:]
    longer = ~short[b]
    # An inserted letter: equal up to some place, and equal to the next letter from there on.
    equal_before = np.hstack([np.ones((len(a), 1), bool), np.logical_and.accumulate(same, axis=1)])
    equal_after = np.hstack([np.logical_and.accumulate(shifted[:, ::-1], axis=1)[:, ::-1], np.ones((len(a), 1), bool)])
    edited = np.where(longer, (equal_before & equal_after).any(axis=1), (~same).sum(axis=1) == 1)
    if second:
        edited &= ~equal_before[:, base // 2]
    return a[edited], b[edited]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, nears, counts = [], [], []
        for row in batch.to_pylist():
            found = [member["word"] for member in row["members"]]
            chunks = np.array([member["chunk"] for member in row["members"]]) if row["across"] else None
            for a, b in zip(*near_pairs(found, row["base"], row["second"], chunks), strict=True):
                words += found[a], found[b]
                nears += found[b], found[a]
                counts += row["members"][b]["n"], row["members"][a]["n"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(nears, pa.string()), pa.array(counts, pa.int64())],
            ["word", "near", "near_n"],
        )


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each word that differs by one inserted, deleted or replaced letter, and that word's ``n``."""
    return _blocks(words).mapInArrow(_compare, _PAIRS)


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``form`` with the last form that following forms leads to.

    Each step doubles how far a row has followed.  Counts grow from form to form,
    so the chains end.
    """
    links = stored(forms.select("word", "form", F.col("form").alias("root")), "spelling-forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(links.join(further, "root", "left"), "spelling-forms")
        links = followed.select("word", "form", F.coalesce("next", "root").alias("root"))
        if followed.where("next IS NOT NULL").isEmpty():
            return links


def spelling_variants(
    documents: DataFrame, text: str, min_length: int = 6, min_count: int = 5, times: int = 5
) -> DataFrame:
    """Words of ``documents``, grouped under the spelling they are variants of.

    One row per word with at least ``min_length`` letters and ``min_count``
    occurrences: ``word``, ``n`` (occurrences), ``n_near`` (words one edit away),
    ``form`` (the most frequent of them if it occurs at least ``times`` times as
    often, else null; ties go to the first in code-point order), ``form_n`` (how
    often that occurs) and ``root`` (where following forms ends; the word itself
    without a form).

    A null or empty text has no words, repeated rows count as often as they occur,
    and an empty table gives no rows.  Texts may be of any length, and other
    columns of ``documents`` don't matter.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = stored(word_counts(documents, text, min_length, min_count), "word-counts")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best")
    )
    frequent = -F.col("best.less") >= times * F.col("n")
    found = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _with_roots(found.where("form IS NOT NULL")).select("word", "root")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
