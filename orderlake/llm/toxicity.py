"""A toxicity score for documents by a string-kernel support vector machine over their sentences.

A word is as much like another as it has of its subsequences of three characters, where
each gap lowers what a subsequence counts.  So ``idxiot`` and ``stup1id`` stay close to
the word they hide.  Sentences add up how much their words are like a few landmark words,
which stand in for all others (Nyström's method), and a linear support vector machine
separates toxic sentences from the rest.

Only whole documents have labels.  All sentences of clean ones are clean.  Of toxic ones
those count as toxic that are close to a landmark at first, and then those that the
machine finds toxic, as it learns again from them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.shared_files import stored

#: Length of the common subsequences, and what each character that they span keeps of their weight.
SUBSEQUENCE, DECAY = 3, 0.7
#: Longer words are compared in overlapping pieces of this length.
PIECE = 16
#: Landmarks are beginnings of words of up to this length, so that they meet all forms of a word.
BEGINNING = 5
#: Words after which a sentence ends in any case.
SENTENCE_WORDS = 16
#: Landmark words: the ones most typical of toxic documents, and others.
TYPICAL, OTHERS = 32, 8
#: How much more frequent a typical word is in toxic documents, at least.
LEAST_TIMES = 4
#: Labelled documents that the machine is fitted on at most, and sentences drawn from each.
MAX_FITTED, DRAWN = 4000, 8
#: Words whose weights a task remembers, and characters of a text that it splits at once.
REMEMBERED, SLICE = 200_000, 1 << 20

_SPACED = re.compile(r"(?<!\S)\w(?:\s\w(?!\w)){2,}")
_SIGNS = re.compile(r"[\W_]+")


@cache
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the subsequences of a word of this length lie, and their weights."""
    places = np.array(list(combinations(range(length), SUBSEQUENCE))).reshape(-1, SUBSEQUENCE)
    return places, (DECAY ** (places[:, -1] - places[:, 0] + 1)).astype(np.float32)


def _subsequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All subsequences of words of one length as rows of numbers, and the weight of each column."""
    length = len(words[0])
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), length)
    places, weights = _places(length)
    numbers = np.zeros((len(words), len(places)), np.int64)
    for place in places.T:
        numbers = numbers << 21 | letters[:, place]  # a code point has 21 bits
    return numbers, weights


class Landmarks:
    """Words that others are compared with, as a table of their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        parts = []
        for column, word in enumerate(self.words):
            numbers, weights = _subsequences([word])
            parts.append((numbers[0], np.full(len(weights), column), weights))
        numbers, columns, weights = map(np.concatenate, zip(*parts, strict=True)) if parts else (np.zeros(0, int),) * 3
        self.numbers, rows = np.unique(numbers, return_inverse=True)
        self.weights = np.zeros((len(self.numbers), len(self.words)), np.float32)
        np.add.at(self.weights, (rows, columns), weights)
        self.weights /= np.maximum((self.weights**2).sum(axis=0), 1e-9)

    def likeness(self, words: Sequence[str]) -> np.ndarray:
        """How much of each landmark is in each word: 1 if all of it is, 0 for words of up to two characters.

        The cube keeps words that share a syllable by chance far from each other.
        """
        found = np.zeros((len(words), len(self.words)), np.float32)
        by_length: dict[int, list[int]] = {}
        for place, word in enumerate(words):
            if len(word) >= SUBSEQUENCE and self.words:
                by_length.setdefault(len(word), []).append(place)
        for length, places in by_length.items():
            step = max(200_000 // math.comb(length, SUBSEQUENCE), 1)
            for start in range(0, len(places), step):
                chosen = places[start : start + step]
                numbers, weights = _subsequences([words[place] for place in chosen])
                rows = np.minimum(np.searchsorted(self.numbers, numbers), len(self.numbers) - 1)
                owner, column = np.nonzero(self.numbers[rows] == numbers)
                if len(owner):
                    common = self.weights[rows[owner, column]] * weights[column, None]
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    sums = np.add.reduceat(common, first, axis=0)
                    found[np.array(chosen)[owner[first]]] = np.minimum(sums, 1) ** 3
        return found


def _slices(text: str) -> Iterator[str]:
    """A text in parts of bounded length that end between words, or within a longer word."""
    start = 0
    while start < len(text):
        end = min(start + SLICE, len(text))
        if end < len(text):
            cut = max(text.rfind(" ", start, end), text.rfind("\n", start, end))
            end = cut + 1 if cut > start else end
        yield text[start:end]
        start = end


def split_words(text: str) -> list[str]:
    """Lower-case words with their punctuation; letters that stand apart are one word."""
    return _SPACED.sub(lambda found: "".join(found[0].split()), text.lower()).split()


def bare_word(word: str) -> str:
    """The letters and digits of a word."""
    return word if word.isalnum() else _SIGNS.sub("", word)


def _pieces(word: str) -> list[str]:
    """A word without punctuation, in overlapping pieces where it is long."""
    bare = bare_word(word)
    return [bare[start : start + PIECE] for start in range(0, max(len(bare) - PIECE // 2, 1), PIECE // 2)]


def sentence_starts(words: Sequence[str]) -> np.ndarray:
    """Places of the words that begin a sentence of up to ``SENTENCE_WORDS`` words."""
    starts, last = [0], len(words)
    for place, word in enumerate(words, 1):
        if place < last and (word[-1] in ".!?" or place - starts[-1] == SENTENCE_WORDS):
            starts.append(place)
    return np.array(starts)


@dataclass
class ToxicityModel:
    """Weights of the landmarks, and how a document's worst sentence becomes a probability."""

    landmarks: Landmarks
    weights: np.ndarray
    slope: float = 0.0
    base: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def learn(self, words: Sequence[str]) -> None:
        """Remember the weights of words; a long word counts as its worst piece."""
        pieces, owners = [], []
        for word in words:
            owners.append(len(pieces))
            pieces += _pieces(word)
        if pieces:
            worst = np.maximum.reduceat(self.landmarks.likeness(pieces) @ self.weights, owners)
            self.known.update(zip(words, worst.tolist(), strict=True))

    def worst_sentences(self, texts: Iterable[str | None]) -> np.ndarray:
        """For each text the greatest sum of word weights in a sentence, 0 without words."""
        worst: list[float] = []
        waiting, size = [], 0
        for text in texts:
            worst.append(-math.inf)
            for part in _slices(text or ""):
                waiting.append((len(worst) - 1, split_words(part)))
                size += len(part)
                if size >= SLICE:
                    self._judge(waiting, worst)
                    waiting, size = [], 0
        self._judge(waiting, worst)
        return np.array([0.0 if value == -math.inf else value for value in worst])

    def _judge(self, parts: list[tuple[int, list[str]]], worst: list[float]) -> None:
        """Raise the worst sentences of texts by those in some of their parts."""
        words = set().union(*[words for _, words in parts])
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, words
        self.learn(list(new))
        for place, words in parts:
            if words:
                weights = np.fromiter(map(self.known.__getitem__, words), float, len(words))
                worst[place] = max(worst[place], np.add.reduceat(weights, sentence_starts(words)).max())

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst_sentences(texts) + self.base, -30, 30)))


def _separate(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss.

    The last weight is the constant.  Newton's steps end once the support vectors stay the same.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    sign = np.where(labels == 1, 1.0, -1.0)
    weights, support = np.zeros(rows.shape[1]), np.ones(len(rows), bool)
    for _ in range(30):
        kept = rows[support]
        weights = np.linalg.solve(kept.T @ kept + np.eye(rows.shape[1]), kept.T @ sign[support])
        before, support = support, sign * (rows @ weights) < 1
        if (before == support).all():
            break
    return weights


def _calibrate(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and constant that turn a worst sentence into the probability of label 1 (logistic regression)."""
    rows = np.stack([worst, np.ones(len(worst))], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (labels - chance) - 0.01 * found
        found += np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
    return float(max(found[0], 0)), float(found[1])


def train(landmarks: Landmarks, documents: Sequence[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Fit the machine on documents whose rows are sentences, each its summed likeness to the landmarks."""
    if not landmarks.words or not len(documents):
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicityModel(Landmarks([]), np.zeros(0, np.float32), 0.0, float(np.log(share / (1 - share))))
    values, vectors = np.linalg.eigh(landmarks.likeness(landmarks.words).astype(float))
    root = (vectors / np.sqrt(np.maximum(values, 0.01))) @ vectors.T
    sentences = np.concatenate(documents)
    owners = np.repeat(labels, [len(document) for document in documents])
    clean, suspect = (np.unique(sentences[owners == label], axis=0) for label in (0, 1))
    toxic = suspect[(suspect > 0.5).any(axis=1)]
    for _ in range(6):
        taught = np.repeat([0, 1], [len(clean), len(toxic)])
        *found, constant = _separate(np.concatenate([clean, toxic]) @ root, taught)
        weights = root @ found
        toxic = suspect[suspect @ weights + constant > 0]
    worst = np.array([(d @ weights).max() for d in documents])
    return ToxicityModel(landmarks, weights.astype(np.float32), *_calibrate(worst, labels))


def surrounded_words(text: str | None) -> set[tuple[str, str]]:
    """Beginnings of a text's words, each with the words around it."""
    found = set()
    for part in _slices(text or ""):
        words = ["", *map(bare_word, split_words(part)), ""]
        around = zip(words, words[1:], words[2:], strict=False)
        found |= {(word[:BEGINNING], f"{a} {b}") for a, word, b in around if len(word) >= SUBSEQUENCE}
    return found


def _words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            rows = [{"word": word, "around": around, "label": label} for word, around in surrounded_words(text)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"word": pa.string(), "around": pa.string(), "label": pa.int32()}))


def choose_landmarks(labelled: DataFrame) -> list[str]:
    """The words most typical of texts with label 1, and others by a hash.

    A word counts once for the same words around it, so copies of a text add nothing.
    """
    counts = (
        labelled.mapInArrow(_words_by_label, "word string, around string, label int")
        .distinct()
        .groupBy("word")
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    )
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    times = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1))
    typical = counts.where((F.col("toxic") > 1) & (times >= LEAST_TIMES)).orderBy(F.desc(F.col("toxic") * F.log(times)), "word").limit(TYPICAL)
    others = counts.where(F.col("toxic") + F.col("clean") > 1).orderBy(F.xxhash64("word"), "word").limit(OTHERS)
    return list(dict.fromkeys(row["word"] for part in (typical, others) for row in part.select("word").collect()))


def drawn_sentences(text: str | None, landmarks: Landmarks) -> np.ndarray:
    """Up to ``DRAWN`` sentences of a text as their summed likeness to the landmarks.

    Half are most like any landmark, the others spread evenly over the text.
    """
    drawn = [np.zeros((1, len(landmarks.words)), np.float32)]
    for part in _slices(text or ""):
        words = split_words(part)
        if words:
            places = {word: place for place, word in enumerate(dict.fromkeys(words))}
            owners, pieces = [], []
            for word in places:
                owners.append(len(pieces))
                pieces += _pieces(word)
            alike = np.maximum.reduceat(landmarks.likeness(pieces), owners, axis=0)
            rows = np.add.reduceat(alike[[places[word] for word in words]], sentence_starts(words), axis=0)
            drawn = drawn + [rows] if drawn[0].any() or len(drawn) > 1 else [rows]
        rows = np.concatenate(drawn)
        if len(rows) > DRAWN:
            closest = np.argsort(-rows.max(axis=1), kind="stable")
            spread = closest[DRAWN // 2 :][np.linspace(0, len(rows) - DRAWN // 2 - 1, DRAWN - DRAWN // 2).astype(int)]
            rows = rows[np.concatenate([closest[: DRAWN // 2], spread])]
        drawn = [rows]
    return np.concatenate(drawn)


def fit_toxicity(labelled: DataFrame, text_column: str, label_column: str, max_rows: int = MAX_FITTED) -> ToxicityModel:
    """Fit on at most ``max_rows`` rows with a label of 0 or 1, drawn by a hash of their text.

    Only the landmarks and up to ``DRAWN`` sentences of each row, as numbers, reach the
    driver.  Rows with a null label count for nothing.  Without any label, every text
    scores one half; with a single one, all texts score alike.
    """
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(
        F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("int").alias("label")
    )
    drawn = stored(rows.orderBy(F.xxhash64("text"), "label").limit(max_rows).repartition(64, "text"), "labelled-texts")
    landmarks = Landmarks(choose_landmarks(drawn))

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [drawn_sentences(text, landmarks).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch["label"]], ["sentences", "label"])

    taught = drawn.mapInArrow(sentences, "sentences binary, label int").orderBy("sentences", "label").collect()
    documents = [np.frombuffer(row["sentences"], np.float32).reshape(-1, max(len(landmarks.words), 1)) for row in taught]
    return train(landmarks, documents, np.array([row["label"] for row in taught], float))


def toxicity_scores(documents: DataFrame, text_column: str, model: ToxicityModel) -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1, higher where label 1 is likelier.

    Whole texts are read, in parts of about a million characters, so a very long one needs
    little more memory than itself.  Null and empty texts score as a sentence like no
    landmark, repeated rows score the same, and an empty table gives no rows.  A column
    that is already named ``score`` is replaced.
    """
    kept = documents.drop("score").withColumn("score", F.lit(0.0))
    at = kept.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text.as_py() for text in batch.column(at))
            yield batch.set_column(batch.num_columns - 1, "score", pa.array(scores, pa.float64()))

    return kept.mapInArrow(score, kept.schema)
