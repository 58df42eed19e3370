"""A quality score for documents by attention over their passages.

A document is a bag of passages of which only the whole has a label.  Every
passage is encoded, gated attention learns how much each one counts, and the
weighted sum of the passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 600
#: Buckets that a passage's three-byte strings are counted in.
FEATURES = 1024
HIDDEN, GATES = 24, 12
#: Passages that are held at a time when texts are scored.
BLOCK = 1000
EPOCHS, BATCH, RATE = 25, 64, 0.004
#: Labelled documents that the classifier is fitted on at most.
MAX_FITTED = 4000


def passage_blocks(text: str | None) -> Iterator[np.ndarray]:
    """A text's passages as square roots of their shares of hashed three-byte strings, some at a time."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    n = len(data) - 2
    if n < 1:
        yield np.zeros((1, FEATURES), np.float32)
        return
    passages = max((n + PASSAGE_BYTES // 2) // PASSAGE_BYTES, 1)  # a short rest joins the last passage
    for first in range(0, passages, BLOCK):
        size = min(BLOCK, passages - first)
        end = n if first + size == passages else (first + size) * PASSAGE_BYTES
        part = data[first * PASSAGE_BYTES : end + 2].astype(np.uint32)
        hashed = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA6B + part[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F) >> 22
        passage = np.minimum(np.arange(len(hashed)) // PASSAGE_BYTES, size - 1)
        counts = np.bincount(passage * FEATURES + hashed, minlength=size * FEATURES)
        counts = counts.reshape(-1, FEATURES).astype(np.float32)
        yield np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def encode(text: str | None) -> np.ndarray:
    """All passages of a text at once."""
    return np.concatenate(list(passage_blocks(text)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights by name: encoder, attention gates, and the score of the weighted passages."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 5) -> AttentionModel:
        draw = np.random.default_rng(seed).normal
        shapes = {"encode": (FEATURES, HIDDEN), "tanh": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "score": (HIDDEN,)}
        weights = {name: draw(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
        weights["encode"] *= 8  # features are small: their squares sum to one
        return cls(weights | {"encode0": np.zeros(HIDDEN, np.float32), "score0": np.zeros(1, np.float32)})

    def attend(self, passages: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each passage's encoding, the two sides of its gate, and its weight before division by their sum."""
        w = self.weights
        hidden = np.tanh(passages @ w["encode"] + w["encode0"])
        side, gate = np.tanh(hidden @ w["tanh"]), _sigmoid(hidden @ w["gate"])
        return hidden, side, gate, np.exp(np.clip((side * gate) @ w["attend"], -30, 30))

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The score of each text; passages of all texts are weighed and added up block by block."""
        sums: list[np.ndarray] = []
        held: list[np.ndarray] = []
        owners: list[int] = []

        def add_up() -> None:
            hidden, _, _, weight = self.attend(np.concatenate(held))
            starts = np.cumsum([0, *map(len, held[:-1])])
            parts = np.add.reduceat(np.column_stack([hidden, np.ones_like(weight)]) * weight[:, None], starts, axis=0)
            for owner, part in zip(owners, parts, strict=True):
                sums[owner] += part
            held.clear()
            owners.clear()

        waiting = 0
        for number, text in enumerate(texts):
            sums.append(np.zeros(HIDDEN + 1))
            for block in passage_blocks(text):
                held.append(block)
                owners.append(number)
                waiting += len(block)
                if waiting >= BLOCK:
                    add_up()
                    waiting = 0
        if held:
            add_up()
        whole = np.array(sums).reshape(-1, HIDDEN + 1)
        return _sigmoid(whole[:, :-1] / whole[:, -1:] @ self.weights["score"] + self.weights["score0"])

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of documents whose passages begin at ``starts``, and what training needs."""
        w = self.weights
        hidden, side, gate, weight = self.attend(passages)
        sizes = np.diff(starts, append=len(passages))
        weight = weight / np.repeat(np.add.reduceat(weight, starts), sizes)
        whole = np.add.reduceat(hidden * weight[:, None], starts, axis=0)
        return _sigmoid(whole @ w["score"] + w["score0"]), whole, hidden, side, gate, weight, sizes

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        scores, whole, hidden, side, gate, weight, sizes = self.forward(passages, starts)
        error = (scores - labels) / len(labels)
        back = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        gain = (hidden * back).sum(axis=1)
        attention = weight * (gain - np.repeat(np.add.reduceat(weight * gain, starts), sizes))
        both = attention[:, None] * w["attend"]
        side_back, gate_back = both * gate * (1 - side**2), both * side * gate * (1 - gate)
        hidden_back = weight[:, None] * back + side_back @ w["tanh"].T + gate_back @ w["gate"].T
        hidden_back *= 1 - hidden**2
        return {
            "encode": passages.T @ hidden_back,
            "encode0": hidden_back.sum(axis=0),
            "tanh": hidden.T @ side_back,
            "gate": hidden.T @ gate_back,
            "attend": (side * gate).T @ attention,
            "score": whole.T @ error,
            "score0": error.sum(keepdims=True),
        }


def fit(texts: list[str | None], labels: list[int]) -> AttentionModel:
    """Fit the classifier on labelled texts, by Adam."""
    model = AttentionModel.fresh()
    documents = [encode(text) for text in texts]
    target = np.array(labels, np.float32)
    order = np.random.default_rng(7)
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in model.weights.items()}
    step = 0
    for epoch in range(EPOCHS):
        shuffled = order.permutation(len(documents))
        for at in range(0, len(shuffled), BATCH):
            chosen = shuffled[at : at + BATCH]
            sizes = np.array([len(documents[i]) for i in chosen])
            found = model.gradients(np.concatenate([documents[i] for i in chosen]), np.cumsum(sizes) - sizes, target[chosen])
            step += 1
            for name, gradient in found.items():
                mean, square = moments[name]
                gradient = gradient + 1e-5 * model.weights[name]
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                size = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                model.weights[name] -= (size * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return model


def fit_classifier(labelled: DataFrame, text_column: str, label_column: str, max_rows: int = MAX_FITTED) -> AttentionModel:
    """Fit on at most ``max_rows`` rows with a label of 0 or 1, drawn by a hash of their text.

    Rows with a null label count for nothing.  Without any row, every text scores one half.
    """
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(
        F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("int").alias("label")
    )
    drawn = rows.orderBy(F.xxhash64("text"), "label").limit(max_rows).collect()
    model = fit([row["text"] for row in drawn], [row["label"] for row in drawn])
    if not drawn:
        model.weights["score"] *= 0
    return model


def quality_scores(documents: DataFrame, text_column: str, model: AttentionModel) -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1, higher where label 1 is likelier.

    Null and empty texts are scored as one empty passage; repeated rows get the
    same score.  Beside a text itself, memory doesn't grow with its length.  A column that is already named ``score`` is replaced.
    """
    kept = documents.drop("score").withColumn("score", F.lit(0.0))
    at = kept.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text.as_py() for text in batch.column(at))
            yield batch.set_column(batch.num_columns - 1, "score", pa.array(scores, pa.float64()))

    return kept.mapInArrow(score, kept.schema)
