"""The string kernel against all subsequences one by one, and toxic texts that hide their words; all texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.toxicity import DECAY, Landmarks, fit_toxicity, sentence_starts, split_words, toxicity_scores


def plain_subsequences(word: str) -> Counter:
    found = Counter()
    for a, b, c in combinations(range(len(word)), 3):
        found[word[a] + word[b] + word[c]] += DECAY ** (c - a + 1)
    return found


def test_likeness_equals_the_sum_over_all_subsequences():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcé", k=draw.randint(0, 9))) for _ in range(200)]
    landmarks = ["abcab", "éab", "caaac"]
    found = Landmarks(landmarks).likeness(words)
    for word, row in zip(words, found, strict=True):
        for landmark, value in zip(landmarks, row, strict=True):
            own, other = plain_subsequences(landmark), plain_subsequences(word)
            share = sum(weight * other[key] for key, weight in own.items()) / sum(weight**2 for weight in own.values())
            assert value == pytest.approx(min(share, 1) ** 3, abs=1e-5)


def test_sentences():
    assert split_words("You  F O O L! Be I a.") == ["you", "fool!", "be", "i", "a."]
    assert list(sentence_starts(["a", "b.", "c", "d!"])) == [0, 2]
    assert list(sentence_starts(["a"] * 33)) == [0, 16, 32]


def texts(draw: random.Random, n: int) -> list[tuple[int, str]]:
    """Sentences of random words; every fourth text has a made-up insult in one of them."""
    syllables = ["ba", "ne", "tor", "lim", "ves", "ka", "dun", "fi"]
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(60)]
        if i % 4 == 0:
            words[draw.randrange(60)] = draw.choice(["grozzle", "yuckpot"])
        rows.append((int(i % 4 == 0), " ".join(words[:30]) + ". " + " ".join(words[30:]) + "."))
    return rows


def test_hidden_insults_are_found(spark):
    taught = spark.createDataFrame(texts(random.Random(2), 400), "toxic int, text string")
    model = fit_toxicity(taught, "text", "toxic")
    hidden = ["ba ne g r o z z l e ka.", "ba yuck-pot!", "ne tor grozxzle tor", "Yuck9pot " * 3, "ba " * 400_000 + "grozzle"]
    clean = ["ba ne tor lim ves.", "", None, "x" * 300_000, "ne " * 400_000]
    scores = toxicity_scores(spark.createDataFrame([(t,) for t in hidden + clean], "text string"), "text", model)
    found = [row.score for row in scores.collect()]
    assert min(found[:5]) >= 0.3 > max(found[5:])


def test_labels_of_one_kind_or_none(spark):
    for rows, expected in (([], (0.5, 0.5)), ([(1, "bad words here")] * 3, (0.5, 1)), ([(0, "good words here")] * 3, (0, 0.5))):
        model = fit_toxicity(spark.createDataFrame(rows, "toxic int, text string"), "text", "toxic")
        assert all(expected[0] <= score <= expected[1] for score in model.scores(["bad words", None]))


def test_scores_find_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.document_toxicity(spark, folder).collect()
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3) for row in rows)
    assert all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in rows)
    tested = [(row["predicted"], labels[row["doc_id"]]) for row in rows if row["held_out"] and row["doc_id"] in labels]
    caught = np.mean([predicted for predicted, label in tested if label == 1])
    spared = np.mean([1 - predicted for predicted, label in tested if label == 0])
    print("caught", caught, "spared", spared)
    assert caught >= 0.7 and spared >= 0.9
