"""Spelling variants against a plain comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from orderlake.llm import spelling
from orderlake.llm.spelling import spelling_variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    forms = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), words.get(form)))
    return rows


def found(spark, texts, **options) -> list[tuple]:
    table = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n long, word string")
    return [tuple(r[c] for c in COLUMNS) for r in spelling_variants(table, "text", **options).collect()]


@pytest.mark.parametrize("block_letters", [8192, 30])
def test_equals_a_comparison_of_every_two_words(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    draw = random.Random(3)
    words = ["".join(draw.choices("abÉé", k=draw.randint(5, 9))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) ** 1.5 for i in range(150)], k=400)) for _ in range(20)]
    texts += [None, "", "aaaaaa " * 7000, "aaaaaaa1aaaaaaa " * 5, "Baaaaa-BAAAAA_" * 4]
    texts += ["cccccc " * 625, "ccccccd " * 125, "cccccdd " * 25]  # a variant of a variant
    rows = found(spark, texts)
    assert len(rows) > 60 and any(r[1] and r[1] != r[2] for r in rows)
    assert len(rows) == len(set(rows)) and set(rows) == plain_variants(texts)


def test_ties_and_thresholds(spark):
    rows = found(spark, ["colour " * 25, "colours " * 25, "colouri " * 5 + "house " * 99, "collour " * 4])
    assert set(rows) == {
        ("colour", None, "colour", 25, 2, None),
        ("colours", None, "colours", 25, 2, None),
        ("colouri", "colour", "colour", 5, 2, 25),
    }


def test_nothing_to_group(spark):
    assert found(spark, []) == [] and found(spark, [None, "", "a b"]) == []
    long = "ab" * 60_000
    assert set(found(spark, [f"{long} {long}x"] * 5)) == {(w, None, w, 5, 1, None) for w in (long, f"{long}x")}
    with pytest.raises(ValueError, match="twice"):
        found(spark, [], times=1)
