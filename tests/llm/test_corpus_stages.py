"""The stages of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as stages
from orderlake.llm import repeats

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(start: int, n: int) -> str:
    """Made-up text of ``n`` words that no other start gives."""
    return " ".join(f"w{start}x{i}" for i in range(n))


@pytest.fixture()
def docs(spark):
    texts = [(1, words(1, 100)), (1, words(1, 100)), (2, words(2, 5)), (2, words(2, 5)), (2, words(9, 90))]
    texts += [(None, words(3, 100)), (None, words(3, 100)), (None, words(4, 6)), (None, words(1, 100)), (5, ""), (5, "")]
    return spark.createDataFrame([(key, text, "en", "source1", len(text)) for key, text in texts], SCHEMA)


def rows_of(table) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in table.collect())


def test_one_row_of_each_document_is_left_and_keeps_its_text(spark, docs):
    expected = [(1, words(1, 100)), (2, words(2, 5)), (2, words(9, 90)), (None, words(3, 100)), (None, words(4, 6)), (5, "")]
    kept = stages.keep_one_of_each(spark, docs, FOLDER)
    assert rows_of(kept) == Counter(expected)
    assert rows_of(stages.cut_repeats(spark, kept, FOLDER)) == Counter(expected)


def test_mixing_and_packing_use_every_row_alike(spark, docs):
    assert rows_of(stages.mix(spark, docs, FOLDER)) == rows_of(docs)
    packed = stages.pack(spark, docs, FOLDER).where("start = 0")
    assert Counter(r["doc_id"] for r in packed.collect()) == Counter(r["doc_id"] for r in docs.collect())


def test_good_rows_stay_as_often_as_they_come(spark):
    table = spark.read.parquet(f"{FOLDER}/documents.parquet")
    without_id = table.withColumn("doc_id", F.lit(None).cast("long"))
    good = stages.keep_good(spark, table.unionAll(table).unionAll(without_id), FOLDER)
    found = rows_of(good)
    assert found and good.select(stages.ROW).distinct().count() == good.count()
    texts = Counter(text for (key, text), n in found.items() if key is not None for _ in range(n))
    assert {text: 2 * n for (key, text), n in found.items() if key is None} == dict(texts)


def test_repeated_passages_of_over_fifty_words_are_cut(spark):
    longer, shorter = (" ".join(f"{letter}{i}" for i in range(n)) for letter, n in (("a", 51), ("b", 50)))
    texts = [f"{9 * end} {passage} {9 * end}" for end, passage in zip("pqrs", [longer, longer, shorter, shorter], strict=True)]
    table = spark.createDataFrame([(i, text, "en", "source1", len(text)) for i, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: row["text"].split() for row in stages.cut_repeats(spark, table, FOLDER).collect()}
    expected = [text.replace(f" {longer} ", "").split() for text in texts]
    assert found == dict(enumerate(expected))


def test_texts_are_padded_and_cut_into_segments_by_one_python_process(spark, docs, monkeypatch):
    plans, stored = {}, repeats.stored

    def noted(rows, purpose):
        plans[purpose] = rows._jdf.queryExecution().executedPlan().toString()
        return stored(rows, purpose)

    monkeypatch.setattr(repeats, "stored", noted)
    stages.cut_repeats(spark, docs, FOLDER).collect()
    assert plans["segments"].count("MapInArrow") == 1
