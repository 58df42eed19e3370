"""Empty tables, nulls, repeated rows and extra columns whose names clash; budgets and languages by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.llm.archives import read_archives, write_archives
from orderlake.llm.language import language_profiles, page_languages
from orderlake.llm.mixing import mix_sources
from orderlake.llm.near_duplicates import near_duplicate_groups
from orderlake.llm.packing import pack_examples
from orderlake.llm.quality import fit_classifier, quality_scores
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.tokens import vocabulary_path
from orderlake.llm.top_k import top_k
from orderlake.llm.toxicity import fit_toxicity, toxicity_scores
from orderlake.llm.vector_duplicates import near_duplicate_vectors



def levels():
    return {"part": F.col("label"), "source": F.col("kept")}


OPERATORS = {
    "packing": lambda t: pack_examples(t, "key", "text", vocabulary_path(), 2),
    "mixing": lambda t: mix_sources(t, "key", "text", levels(), {}),
    "near duplicates": lambda t: near_duplicate_groups(t, "key", "text"),
    "repeats": lambda t: remove_repeats(t, "key", "text"),
    "token files": lambda t: read_token_files(write_token_files(t, "key", "text", vocabulary_path(), 1)),
    "archives": lambda t: read_archives(write_archives(t, "key", "kept", "text")),
    "quality": lambda t: quality_scores(t, "text", fit_classifier(t, "text", "score")),
    "toxicity": lambda t: toxicity_scores(t, "text", fit_toxicity(t, "text", "score")),
    "languages": lambda t: page_languages(t, "key", "kept", "text", language_profiles(t, "text", "label")),
    "vector duplicates": lambda t: near_duplicate_vectors(t, "key", "vector", "label"),
    "top k": lambda t: top_k(t, t, "key", "vector"),
}
SCHEMA = "key long, text string, label string, kept string, id long, score int, vector array<float>"


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_odd_tables(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    long = "word " * 300
    rows = [(1, None, None, None, None, None, None), (1, None, None, None, None, None, None), (2, "", "en", "", 5, 1, [])]
    rows += [(3, long, "en", "a", 5, 0, [1.0, 0.0]), (3, long, "en", "a", 5, 0, [1.0, 0.0]), (None, "x", "x", "x", 1, 1, [0.0, 0.0])]
    found = OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).collect()
    if name not in ("packing", "mixing", "top k"):  # these may give more or fewer rows
        assert len(found) == len(rows)


def test_shortages_go_to_siblings_first(spark):
    sizes = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    rows = [(i, "w", part, source) for (part, source), n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "key long, text string, label string, kept string")
    uses = mix_sources(table, "key", "text", levels(), {}, budget=100, max_epochs=1)
    found = {(r["part"], r["source"]): r["count"] for r in uses.groupBy("part", "source").count().collect()}
    assert found == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    twice = mix_sources(table.where("kept = 'x'"), "key", "text", levels(), {}, budget=15, max_epochs=2)
    assert {r["epoch"]: r["count"] for r in twice.groupBy("epoch").count().collect()} == {1: 10, 2: 5}


def test_text_and_host_name_the_language(spark):
    words = {"en": "the house and the garden with this that ", "de": "das haus und der garten mit nicht eine "}
    known = spark.createDataFrame([(text * 20, language) for language, text in words.items()], "text string, lang string")
    profiles = language_profiles(known, "text", "lang")
    pages = [(i, f"https://h{i % 2}.org/{i}", f"<html><p>{words['de' if i % 2 else 'en'] * 3}</p></html>") for i in range(20)]
    pages.append((99, "https://h1.org/empty", None))
    found = page_languages(spark.createDataFrame(pages, "key long, url string, html string"), "key", "url", "html", profiles)
    assert {r["id"]: r["language"] for r in found.collect()} == {i: "de" if i % 2 else "en" for i in [*range(20), 99]}
