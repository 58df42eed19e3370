"""Packing many texts of a few ids, which share sequences in any number."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.llm.packing import Limits, pack_examples
from orderlake.llm.tokens import vocabulary_path


@pytest.mark.parametrize("text", [None, "one two three four five"])
def test_short_texts_fill_their_sequences(spark, text):
    table = spark.range(100_000).select("id", F.lit(text).cast("string").alias("text")).coalesce(1)
    limits = Limits(segments=4096)
    pieces = pack_examples(table, "id", "text", vocabulary_path(), 2, limits=limits).cache()
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.count("*").alias("pieces"))
    ids, padding = sequences.agg(F.sum("filled"), F.sum(F.expr("IF(bit_count(filled) = 1, 0, 4096 - filled)"))).first()
    whole = pieces.groupBy("example_id").agg(F.sum("length").alias("n"), F.max("example_tokens").alias("all"))
    assert whole.where("n = all").count() == 100_000 and padding <= 0.01 * ids


def test_segments_stay_limited(spark):
    table = spark.range(1000).select("id", F.lit(None).cast("string").alias("text"))
    pieces = pack_examples(table, "id", "text", vocabulary_path(), 2, limits=Limits(tokens=64, segments=10))
    assert pieces.groupBy("sequence_id").count().where("count > 10").isEmpty() and pieces.count() == 1000
