"""Finding the rows of a large table that a few keys name, without shuffling all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bitmap that leaves out other rows before they are shuffled.
FILTER_WORDS = 1 << 20


def mostly_wanted(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among those of ``wanted``, and a few others; keys are looked up in a bitmap of bounded size.

    So most rows that no key names aren't shuffled by the join that follows.  Where too
    many keys are wanted for the bitmap, more of the others stay, and nothing else changes.
    """
    place = f"pmod(xxhash64(`{key}`), {FILTER_WORDS * 64})"
    word, bit = F.expr(f"{place} div 64").alias("_word"), F.expr(f"shiftleft(1L, CAST({place} % 64 AS int))").alias("_bit")
    bitmap = wanted.select(word, bit).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))  # FILTER_WORDS rows at most
    return rows.select("*", word, bit).join(F.broadcast(bitmap), "_word").where("_bits & _bit <> 0").select(rows.columns)
