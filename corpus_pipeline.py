"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so a later stage never repeats its work.
Document ids may be null or repeat, so stages tell rows apart by a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.mixing import mix_sources
from orderlake.llm.near_duplicates import near_duplicate_groups
from orderlake.llm.repeats import cut_repeated_passages
from orderlake.llm.shared_files import stored


#: A number that no other row has; the first stage adds it and the others pass it on.
ROW = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with row keys, stored where they are new so that they stay the same."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-rows")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    good = queries.scored(docs, labels).where(F.col("score") >= queries.LEAST_QUALITY).select(docs.columns)
    return good if ROW in docs.columns else good.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest document id of every group of near-duplicates.

    Repeated rows are near-duplicates too, with or without an id.  Texts without a
    word are alike if their ids are.
    """
    docs = keyed(docs)
    groups = near_duplicate_groups(docs, ROW, "text").withColumnRenamed("id", ROW)
    alike = F.col("n_shingles").eqNullSafe(0) & F.col("doc_id").isNotNull()
    first = (
        docs.select(ROW, "doc_id")
        .join(groups, ROW)
        .groupBy(F.when(~alike, F.col("component_id")), F.when(alike, F.col("doc_id")))
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    )
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or 400 bytes, that repeat, and drop documents of which nothing else is left.

    A character that a cut goes through is left out whole.
    """
    docs = keyed(docs)
    cut = cut_repeated_passages(docs, ROW, "text")
    rest = F.replace(F.expr("make_valid_utf8(CAST(kept AS string))"), F.lit("�"), F.lit(""))
    changed = cut.select(F.col("id").alias(ROW), rest.alias("rest"))
    texts = docs.join(changed, ROW, "left").where("rest IS NULL OR trim(rest) <> ''")
    texts = texts.withColumn("text", F.coalesce("rest", "text")).withColumn(
        "n_chars", F.when(F.col("rest").isNull(), F.col("n_chars")).otherwise(F.length("rest").cast("long"))
    )
    return texts.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that domains, languages and sources get their shares."""
    docs = keyed(docs)
    uses = mix_sources(docs, ROW, "text", queries.source_tree(), queries.MIX_WEIGHTS, max_epochs=2)
    return docs.join(uses.select(F.col("id").alias(ROW)), ROW).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return queries.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
