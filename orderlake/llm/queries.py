"""The training-data operators applied to a folder of Parquet tables.

Each function takes (spark, folder) and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.archives import read_archives, write_archives
from orderlake.llm.language import language_profiles, page_languages
from orderlake.llm.mixing import mix_sources
from orderlake.llm.near_duplicates import near_duplicate_groups
from orderlake.llm.packing import Limits, pack_examples
from orderlake.llm.quality import MAX_FITTED, fit_classifier, quality_scores
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.tokens import vocabulary_path
from orderlake.llm.top_k import top_k
from orderlake.llm.toxicity import MAX_FITTED as MOST_TAUGHT
from orderlake.llm.toxicity import fit_toxicity, toxicity_scores
from orderlake.llm.vector_duplicates import near_duplicate_vectors

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3
#: Documents with this toxicity score or a higher one count as toxic.
LEAST_TOXICITY = 0.3
#: The id that ends a document in packed sequences, and in token files.
PACKED_END, STORED_END = 2, 1
#: Shares of languages within a domain, where they aren't equal.
MIX_WEIGHTS = {f"domain{n}/en": 3.0 for n in range(4)}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences of 4096, one row per piece."""
    return pack(_table(spark, folder, "documents"))


def pack(documents: DataFrame) -> DataFrame:
    limits = Limits(segments=Limits.tokens)  # as many pieces as there are places
    pieces = pack_examples(documents, "doc_id", "text", vocabulary_path(), PACKED_END, limits=limits)
    return pieces.select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def source_tree() -> dict[str, Column]:
    """Four domains of sources by the number in a source's name, then language and source."""
    number = F.expr("try_cast(regexp_extract(source, '([0-9]+)$', 1) AS int)")
    return {"domain": F.concat(F.lit("domain"), number % 4), "language": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of documents that give each domain, language and source its share of all tokens."""
    uses = mix_sources(_table(spark, folder, "documents"), "doc_id", "text", source_tree(), MIX_WEIGHTS, max_epochs=2)
    return uses.withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), "doc_id", "text")
    return groups.withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.93 or more."""
    groups = near_duplicate_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return groups.withColumnRenamed("id", "vec_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that repeat anywhere."""
    cut = remove_repeats(_table(spark, folder, "documents"), "doc_id", "text")
    return cut.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.expr("make_valid_utf8(CAST(kept AS string))").alias("kept_text"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, written to compressed token files and read back."""
    documents = _table(spark, folder, "documents")
    manifest = write_token_files(documents, "doc_id", "text", vocabulary_path(), STORED_END)
    return read_token_files(manifest).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, written to compressed web archives and read back."""
    archives = write_archives(_table(spark, folder, "pages"), "page_id", "url", "html")
    return read_archives(archives).select(
        F.col("id").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    best = top_k(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def languages_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest language of each page, from text, markup, address and host."""
    profiles = language_profiles(_table(spark, folder, "documents"), "text", "lang")
    found = page_languages(_table(spark, folder, "pages"), "page_id", "url", "html", profiles)
    return found.withColumnRenamed("id", "page_id")


def held_out(parts: int = 5, part: int = 0) -> Column:
    """Whether a document's label is kept from a classifier: one in ``parts`` is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _labelled(documents: DataFrame, labels: DataFrame, label: str, held: Column, most: int) -> DataFrame:
    """Texts with a label that isn't held out, for a sample of ``most`` documents at most."""
    drawn = labels.where(~held & F.col(label).isNotNull()).select("doc_id", label)
    drawn = drawn.orderBy(F.xxhash64("doc_id"), label).limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a quality score, by a classifier fitted on a sample of their labels."""
    labelled = _labelled(documents, labels, "quality", held_out(), MAX_FITTED)
    return quality_scores(documents, "text", fit_classifier(labelled, "text", "quality"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to keep."""
    found = scored(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic."""
    documents, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held = held_out(4, 2)
    model = fit_toxicity(_labelled(documents, labels, "toxic", held, MOST_TAUGHT), "text", "toxic", MOST_TAUGHT)
    return toxicity_scores(documents, "text", model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted")
    )
