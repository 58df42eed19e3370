"""File streams: raw files that arrive in a folder over time.

Structured Streaming's file source lists the folder on every trigger, takes
the files it has not seen, and records each batch in the query's checkpoint,
so a stopped job resumes after the last committed batch: no file is skipped
and none is applied twice.  Sinks here are either Spark's exactly-once file
sink (bronze) or ``foreachBatch`` steps that are idempotent per batch, so a
batch re-run after a failure leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

FILE_PATH = "_file_path"
FILE_TIME = "_file_modified_at"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the files arriving in ``folder``, with a declared schema.

    Each row carries its file's path and modification time, so batches that
    hold several files can still apply them in arrival order.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if fmt == "csv":
        reader = reader.option("header", True).option("quote", '"').option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select(
        *df.columns,
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.col("_metadata.file_modification_time").alias(FILE_TIME),
    )


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an ``availableNow`` trigger has
    processed every file present when it started, and re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_batches(
    stream: DataFrame,
    step: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> StreamingQuery:
    """Apply ``step(batch, batch_id)`` to every batch of files available now,
    then stop.  Progress lives in ``checkpoint``; a rerun continues from it."""
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return drain(writer.start())
