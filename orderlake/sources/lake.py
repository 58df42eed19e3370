"""Lake storage: Parquet tables addressed by path, written by Spark.

Bronze tables only grow: batch loads and streams append Parquet files, each to
folders of their own.  Silver and gold tables are replaced whole, silver products
by an upsert, and every replacement is a new version in a folder of its own.  A
version may also hold only the partitions that changed, and a list of where the
others lie.  Paths may be any Hadoop-compatible URI, so the same code runs against a
local folder in tests and shared object storage on a cluster.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaConflictError(ValueError):
    """An appended batch carries a column whose type differs from the table's."""


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``, or where
    that is unset a folder in the session's warehouse.

    Reliable checkpoints, staging copies and stream progress go here, never to an
    executor's local disk, so a lost executor loses nothing.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(shared or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under :func:`scratch_root` for one run of a job."""
    return f"{scratch_root(spark)}/orderlake/{purpose}-{uuid.uuid4().hex[:12]}"


#: Below a table's folder: complete copies of a replaced table, and what streams landed.
VERSIONS, STREAMS = "_versions", "_streams"
#: The setting that lets Spark mark a complete folder; without the mark a table would look missing.
COMPLETE_MARK = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
#: How tables are stored: ids are hexadecimal text, which Spark's default codec hardly shrinks.
CODEC = "zstd"
#: Names of versions, the ending of those that hold single partitions, and their list of all partitions.
VERSION, PARTIAL, PARTITIONS = "version=", "-partial", "_partitions.json"
#: Below an appended table's folder: the columns it has got so far.
COLUMNS = "_columns"
#: The column that spreads an upserted table over parts by a hash of its key, such as ``3-of-16``.
KEY_PART = "_key_part"


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``, none where it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return []
    return sorted(found.getPath().getName() for found in system.listStatus(folder))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The latest complete version of a replaced table; a write that failed left none."""
    for version in reversed(children(spark, f"{path}/{VERSIONS}")):
        complete = PARTITIONS if version.endswith(PARTIAL) else "_SUCCESS"
        if complete in children(spark, f"{path}/{VERSIONS}/{version}"):
            return f"{path}/{VERSIONS}/{version}"
    return None


def _next_version(spark: SparkSession, path: str) -> str:
    versions = children(spark, f"{path}/{VERSIONS}")
    number = int(versions[-1].removeprefix(VERSION).removesuffix(PARTIAL)) + 1 if versions else 1
    return f"{path}/{VERSIONS}/{VERSION}{number:09d}"


def _read_json(spark: SparkSession, file: str) -> dict:
    path = spark._jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _partitions(spark: SparkSession, version: str) -> dict:
    """Of a version: the folder of each partition by its name, and the table's schema if it is kept there."""
    if version.endswith(PARTIAL):
        return _read_json(spark, f"{version}/{PARTITIONS}")
    name = version.rpartition("/")[2]
    return {"schema": None, "folders": {part: name for part in children(spark, version) if "=" in part}}


def _write_whole(spark: SparkSession, path: str, text: str) -> None:
    """A small file that is either complete or missing."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    system = Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    unfinished = Path(f"{path}.{uuid.uuid4().hex}")
    stream = system.create(unfinished)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not system.rename(unfinished, Path(path)):
        raise OSError(f"cannot write {path}")


def write_mark(spark: SparkSession, path: str) -> None:
    """An empty file whose name says that something is done."""
    _write_whole(spark, path, "")


def _appended(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold an appended table: batch loads, then each stream's files."""
    batches = [path] if any(name[0] not in "_." for name in children(spark, path)) else []
    streams = [f"{path}/{STREAMS}/{name}" for name in children(spark, f"{path}/{STREAMS}")]
    return batches + [folder for folder in streams if "_spark_metadata" in children(spark, folder)]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``; any other trouble with it is raised, not hidden."""
    return current_version(spark, path) is not None or bool(_appended(spark, path))


def _names(spark: SparkSession, schema: StructType | str) -> list[str]:
    return (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).names


def read_table(
    spark: SparkSession, path: str, merge_schema: bool = False, schema: StructType | str | None = None
) -> DataFrame:
    """Scan a stored table.  ``merge_schema`` unions the columns of all files,
    so rows written before a column was added read it as NULL; a ``schema``
    names the columns to read without opening the files first."""
    return _scan(spark, path, merge_schema, schema).drop(KEY_PART)


def _scan(
    spark: SparkSession, path: str, merge_schema: bool = False, schema: StructType | str | None = None
) -> DataFrame:
    """As :func:`read_table`, with the column that lays an upserted table out."""
    version = current_version(spark, path)
    if version and version.endswith(PARTIAL):
        found = _partitions(spark, version)
        kept = StructType.fromJson(found["schema"])
        folders = [f"{path}/{VERSIONS}/{folder}/{part}" for part, folder in sorted(found["folders"].items())]
        if not folders:
            return spark.createDataFrame([], schema if schema is not None else kept)
        # Spark finds the version's own name in the path too, as one more partition column.
        reader = spark.read.schema(kept).option("basePath", f"{path}/{VERSIONS}")
        rows = reader.parquet(*folders).select(*kept.names)
        return rows if schema is None else rows.select(*_names(spark, schema))
    parts = []
    for folder in [version] if version else _appended(spark, path) or [path]:
        reader = spark.read.option("mergeSchema", merge_schema)
        parts.append((reader.schema(schema) if schema is not None else reader).parquet(folder))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``, which may read that table.

    The rows go to a new version beside the current one, which readers use until
    the new one is complete.  A write that fails changes nothing, and a rerun
    starts from the same table.  Earlier versions stay for readers that still
    use them.

    With ``partition_by`` the table gets one directory per value.  Rows are
    first rebalanced on that column: each value's rows gather in few tasks
    (few files per directory), and adaptive execution splits a value that is
    too large for one task instead of funnelling it through one writer.
    """
    version = _next_version(df.sparkSession, path)
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.option(COMPLETE_MARK, True).option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(version)


def replace_partitions(rows: DataFrame, path: str, partition_by: str, replaced: DataFrame) -> None:
    """Replace single partitions of the table at ``path``: those whose values ``replaced`` lists.

    ``rows`` are all rows that these partitions hold from now on, and may read the
    table; a partition without any is gone.  Other partitions keep their files.  The
    change takes effect at once, when the new list of partitions is complete, so a stop
    at any point leaves the table either as it was or as it shall be.
    """
    spark = rows.sparkSession
    current = current_version(spark, path)
    kept = _scan(spark, path)
    folders = dict(_partitions(spark, current)["folders"])
    version = _next_version(spark, path) + PARTIAL
    rows.select(*kept.columns).hint("rebalance", partition_by).write.option("compression", CODEC).partitionBy(partition_by).parquet(version)
    # As many values as partitions: their names are made by Spark's own writer, nulls and odd characters included.
    gone = f"{version}/_replaced"
    replaced.select(partition_by).distinct().withColumn("kept", F.lit(1)).coalesce(1).write.partitionBy(partition_by).parquet(gone)
    for part in children(spark, gone):
        folders.pop(part, None)
    folders |= {part: version.rpartition("/")[2] for part in children(spark, version) if "=" in part}
    listed = {"schema": kept.schema.jsonValue(), "folders": folders}
    _write_whole(spark, f"{version}/{PARTITIONS}", json.dumps(listed))


def widen_columns(spark: SparkSession, path: str, batch: StructType) -> None:
    """Add a batch's new columns to those kept with the appended table at ``path``.

    A shared column of another type raises :class:`SchemaConflictError`.  The columns
    are kept in small files of their own, so no data file is opened; only a table that
    has none yet is asked for the columns of its files, once.
    """
    kept = [_read_json(spark, f"{path}/{COLUMNS}/{name}") for name in children(spark, f"{path}/{COLUMNS}") if name.endswith(".json")]
    have = {field.name: field.dataType.simpleString() for part in kept for field in StructType.fromJson(part)}
    added = list(batch.fields)
    if not kept and table_exists(spark, path):
        stored = read_table(spark, path, merge_schema=True).schema.fields
        have, added = {field.name: field.dataType.simpleString() for field in stored}, stored + added
    conflicts = [
        f"{field.name}: table {have[field.name]}, batch {field.dataType.simpleString()}"
        for field in batch.fields
        if have.get(field.name, field.dataType.simpleString()) != field.dataType.simpleString()
    ]
    if conflicts:
        raise SchemaConflictError("column type conflicts: " + "; ".join(conflicts))
    new = {field.name: field for field in added if not kept or field.name not in have}
    if new:
        _write_whole(spark, f"{path}/{COLUMNS}/{uuid.uuid4().hex}.json", StructType(list(new.values())).json())


def append_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``, creating it if absent.

    A batch may add columns; the table's schema widens and older rows read
    them as NULL (read with ``merge_schema=True``).  A column whose type
    conflicts with the table's is refused with :class:`SchemaConflictError`
    rather than silently coerced.  Appends never merge or deduplicate.
    """
    widen_columns(spark, path, df.schema)
    df.write.mode("append").option("compression", CODEC).parquet(path)


def _reject_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    checked = df
    for k in keys:
        checked = checked.withColumn(
            k, F.when(F.col(k).isNull(), F.raise_error(F.lit(f"upsert source has a NULL {k}"))).otherwise(F.col(k))
        )
    return checked


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 upsert: matched rows replaced whole (NULLs included), new rows
    inserted, target-only rows kept.

    ``source`` must hold one row per key.  A NULL source key would never match
    and would pile up on every rerun, so it fails the job instead.
    """
    keys = list(keys)
    source = _reject_null_keys(source, keys)
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_table(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str], parts: int = 16) -> str:
    """Create the table at ``path`` from ``source`` on first load, else upsert.

    Rows lie in ``parts`` folders by a hash of their key, and an upsert reads and
    rewrites only those that ``source`` has keys of.  A table keeps the number it
    was created with; one that was stored in another layout is laid out anew.
    Returns ``'created'`` or ``'merged'``.  A failure at any point leaves the
    table as it was.
    """

    def laid_out(rows: DataFrame, n: int) -> DataFrame:
        part = F.pmod(F.xxhash64(*keys), F.lit(n)).cast("string")
        return rows.withColumn(KEY_PART, F.concat(part, F.lit(f"-of-{n}")))

    if not table_exists(spark, path):
        overwrite_table(laid_out(source, parts), path, KEY_PART)
        return "created"
    stored = _scan(spark, path)
    version = current_version(spark, path)
    folders = list(_partitions(spark, version)["folders"]) if version else []
    if KEY_PART not in stored.columns or not folders:
        overwrite_table(laid_out(upsert(stored.drop(KEY_PART), source, keys), parts), path, KEY_PART)
        return "merged"
    incoming = laid_out(_reject_null_keys(source, keys), int(folders[0].rpartition("-of-")[2]))
    # No more names than the table has parts.
    touched = [row[0] for row in incoming.select(KEY_PART).distinct().collect()]
    if touched:
        merged = upsert(stored.where(F.col(KEY_PART).isin(touched)), incoming, keys)
        names = spark.range(1).select(F.explode(F.array(*map(F.lit, touched))).alias(KEY_PART))
        replace_partitions(merged, path, KEY_PART, names)
    return "merged"
