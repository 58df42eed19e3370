"""Binary files that tasks write to, and read from, storage all executors share.

Every attempt of a task writes under a new name and returns that name in its
rows, so the files of an attempt that was lost are never read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from orderlake.sources.lake import new_work_dir

#: Tasks that read files at most; beyond, each reads several.
MOST_TASKS = 50_000


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def create(folder: str, suffix: str):
    """A new file under ``folder`` as its URI and an output stream."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _open(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_input(uri: str):
    """An input stream over the file at ``uri``, with its bytes as they are."""
    system, path = _open(uri)
    return system.open_input_stream(path, compression=None)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to shared storage and read again, so that they are made once."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def one_to_a_task(files: DataFrame) -> DataFrame:
    """The rows of ``files``, each naming a file to read, dealt out to a task each.

    Rows this short would otherwise be gathered in one task.
    """
    return files.repartition(max(min(files.count(), MOST_TASKS), 1))
