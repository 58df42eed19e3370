"""Web archives (WARC) compressed with Zstandard and a dictionary.

An archive begins with a skippable frame that holds the dictionary; after it,
each record is a frame of its own, so a reader needs one record in memory.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import shared_files
from orderlake.sources.lake import new_work_dir

#: First bytes of the skippable frame that holds the dictionary of a Zstandard web archive.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: Payload bytes at the head of an archive that its dictionary is trained on.
SAMPLED_BYTES = 4 << 20
#: Payload bytes after which a task begins a new archive.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that is cut short or whose records break the format."""


def record(page: dict) -> bytes:
    """One record of a page: the whole response, or a revisit without its payload."""
    digest = f"sha256:{page['digest']}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["payload"]
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page["id"]}')}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Page-ID", "" if page["id"] is None else page["id"]),
        ("WARC-Payload-Digest", digest),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if page["url"]:
        fields.append(("WARC-Target-URI", " ".join(page["url"].split())))
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To-Page-ID", page["refers_to"])]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Check a record's framing, lengths and digest and return its fields."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or version != "WARC/1.1":
        raise ArchiveError(f"not a record: {data[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"record of {len(rest)} bytes, {length + 4} expected")
    http, found, payload = rest[:length].partition(b"\r\n\r\n")
    declared = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    n_bytes, kind = int(declared["Content-Length"]), fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not found or kind not in ("response", "revisit"):
        raise ArchiveError(f"unexpected record of type {kind}")
    if kind == "response" and (len(payload) != n_bytes or hashlib.sha256(payload).hexdigest() != digest):
        raise ArchiveError(f"payload of page {fields['WARC-Page-ID']} differs from its digest or length")
    return {
        "id": int(fields["WARC-Page-ID"]) if fields["WARC-Page-ID"] else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": kind,
        "refers_to": int(fields["WARC-Refers-To-Page-ID"]) if kind == "revisit" else None,
        "n_bytes": n_bytes,
        "digest": digest,
        "payload": payload if kind == "response" else None,
    }


class ArchiveWriter:
    """Writes records to a stream, each a frame, after a dictionary trained on the first ones."""

    def __init__(self, stream):
        self.stream, self.compressor = stream, None
        self.held: list[bytes] = []
        self.held_bytes = self.n_bytes = 0

    def add(self, data: bytes) -> None:
        self.n_bytes += len(data)
        if self.compressor:
            self.stream.write(self.compressor.compress(data))
            return
        self.held.append(data)
        self.held_bytes += len(data)
        if self.held_bytes >= SAMPLED_BYTES:
            self._begin()

    def _begin(self) -> None:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, self.held).as_bytes()
        except zstandard.ZstdError:  # too few records to learn from
            trained = b""
        self.stream.write(struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained)
        self.compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(trained) if trained else None, write_checksum=True
        )
        for data in self.held:
            self.stream.write(self.compressor.compress(data))
        self.held = []

    def close(self) -> None:
        if not self.compressor:
            self._begin()
        self.stream.close()


def read_archive(stream) -> Iterator[dict]:
    """The records of an archive, one at a time."""
    head = stream.read(8)
    if len(head) < 8 or struct.unpack("<II", head)[0] != DICTIONARY_FRAME:
        raise ArchiveError("the archive doesn't begin with a dictionary frame")
    size = struct.unpack("<II", head)[1]
    trained = stream.read(size)
    if len(trained) < size:
        raise ArchiveError("the dictionary is cut short")
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(trained) if trained else None
    )
    rest = b""
    while rest or (rest := stream.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            if not (rest := stream.read(READ_BYTES)):
                raise ArchiveError("the last record is cut short")
        rest = frame.unused_data
        yield parse_record(b"".join(parts))


PAGE_SCHEMA = (
    "id long, url string, record_type string, refers_to long, n_bytes long, digest string, payload binary"
)


def write_archives(
    pages: DataFrame, id_column: str, url_column: str, html_column: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Write every page as a record of a compressed archive; returns the archives' paths.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the smallest id is stored whole and the others refer to it.  A null payload
    counts as empty, a null id never is referred to, rows that repeat the
    smallest id are stored whole, and an empty table gives no archives.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(html_column).cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"n_bytes": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    first = (
        rows.where((F.col("n_bytes") >= min_revisit_bytes) & F.col("id").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id")
        .select("digest", "first_id")
    )
    typed = rows.join(first, "digest", "left").select(
        "id",
        "url",
        F.when(F.col("id") > F.col("first_id"), F.col("first_id")).alias("refers_to"),
        "n_bytes",
        "digest",
        F.when(F.col("id") > F.col("first_id"), None).otherwise(F.col("payload")).alias("payload"),
    )
    folder = new_work_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, writer = [], None
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                for page in batch.slice(at, 200).to_pylist():
                    if writer is None:
                        uri, stream = shared_files.create(folder, ".warc.zst")
                        paths.append(uri)
                        writer = ArchiveWriter(stream)
                    writer.add(record(page))
                    if writer.n_bytes >= ARCHIVE_BYTES:
                        writer.close()
                        writer = None
        if writer:
            writer.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return shared_files.stored(typed.mapInArrow(write, "path string"), "archive-paths")


def read_archives(paths: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``, its lengths and digest checked."""
    schema = pa.schema(
        [("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("n_bytes", pa.int64()), ("digest", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                some, size = [], 0
                with shared_files.open_input(path) as stream:
                    for found in read_archive(stream):
                        some.append(found)
                        size += len(found["payload"] or b"") + 200
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(some, schema=schema)
                            some, size = [], 0
                yield pa.RecordBatch.from_pylist(some, schema=schema)

    return shared_files.one_to_a_task(paths.select("path")).mapInArrow(read, PAGE_SCHEMA)
