"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames.  A bundle ends with a seek
table, a skippable frame that ordinary decompressors ignore, which gives the size
of every frame.  An index maps each record to its frame and its offset inside it,
so that one record costs one frame to read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
# The seekable format: a skippable frame of sizes that ends with its own magic number.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, file string, frame int, offset long, length long"


def _open(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a folder every executor can reach."""
    return pa.fs.FileSystem.from_uri(folder) if "://" in folder else (pa.fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)))
    fields.append(("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", IDENTICAL_PAYLOAD)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[int, str, str, int | None]:
    """Payload size, payload digest, type and the record it refers to; checks the digest of a payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return size, digest, "revisit", int(fields["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">"))
    if payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return len(payload), digest, "response", None


class BundleWriter:
    """Writes frames to a stream, then the seek table."""

    def __init__(self, stream):
        self.stream, self.compressor, self.sizes = stream, zstandard.ZstdCompressor(level=3), []
        self.records, self.size = [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame of the record and its offset in it."""
        if self.size >= FRAME_BYTES:
            self.end_frame()
        self.records.append(record)
        self.size += len(record)
        return len(self.sizes), self.size - len(record)

    def end_frame(self) -> None:
        if self.records:
            frame = self.compressor.compress(b"".join(self.records))
            self.stream.write(frame)
            self.sizes.append((len(frame), self.size))
            self.records, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the bundle")
        self.sizes = list(struct.iter_unpack("<II", file.read_at(8 * frames, size - 9 - 8 * frames)))
        self.starts = [0]
        for compressed, _ in self.sizes:
            self.starts.append(self.starts[-1] + compressed)

    def frame(self, number: int) -> bytes:
        compressed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(compressed, self.starts[number]), max_output_size=size)


def write_bundles(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; returns the index.

    Of pages with equal payloads, the smallest identifier is stored as a response
    and the others as revisits of it.  A null html is an empty payload, and a page
    without an identifier is always a response.  Repeated rows stay separate
    records.  Other columns are not read.

    Each attempt of a task writes files of its own and only the index says which
    ones count, so a repeated task leaves unused files but no wrong or missing record.
    """
    spark = pages.sparkSession
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.coalesce(F.sha1("html"), F.lit("")))
    originals = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1 and refers_to is not null")
    originals.write.parquet(f"{folder}/originals")
    revisits = rows.select("page_id", "digest").join(spark.read.parquet(f"{folder}/originals"), "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
        writer = None
        for batch in batches:
            if writer is None:
                system, path = _open(folder)
                writer = BundleWriter(system.open_output_stream(f"{path}/{name}", compression=None))
            found = []
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                record = warc_record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), stamp)
                found.append((page_id.as_py(), name, *writer.add(record), len(record)))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "file", "frame", "offset", "length"])
        if writer:
            writer.close()

    rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id``, ``file``, ``frame``, ``offset`` in the frame and ``length``."""
    return spark.read.parquet(f"{folder}/index")


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """The records of ``index``: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Any part of the index may be given.  Each frame is read by one task, once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        name = number = reader = frame = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, number = row["file"], None
                    reader = BundleReader(system.open_input_file(f"{path}/{name}"))
                if row["frame"] != number:
                    number = row["frame"]
                    frame = reader.frame(number)
                found.append((row["page_id"], *read_record(frame[row["offset"] : row["offset"] + row["length"]])))
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    ordered = index.repartitionByRange("file", "frame").sortWithinPartitions("file", "frame", "offset")
    return ordered.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
