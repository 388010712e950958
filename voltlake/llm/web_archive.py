"""Web pages as compressed WARC files, and back.

Pages are sorted by id over all tasks.  Each task writes its range to files
that roll at a given compressed size, every record a gzip member of its own,
with headers and digests made anew.  A page whose content an earlier page
already has becomes a revisit record that names it.

A file is written under a temporary name and renamed when complete; a repeated
task writes the same bytes under the same name.  The manifest lists the files
that count, so what a lost executor left behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.tables import written

ROLL = 32 << 20
# Payloads below this size are stored again rather than referred to.
REVISIT = 100
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, records bigint, bytes bigint, first_page bigint, last_page bigint"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    uri = "".join(c if " " < c != "%" else f"%{ord(c):02X}" for c in url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {uri}"] if url is not None else []
    head += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {PROFILE}"] if original is not None else []
    head += [f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Shards:
    """The files of one task; a full one is renamed and listed."""

    def __init__(self, folder: str, roll: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.roll, self.task = roll, TaskContext.get().partitionId()
        self.done: list[tuple] = []
        self.stream = None

    def add(self, page: int | None, record: bytes) -> None:
        if self.stream is None:
            self.path = f"{self.folder}/pages-{self.task:06d}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.part"
            self.stream = self.store.open_output_stream(self.temporary, compression=None)
            self.size = self.records = 0
            self.first = page
        raw = gzip.compress(record, 6, mtime=0)
        self.stream.write(raw)
        self.size, self.records, self.last = self.size + len(raw), self.records + 1, page
        if self.size >= self.roll:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.store.move(self.temporary, self.path)
            self.done.append((self.path, self.records, self.size, self.first, self.last))
            self.stream = None


def _write(batches: Iterator[pa.RecordBatch], folder: str, roll: int, date: str) -> Iterator[pa.RecordBatch]:
    """Rows come by page; notes on repeated payloads come before the rows of their page."""
    shards, page = _Shards(folder, roll), None
    originals: dict[str, int] = {}
    stored: set[str] = set()
    for batch in batches:
        for own, url, html, digest, original in zip(*(batch.column(k).to_pylist() for k in range(5))):
            if own != page:
                page, originals, stored = own, {}, set()
            if digest is not None:
                originals[digest] = original
                continue
            payload = (html or "").encode()
            digest = hashlib.sha256(payload).hexdigest()
            original = originals.get(digest)
            if original == own and digest not in stored:
                stored.add(digest)
                original = None
            shards.add(own, _record(own, url, payload, digest, original, date))
    shards.close()
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*shards.done), (pa.string(), *[pa.int64()] * 4))]
                                     or [pa.array([], pa.string())] + [pa.array([], pa.int64())] * 4, names=[f.split()[0] for f in MANIFEST.split(", ")])


def write_archives(pages: DataFrame, folder: str, roll: int = ROLL, date: str = DATE) -> DataFrame:
    """Write every page as one WARC record under ``folder``; returns the manifest.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Null html is an empty payload.  Of equal payloads of at least 100
    bytes the one with the smallest id is stored and the others refer to it,
    rows that repeat a page included.  Pages without an id come first and are
    never referred to.  An empty table gives an empty manifest.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    digests = written(rows.where(f"octet_length(html) >= {REVISIT}").select("page_id", F.sha2("html", 256).alias("digest")), "page-digests")
    first = written(digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null").drop("n"), "page-originals")
    notes = digests.join(first, "digest").select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "original")
    rows = rows.withColumns({"digest": F.lit(None).cast("string"), "original": F.lit(None).cast("bigint")})
    return written(
        notes.unionByName(rows).repartitionByRange("page_id").sortWithinPartitions("page_id", F.col("digest").isNull(), "url", "html")
        .mapInArrow(partial(_write, folder=folder, roll=roll, date=date), MANIFEST), "archive-manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The gzip members of a file, one at a time."""
    raw, unpack, parts = b"", zlib.decompressobj(31), []
    while raw or (raw := stream.read(1 << 20)):
        parts.append(unpack.decompress(raw))
        raw = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(folder)
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = [f.split()[0] for f in RECORDS.split(", ")]
    for path in (p for batch in batches for p in batch.column(0).to_pylist()):
        rows = []
        with store.open_input_stream(path, compression=None) as stream:
            for record in _members(stream):
                head, _, block = record.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = block[:int(fields["Content-Length"])]
                http, _, payload = block.partition(b"\r\n\r\n")
                stored = fields["WARC-Type"] == "response"
                size = len(payload) if stored else int(http.rpartition(b"Content-Length: ")[2])
                digest = hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha256:")
                rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To"))))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed files, digests computed from what is stored."""
    files = max(manifest.count(), 1)
    return manifest.select("path").repartition(files).mapInArrow(partial(_read, folder=folder), RECORDS)
