"""Writing web pages as WARC files and reading them back in splits.

Every record is a gzip member of its own, as is usual for web archives.  A file
can therefore be read from any place: a task takes a byte range, looks for the
first gzip signature at which a member decodes to a WARC header, and reads the
records that start inside its range, the last one to its end.

Pages with equal payloads are stored once: the page with the largest id is a
response, the others are revisits that name it.

A task that is run again writes a file of its own; only the files named in the
manifest, which Spark commits as a whole, belong to the archive.

Defined results: a null page is empty; a missing url leaves out its header;
a page without an id is a response; repeated rows give a record each.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubflow.llm.batches import text_slices
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan

SPLIT_BYTES = 16_000_000
READ_BYTES = 1_000_000
MAGIC = b"\x1f\x8b\x08"
GZIP = 16 + zlib.MAX_WBITS
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
MANIFEST = "path string, size bigint"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def with_originals(pages: DataFrame) -> DataFrame:
    """Pages with the SHA-1 of their payload and, for all but the last page with equal payload, that page's id."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    path = work_dir(pages.sparkSession, "shared-payloads")
    # Read back from a table, these rows join as they are: broadcast if they are few, else
    # by a shuffle in which adaptive execution can split the pages of a frequent payload.
    (pages.groupBy("digest").agg(F.max("page_id").alias("last"), F.min("page_id").alias("first"))
     .where("first < last").select("digest", "last").write.parquet(path))
    return pages.join(pages.sparkSession.read.parquet(path), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") < F.col("last"), F.col("last")).alias("original"))


def record(page: dict, date: str) -> bytes:
    """One page as a WARC record."""
    payload = page["html"].encode()
    revisit = page["original"] is not None
    block = HTTP if revisit else HTTP + payload
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date),
               ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", len(payload)),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if page["page_id"] is not None:
        headers.append(("X-Page-ID", page["page_id"]))
    if page["url"] is not None:
        # White space and control characters would end the header or the address.
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])))
    if revisit:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("X-Refers-To-Page", page["original"])]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as WARC files under ``path``; returns the manifest of files."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for part in text_slices(batches, "html"):
                for page in part.to_pylist():
                    packer = zlib.compressobj(wbits=GZIP)
                    member = packer.compress(record(page, date)) + packer.flush()
                    out.write(member)
                    size += len(member)
        if size:
            yield pa.RecordBatch.from_pylist([{"path": f"{path}/{name}", "size": size}])

    with_originals(pages).mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{path}/manifest")


class Range:
    """The bytes of a file from one place on, read as they are needed."""

    def __init__(self, source: pa.NativeFile, start: int):
        self.source, self.start, self.data, self.size = source, start, b"", source.size()

    def more(self) -> bool:
        part = self.source.read_at(min(READ_BYTES, self.size - self.start - len(self.data)), self.start + len(self.data))
        self.data += part
        return bool(part)

    def skip(self, count: int) -> None:
        self.start, self.data = self.start + count, self.data[count:]

    def member(self) -> tuple[bytes, int] | None:
        """The gzip member here and its packed size; None if there is none that begins a WARC record."""
        unpacker, out, used = zlib.decompressobj(GZIP), [], 0
        while not unpacker.eof:
            if used == len(self.data) and not self.more():
                return None
            try:
                out.append(unpacker.decompress(self.data[used:]))
            except zlib.error:
                return None
            used = len(self.data)
            if len(out[0]) >= 5 and not out[0].startswith(b"WARC/"):
                return None
        return b"".join(out), used - len(unpacker.unused_data)


def records(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start within the byte range."""
    here = Range(source, start)
    while here.start < end:
        found = here.member() if here.data[:3] == MAGIC or not here.data else None
        if found:
            yield found[0]
            here.skip(found[1])
            continue
        at = here.data.find(MAGIC, 1)
        if at >= 0:
            here.skip(at)
        else:  # the signature may begin in the last two bytes
            here.skip(max(len(here.data) - 2, 0))
            if not here.more():
                return


def parsed(content: bytes) -> dict:
    """The page that a record describes; a response is measured anew from its payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["X-Payload-Length"])
    if headers["WARC-Type"] == "response":
        payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    number = lambda name: int(headers[name]) if name in headers else None
    return {"page_id": number("X-Page-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": number("X-Refers-To-Page")}


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of WARC files (path, size), each file read in splits by several tasks."""
    splits = files.select("path", "size", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L), {split_bytes}L)")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for split in batch.to_pylist():
                store, file = fs.FileSystem.from_uri(split["path"])
                with store.open_input_file(file) as source:
                    rows = [parsed(r) for r in records(source, split["start"], split["start"] + split_bytes)]
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return splits.repartition(tasks, "path", "start").mapInArrow(read, RECORD)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files and report each record as read back."""
    return read_archives(write_archives(table_scan(spark, folder, "pages"), work_dir(spark, "web-archives")))
