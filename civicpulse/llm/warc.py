"""WARC archives written by Spark, and a reader that recovers what damaged archives still hold.

Each record is a gzip member of its own, as the format asks. Spark's text
writer puts the members into files, so that lost tasks are repeated safely; the
empty member that it writes between them is skipped by every gzip reader.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.words import map_texts

MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
BEGINNING = re.compile(re.escape(MAGIC) + b"|" + VERSION.pattern, VERSION.flags)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Found:
    """A record, or with ``fault`` a stretch of bytes that holds none."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes = b""
    payload_length: int = 0
    fault: str | None = None


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as bytes: a response with its payload, or a revisit that names the response it equals."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "urn:page:unknown"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parse(data: bytes, start: int) -> tuple[Found, int]:
    """The record at ``start`` and where it ends; raises ValueError where a check fails."""
    head_end = data.find(b"\r\n\r\n", start)
    if not VERSION.match(data, start) or head_end < 0:
        raise ValueError("no version line or no end of headers")
    fields = (line.partition(":") for line in data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    size = headers.get("content-length", "")
    if not size.isascii() or not size.isdigit():
        raise ValueError("no content length")
    begin, end = head_end + 4, head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the record doesn't end where it should")
    block = data[begin:end]
    if not _digest_holds(headers.get("warc-block-digest"), block):
        raise ValueError("the block's digest differs")
    http, _, payload = block.partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") else (b"", b"", block)
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    revisit = headers.get("warc-type") == "revisit"
    if not revisit and not _digest_holds(headers.get("warc-payload-digest"), payload):
        raise ValueError("the payload's digest differs")
    length = int(told[1]) if revisit and told else len(payload)
    return Found(start, end + 4 - start, headers, payload, length), end + 4


def _digest_holds(told: str | None, data: bytes) -> bool:
    """Whether a SHA-256 digest in hexadecimal fits; other kinds aren't checked."""
    kind, _, value = (told or "").partition(":")
    return kind.lower() != "sha256" or len(value) != 64 or hashlib.sha256(data).hexdigest() == value.lower()


def _plain_records(data: bytes, start: int, end: int) -> Iterator[Found]:
    """Records of uncompressed bytes; after a failed check the search goes on at the next version line."""
    while start < end:
        try:
            found, start = _parse(data, start)
            yield found
        except ValueError as fault:
            later = VERSION.search(data, start + 1, end)
            after = later.start() if later else end
            yield Found(start, after - start, {}, fault=str(fault))
            start = after


def _member(data: bytes, start: int) -> tuple[bytes, int]:
    """The gzip member at ``start`` and where it ends; raises ValueError if it is damaged."""
    reader, texts, end, piece = zlib.decompressobj(31), [], start, 4096
    try:
        # The decompressor copies what it doesn't use, so it gets pieces that grow with the member.
        while not reader.eof and end < len(data):
            texts.append(reader.decompress(memoryview(data)[end : end + piece]))
            end, piece = min(len(data), end + piece), 2 * piece
    except zlib.error as fault:
        raise ValueError(f"damaged member: {fault}") from fault
    if not reader.eof:
        raise ValueError("cut-off member")
    return b"".join(texts), end - len(reader.unused_data)


def read_archive(data: bytes) -> Iterator[Found]:
    """All records that a plain or gzipped archive still holds, and each gap between them with its fault.

    Offsets and lengths are those of the file; a record from a member with
    several has its member's.
    """
    start = 0
    while start < len(data):
        if data.startswith(MAGIC, start):
            try:
                text, end = _member(data, start)
            except ValueError as fault:
                after = _next_start(data, start + 1)
                yield Found(start, after - start, {}, fault=str(fault))
                start = after
                continue
            for found in _plain_records(text, 0, len(text)):
                found.offset, found.length = start, end - start
                yield found
            start = end
        else:
            compressed = data.find(MAGIC, start)
            while compressed >= 0 and not _begins_member(data, compressed):
                compressed = data.find(MAGIC, compressed + 1)
            end = compressed if compressed >= 0 else len(data)
            yield from _plain_records(data, start, end)
            start = end


def _begins_member(data: bytes, start: int) -> bool:
    """Whether a member with a record begins here, not just bytes that look like one."""
    try:
        text = zlib.decompressobj(31).decompress(memoryview(data)[start : start + 4096], 16)
    except zlib.error:
        return False
    return bool(VERSION.match(text))


def _next_start(data: bytes, start: int) -> int:
    """Where the next member with a record, or the next version line, begins."""
    for found in BEGINNING.finditer(data, start):
        if found[0] != MAGIC or _begins_member(data, found.start()):
            return found.start()
    return len(data)


def first_copies(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``digest`` and ``first_page`` of payloads of ``min_bytes`` or more that several pages share."""
    return (
        pages.where(F.octet_length("payload") >= min_bytes)
        .groupBy(F.sha2("payload", 256).alias("digest"))
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )


def write_archives(
    pages: DataFrame, copies: DataFrame, folder: str, records_per_file: int = 2000, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Writes ``page_id, url, payload`` as gzipped WARC files, payloads that ``copies`` lists once only.

    ``folder`` must not exist. A null payload is written as an empty one.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    told = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    refers_to = F.when(F.col("first_page") != F.col("page_id"), F.col("first_page"))
    rows = told.join(copies, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def members(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [gzip.compress(record(**row, date=date), 6, mtime=0) for row in batch.to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["member"])

    (
        map_texts(rows, members, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", records_per_file)
        .text(folder)
    )


RECORDS = (
    "file string, offset long, length long, fault string, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long"
)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of all archives in ``folder``, and one per gap, which has only its place and ``fault``.

    Spark hands each archive over whole, so files should stay well below a
    task's memory, and can't exceed 2 GB.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    columns = [name.split()[0] for name in RECORDS.split(", ")] + ["payload"] * with_payload

    def row(path: str, found: Found) -> tuple:
        headers = found.headers
        told = (headers.get(f"warc-{name}") for name in ("record-id", "type", "target-uri", "refers-to", "payload-digest"))
        size = None if found.fault else found.payload_length
        return (path, found.offset, found.length, found.fault, *told, size, *[found.payload] * with_payload)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in ((p.as_py(), c.as_py()) for b in batches for p, c in zip(b["path"], b["content"], strict=True)):
            rows: list[tuple] = []
            for found in read_archive(content):
                rows.append(row(path, found))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist([dict(zip(columns, r, strict=True)) for r in rows], _schema(with_payload))
                    rows = []
            yield pa.RecordBatch.from_pylist([dict(zip(columns, r, strict=True)) for r in rows], _schema(with_payload))

    return files.mapInArrow(records, RECORDS + ", payload binary" * with_payload)


def _schema(with_payload: bool) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in RECORDS.split(", "))]
    return pa.schema(fields + [("payload", pa.binary())] * with_payload)
