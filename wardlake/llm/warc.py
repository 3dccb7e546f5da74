"""WARC archives of web pages: a writer that stores equal payloads once, and a
reader that salvages what it can from damaged files.

Every record is a gzip member of its own.  When a record fails a check, the
reader searches for the next member or version line, goes on from there and
reports the bytes it had to leave out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.common import read_table
from wardlake.session import run_dir

# Equal payloads from this size on are stored once and revisited.
MIN_SHARED_BYTES = 100
# Records are written in blocks of at least this many bytes, a few to a file, as
# a reader holds a whole file at once.
BLOCK_BYTES, BLOCKS_PER_FILE = 8 << 20, 16
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
# Spark's text writer ends each row with this: an empty gzip member.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
CHUNK = 1 << 16
PAGE = re.compile(r"<urn:page:(-?[0-9]+)>")
DIGESTS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}


class Record(NamedTuple):
    """A record, or with type ``gap`` the bytes from ``start`` to ``end`` that
    could not be read."""

    record_type: str
    page_id: int | None = None
    refers_to: int | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    start: int | None = None
    end: int | None = None


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A gzip member with one record; a revisit holds no payload."""
    revisit = refers_to is not None
    block = b"" if revisit else payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}", f"Content-Length: {len(block)}"]
    lines += [f"WARC-Record-ID: <urn:page:{page_id}>"] * (page_id is not None)
    lines += [f"WARC-Refers-To: <urn:page:{refers_to}>"] * revisit
    lines += [f"WARC-Target-URI: {''.join((url or '').split())}"] * bool(url)
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _inflate(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the member at ``start`` and where it ends."""
    member, out, at = zlib.decompressobj(31), [], start
    while not member.eof:
        if at >= len(data):
            raise ValueError("cut off")
        out.append(member.decompress(data[at:at + CHUNK]))
        at += CHUNK
    return b"".join(out), min(at, len(data)) - len(member.unused_data)


def _parse(data: bytes, start: int) -> tuple[Record, int]:
    """The record whose version line is at ``start`` and where it ends."""
    blank = data.find(b"\r\n\r\n", start)
    if blank < 0 or not data.startswith(VERSION, start):
        raise ValueError("no header")
    lines = re.sub("\r\n[ \t]+", " ", data[start:blank].decode()).split("\r\n")
    fields = {name.lower(): value.strip() for name, value in (line.split(":", 1) for line in lines[1:])}
    body = blank + 4
    end = body + int(fields["content-length"])
    payload = data[body:end]
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest")
    # The payload of an HTTP message or of a segment is not the block, which has a digest of its own.
    whole = kind != "revisit" and "warc-segment-number" not in fields and not fields.get("content-type", "").startswith("application/http")
    if not _matches(fields.get("warc-block-digest"), payload) or whole and not _matches(digest, payload):
        raise ValueError("wrong digest")
    ids = [int(m[1]) if (m := PAGE.fullmatch(fields.get(k, ""))) else None for k in ("warc-record-id", "warc-refers-to")]
    size = fields.get("x-payload-length", None if kind == "revisit" else len(payload))
    return Record(kind, *ids, None if size is None else int(size), digest and digest.removeprefix("sha256:"), payload), end + 4


def _matches(digest: str | None, data: bytes) -> bool:
    """Whether ``data`` has this digest, in hexadecimal or base 32.  None and
    those of unknown algorithms tell nothing against it."""
    name, _, value = (digest or "").partition(":")
    if (name := name.lower().replace("-", "")) not in DIGESTS:
        return True
    found = hashlib.new(name, data).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _records(block: bytes) -> tuple[list[Record], bool]:
    """The readable records of a member's content, and whether that is all."""
    records, at, whole = [], 0, True
    while 0 <= at < len(block):
        try:
            record, at = _parse(block, at)
            records.append(record)
        except (ValueError, KeyError):
            at, whole = block.find(VERSION, at + 1), False
    return records, whole


def salvage(content: bytes) -> Iterator[Record]:
    """All readable records of a file, and its gaps.  A member of which only
    some records are readable counts as a gap too."""
    data, at, gap = memoryview(content), 0, None
    while at < len(content):
        records, whole, end = [], True, None
        try:
            if content.startswith(MEMBER, at):
                block, end = _inflate(data, at)
                records, whole = _records(block)
            elif content.startswith(VERSION, at):
                record, end = _parse(content, at)
                records = [record]
        except (ValueError, KeyError, zlib.error):
            end = None
        if end is None or not (records or whole):
            gap = at if gap is None else gap
            at = min((x for x in (content.find(MEMBER, at + 1), content.find(VERSION, at + 1)) if x > 0), default=len(content))
            continue
        if gap is not None:
            yield Record("gap", start=gap, end=at)
        yield from records
        gap = None if whole else at
        at = end
    if gap is not None:
        yield Record("gap", start=gap, end=len(content))


def write_archives(pages: DataFrame, path: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of rows with equal payloads of 100 bytes or more, those with the smallest
    ``page_id`` hold the payload and the others refer to it.  A null text is
    an empty payload; rows without a ``page_id`` hold their payload.  A file ends
    after 16 blocks of ``block_bytes``, each up to a record longer.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (hashed.where(F.length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                for row in batch.slice(start, 500).to_pylist():
                    block.append(write_record(*(row[k] for k in ("page_id", "url", "payload", "digest", "refers_to"))))
                    size += len(block[-1])
                    if size >= block_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array([b"".join(block)], pa.binary())], names=["block"])
                        block, size = [], 0
        if block:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(block)], pa.binary())], names=["block"])

    built = hashed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to")).mapInArrow(build, "block binary")
    # As text, bytes are written as they are; the encoding is that of the separator.
    (built.select(F.col("block").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files under ``path`` with their payloads, and a row
    of type ``gap`` with ``file``, ``start`` and ``end`` for bytes that were
    skipped.  A revisit carries the length and digest of the full payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for record in salvage(content.as_py()):
                    rows.append({"file": file.as_py(), **record._asdict()})
                    size += len(record.payload or b"")
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        read, "file string, record_type string, page_id long, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary, start long, end long")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report what the archives hold of each."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).where("record_type != 'gap'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
