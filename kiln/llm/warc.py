"""Write web pages to WARC archives and read them back record by record.

Every record is a gzip member of its own, so an archive can be cut or read from
any record. Of pages with equal payloads the one with the smallest id is stored
as a response; the others become revisit records that name it and carry no
payload. The reader inflates the file piece by piece, cuts records by their
Content-Length and checks the digests.

Defined cases: a NULL payload is empty; a NULL id is written as an empty one and
read back as NULL, never as the page that others refer to unless all ids of that
payload are NULL (then all are responses); rows that repeat the smallest id are
all responses; a NULL address is left out; an empty table gives no archive and
no rows.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.files import open_for_reading, read_files, write_files

CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2026-01-01T00:00:00Z"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


@dataclass(frozen=True)
class Record:
    """One archive record: its header fields (lower-case names) and its block."""

    fields: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One page as a response, or as a revisit of ``refers_to``, compressed."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.insert(4, f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if refers_to is not None:
        lines[4:4] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The inflated gzip members of a stream, read in chunks."""
    packed = stream.read(CHUNK)
    while packed:
        inflater, parts = zlib.decompressobj(31), []
        while not inflater.eof:
            if not packed:
                raise EOFError("the archive ends within a record")
            parts.append(inflater.decompress(packed))
            packed = inflater.unused_data if inflater.eof else stream.read(CHUNK)
        yield b"".join(parts)
        packed = packed or stream.read(CHUNK)


def read_records(stream) -> Iterator[Record]:
    """The records of an archive in order; a wrong length or block digest raises."""
    for member in members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not an archive record: {version[:40]!r}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"a record of {length} bytes is framed wrongly: {fields.get('warc-record-id')}")
        block = rest[:length]
        if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"wrong block digest: {fields.get('warc-record-id')}")
        yield Record(fields, block)


def _page(uri: str | None) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">") if uri else ""
    return int(number) if number else None


def page_row(record: Record) -> dict:
    """What an archive record says of its page, after checking the payload's digest."""
    head, _, payload = record.block.partition(b"\r\n\r\n")
    declared, kind = record.fields["warc-payload-digest"].removeprefix("sha1:"), record.fields["warc-type"]
    if kind == "response" and digest(payload) != declared:
        raise ValueError(f"wrong payload digest: {record.fields['warc-record-id']}")
    size = next(int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    return {
        "page_id": _page(record.fields["warc-record-id"]),
        "payload_bytes": size,
        "payload_digest": declared,
        "record_type": kind,
        "refers_to": _page(record.fields.get("warc-refers-to")),
    }


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives, one per partition; the report of the files.
    Payloads of fewer than ``revisit_bytes`` bytes are always responses."""
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("body")).withColumn(
        "hash", F.sha1(F.col("body").cast("binary"))
    )
    repeated = (
        rows.where(F.octet_length("body") >= revisit_bytes)
        .groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("hash", "first")
    )
    rows = rows.join(repeated, "hash", "left").select("id", "url", "body", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers"))

    def write(out: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> int:
        n = 0
        for batch in batches:
            n += batch.num_rows
            for row_id, address, body, refers in zip(*(c.to_pylist() for c in batch.columns)):
                out.write(page_record(row_id, address, body.encode(), refers))
        return n

    return write_files(rows, write, "warc", ".warc.gz")


def read_archives(report: DataFrame) -> DataFrame:
    """One row per archived page."""

    def read(row: dict) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        rows = []
        with open_for_reading(row["path"]) as stream:
            for record in read_records(stream):
                rows.append(page_row(record))
                if len(rows) == 5000:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, kinds)

    return read_files(report, read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    return read_archives(write_archives(pages))
