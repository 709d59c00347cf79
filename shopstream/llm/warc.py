"""Writes pages as WARC archives with an index, and reads records back by byte range.

While an archive is written, every record's file, offset, length, URL and digest go
to the index, a DataFrame. Readers pick rows of the index first; reads of the picked
records are sorted by place and neighbouring ones are joined into one request.

A task that is tried again writes a new file, and the index names only the files of
tasks that succeeded. Archives lie on any file system that pyarrow opens by its URI.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import stored

#: Payloads below this size are never replaced by a reference.
REVISIT_BYTES = 100
#: Most bytes between two picked records that one read takes along, and most bytes of a read.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Archived bytes that one task reads back.
TASK_BYTES = 8 << 20

_INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, first: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = first is not None and first != page_id
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}", "Payload-Length": str(len(payload)),
        "WARC-Refers-To": f"<urn:page:{first}>" if revisit else None, "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + (0 if revisit else len(payload))),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n%b\r\n%b%b\r\n\r\n" % (lines.encode(), http, b"" if revisit else payload)


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    def number(name: str) -> int | None:
        found = re.search(r":(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
            fields["WARC-Payload-Digest"].partition(":")[2], int(fields["Payload-Length"]), payload)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` under ``path``; returns the index.

    Of equal payloads of at least 100 bytes, the smallest id's is a ``response`` and
    the others are ``revisit`` records that refer to it; all else is a response. A
    null payload is empty; a null id or URL is left out of the record. Rows that
    repeat an id are all written; those equal to the response stay responses.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    repeated = stored(
        rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null").drop("n"), "warc-repeats")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _place(path)
        system.create_dir(folder, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)  # each record is a gzip member
                    member = packer.compress(_record(row["page_id"], row["url"], row["html"], row["digest"], row["first"], date)) + packer.flush()
                    out.write(member)
                    kind = "revisit" if row["first"] not in (None, row["page_id"]) else "response"
                    index.append((row["page_id"], row["url"], row["digest"], kind, name, at, len(member)))
                    at += len(member)
                if index:
                    kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index, strict=True), kinds, strict=True)],
                                                     names=["page_id", "url", "payload_digest", "record_type", "file", "offset", "length"])

    return stored(rows.withColumn("digest", digest).join(repeated, "digest", "left").select("page_id", "url", "html", "digest", "first").mapInArrow(write, _INDEX), "warc-index")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The records that ``index`` picks from the archives under ``path``.

    A revisit has no payload of its own; its digest and size are those of the
    response that it refers to. White space and controls in a URL come back
    percent-encoded.
    """
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _place(path)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            spans: list[tuple[str, int, int, list]] = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                if spans and spans[-1][0] == file and offset - spans[-1][2] <= GAP_BYTES and offset + length - spans[-1][1] <= READ_BYTES:
                    _, low, _, members = spans[-1]
                    spans[-1] = (file, low, offset + length, members)
                    members.append((offset, length))
                else:
                    spans.append((file, offset, offset + length, [(offset, length)]))
            for file, low, high, members in spans:
                with system.open_input_file(f"{folder}/{file}") as source:
                    held = source.read_at(high - low, low)
                found = [_parse(zlib.decompress(held[o - low : o - low + n], 31)) for o, n in members]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                                                 names=[f.split()[0] for f in _RECORD.split(", ")])

    return index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)
