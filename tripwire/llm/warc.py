"""Web pages in WARC archives: written with segments and revisits, read and reassembled.

Writing: a page becomes a response record, or a revisit of the page with the
same payload.  The HTTP message of a response has a chunked body and is cut into
segments: a first record and ``continuation`` records.  Archives are written by
Spark's text writer, so any storage that Spark can write to will do.

Reading: continuation records are grouped by the identifier of their first
record, put in order of their segment numbers, checked against the stated total
length, and the chunked body is decoded.  Records that are not segmented skip
the grouping.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.storage import BROADCAST_ROWS, saved
from tripwire.session import new_run_dir

#: Characters of an HTTP message in one record, characters in one chunk of its body, and records in one archive file.
SEGMENT, CHUNK, PER_FILE = 32_768, 8_192, 20_000
END = "\r\n\r\n"
#: Bytes of payload that are handed on at a time.
BATCH = 8 << 20


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def records(page: str, serial: int, url: str, html: str, holder: str | None) -> Iterator[str]:
    """The WARC records of one page, without the blank lines that end a record.

    ``holder`` names the page that has the same payload in full, if it is another.
    """
    payload = html.encode()
    name = f"<urn:page:{page}:{serial}>"
    # Line ends in an address would break the header.
    common = f"WARC-Target-URI: {re.sub(r'\s+', '%20', url)}\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:{digest(payload)}\r\nContent-Type: application/http;msgtype=response\r\n"
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if holder is not None:
        block = f"{head}Content-Length: {len(payload)}{END}"
        yield (f"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: {name}\r\n{common}WARC-Refers-To: <urn:page:{holder}>\r\n"
               f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nContent-Length: {len(block)}{END}{block}")
        return
    chunks = [html[i:i + CHUNK] for i in range(0, len(html), CHUNK)]
    block = f"{head}Transfer-Encoding: chunked{END}" + "".join(f"{len(c.encode()):x}\r\n{c}\r\n" for c in chunks) + f"0{END}"
    parts = [block[i:i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    for number, part in enumerate(parts, 1):
        kind = "response" if number == 1 else "continuation"
        own = name if number == 1 else f"{name[:-1]}:{number}>"
        segment = "" if len(parts) == 1 else f"WARC-Segment-Number: {number}\r\n"
        if number > 1:
            segment += f"WARC-Segment-Origin-ID: {name}\r\n"
            if number == len(parts):
                segment += f"WARC-Segment-Total-Length: {len(block.encode())}\r\n"
        yield (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {own}\r\n{common if number == 1 else ''}{segment}"
               f"Content-Length: {len(part.encode())}{END}{part}")


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> str:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files; returns their folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest page_id is a response and the others are revisits of it.  A null html is
    an empty payload; a page without an id is always a response.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    pages = pages.selectExpr("page_id", "coalesce(url, '') url", "coalesce(html, '') html").withColumn("sum", F.sha1("html"))
    known = pages.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull())
    shared = saved(known.groupBy("sum").agg(F.max("page_id").alias("holder"), F.min("page_id").alias("low")).where("low < holder")
                   .drop("low"), "warc-shared")
    rows = pages.join(F.broadcast(shared) if shared.count() <= BROADCAST_ROWS else shared, "sum", "left")
    rows = rows.selectExpr("cast(page_id as string) page", "monotonically_increasing_id() serial", "url", "html",
                           "case when page_id < holder then cast(holder as string) end holder")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made, size = [], 0
            for row in batch.itertuples(index=False):
                for record in records(row.page or "", row.serial, row.url, row.html, row.holder if isinstance(row.holder, str) else None):
                    made.append(record)
                    size += len(record)
                if size > BATCH:
                    yield pd.DataFrame({"value": made})
                    made, size = [], 0
            yield pd.DataFrame({"value": made}, dtype=object)

    rows.mapInPandas(build, "value string").write.option("lineSep", END).option("maxRecordsPerFile", PER_FILE).option("compression", "gzip").text(folder)
    return folder


def parse(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, read one at a time."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        if line:
            yield headers, archive.read(int(headers.get("content-length", 0)))


def _unchunked(body: bytes) -> tuple[bytes, bool]:
    """A chunked body without its framing, and whether it was complete."""
    at, parts = 0, []
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"\s*([0-9a-fA-F]+)", body[at:end]) if end >= 0 else None
        if not size:
            return b"".join(parts), False
        size = int(size[1], 16)
        if not size:
            return b"".join(parts), True
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) < size:
            return b"".join(parts), False
        at = end + 4 + size


def payload(message: bytes) -> tuple[bytes, int, bool]:
    """Payload of an HTTP message, its stated or actual length, and whether it is whole."""
    head, _, body = message.partition(b"\r\n\r\n")
    if re.search(rb"(?im)^transfer-encoding:.*\bchunked", head):
        body, whole = _unchunked(body)
        return body, len(body), whole
    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    return (body, int(length[1]), len(body) == int(length[1])) if length else (body, len(body), True)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = {"id": "warc-record-id", "type": "warc-type", "url": "warc-target-uri", "refers_to": "warc-refers-to", "digest": "warc-payload-digest",
             "origin": "warc-segment-origin-id", "segment": "warc-segment-number", "total": "warc-segment-total-length"}
    for batch in batches:
        for content in batch.content:
            rows, size = [], 0
            for headers, block in parse(gzip.open(BytesIO(content)) if content[:2] == b"\x1f\x8b" else BytesIO(content)):
                rows.append([headers.get(v) for v in names.values()] + [block])
                size += len(block)
                if size > BATCH:
                    yield pd.DataFrame(rows, columns=[*names, "block"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=[*names, "block"], dtype=object)


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            message = b"".join(row.parts)
            body, length, whole = payload(message)
            stated = int(row.total) if row.total is not None and row.total == row.total else len(message)
            revisit = row.type == "revisit"
            rows.append((row.id, row.url, row.type, row.refers_to, body, length, (row.digest or "").removeprefix("sha1:") if revisit else digest(body),
                         stated == len(message) and (whole or revisit)))
        yield pd.DataFrame(rows, columns=["record_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest", "complete"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The response and revisit records of all archives in ``folder``, reassembled.

    Columns: ``record_id``, ``url``, ``record_type``, ``refers_to``, ``payload``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, also for revisits), and
    ``complete`` (false where segments or chunks are missing).  Archives may be
    gzipped; they are unpacked record by record, so a task holds a file as it is stored
    and a few records.
    """
    found = spark.read.format("binaryFile").load(folder).select("content").mapInPandas(
        _read, "id string, type string, url string, refers_to string, digest string, origin string, segment string, total string, block binary")
    found = found.where("type in ('response', 'revisit', 'continuation')")
    single = found.where("segment is null").selectExpr("id", "type", "url", "refers_to", "digest", "cast(null as long) total", "array(block) parts")
    # A group holds the segments of one record, which make up one payload.
    cut = found.where("segment is not null").groupBy(F.coalesce("origin", "id").alias("id")).agg(
        *[F.max(F.when(F.col("type") != "continuation", F.col(c))).alias(c) for c in ("type", "url", "refers_to", "digest")],
        F.max(F.col("total").cast("long")).alias("total"),
        F.sort_array(F.collect_list(F.struct(F.col("segment").cast("int").alias("n"), "block"))).getField("block").alias("parts"))
    whole = "record_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string, complete boolean"
    return single.unionByName(cut.where("type is not null")).mapInPandas(_whole, whole)


def page_records(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write pages to archives, read them back, and say how each page was stored."""
    kind = pages.schema["page_id"].dataType.simpleString()
    found = read_archives(pages.sparkSession, write_archives(pages, folder))
    return found.select(F.expr(f"try_cast(regexp_extract(record_id, '^<urn:page:([^:>]*)', 1) as {kind})").alias("page_id"), "payload_bytes",
                        "payload_digest", "record_type", F.expr(f"try_cast(regexp_extract(refers_to, '^<urn:page:([^:>]*)', 1) as {kind})").alias("refers_to"), "complete")
