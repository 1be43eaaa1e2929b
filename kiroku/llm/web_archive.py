"""WARC archives: writing pages as records, and putting segmented records together again.

A page is an HTTP response in chunked transfer encoding.  Records longer than
``SEGMENT`` go on in continuation records, which name the first one, and may lie in
any file.  Equal payloads are stored once; later records revisit the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.tables import table, work_dir

SEGMENT = 32 << 10
#: With records of ``SEGMENT`` bytes at most, what a reader unpacks from one file.
RECORDS_PER_FILE = 8192
CHUNK = 8 << 10
_BREAK = "\r\n\r\n"
_RECORD = (
    "id string, uri string, record_type string, refers_to string, payload_digest string, "
    "segment int, total long, block binary"
)
_PAGE = (
    "id string, uri string, record_type string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary, problem string"
)


def digest_text(payload: bytes) -> str:
    """The bare base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(key: object) -> str:
    return f"<urn:page:{key}>"


def _page_id(column: str) -> Column:
    """The page's id in a record's name, null if the page had none."""
    return F.nullif(F.regexp_replace(column, "#[0-9]+(:[0-9]+)?$", ""), F.lit(""))


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))] if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def page_records(key: object, url: str | None, payload: bytes, first: object | None) -> Iterator[bytes]:
    """The records of one page, named by ``key``; ``first`` names the page it revisits, if any."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    fields = [("WARC-Record-ID", _name(key)), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest_text(payload)}")]
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields = [("WARC-Type", "revisit"), *fields, ("WARC-Refers-To", _name(first)), ("WARC-Profile", profile)]
        yield _record(fields, status + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    chunks = [payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK)]
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    parts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    yield _record([("WARC-Type", "response"), *fields, ("WARC-Segment-Number", 1 if len(parts) > 1 else None)], parts[0])
    for n, part in enumerate(parts[1:], 2):
        own = [("WARC-Type", "continuation"), ("WARC-Record-ID", _name(f"{key}:{n}")), ("WARC-Segment-Origin-ID", _name(key))]
        total = len(block) if n == len(parts) else None
        yield _record([*own, ("WARC-Segment-Number", n), ("WARC-Segment-Total-Length", total)], part)


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            key, url, payload, first = (batch.column(i)[row].as_py() for i in range(4))
            yield pa.RecordBatch.from_arrays([pa.array(list(page_records(key, url, payload, first)), pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, html_col: str, revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to gzip-compressed archives in the folder ``path``.

    The payload is the page in UTF-8; null gives an empty one.  Of the pages whose
    payloads are equal and have ``revisit_bytes`` or more, that with the smallest id is
    stored and the others revisit it.  Rows that repeat the smallest id are all stored.
    Records are named by the page's id and its row, since ids may repeat or be null.
    """
    name = F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("#"), F.monotonically_increasing_id())
    rows = pages.select(
        F.col(id_col).alias("id"), name.alias("name"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.when(F.octet_length("payload") >= revisit_bytes, F.sha1("payload")))
    firsts = rows.groupBy("digest").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "name"))).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left")
    rows = rows.select("name", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("first.id")), F.col("first.name")).alias("first"))
    # A record ends with the separator of the text writer, which copies bytes unchanged.
    rows.mapInArrow(_written, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", _BREAK
    ).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_records(file: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive, in the columns of the record table."""
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        bare = lambda name: re.sub("^<urn:page:|>$", "", fields[name]) if name in fields else None
        yield (
            bare("warc-segment-origin-id") or bare("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"],
            bare("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            int(fields["warc-segment-number"]) if "warc-segment-number" in fields else None,
            int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None, block,
        )


def _table_rows(rows: list[tuple], types: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(types)], [n for n, _ in types])


_RECORD_TYPES = [*((n, pa.string()) for n in ("id", "uri", "record_type", "refers_to", "payload_digest")), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]
_PAGE_TYPES = [*_RECORD_TYPES[:5], ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows = []
            with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as file:
                for record in read_records(file):
                    rows.append(record)
                    if len(rows) == 200:
                        yield _table_rows(rows, _RECORD_TYPES)
                        rows = []
            yield _table_rows(rows, _RECORD_TYPES)


def unchunked(body: bytes) -> bytes:
    """The content of a body in chunked transfer encoding; ValueError if it is cut short."""
    found, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(found)
        if len(body) < end + 4 + size:
            raise ValueError("the last chunk is cut short")
        found.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in range(len(batch)):
            *about, segments = (batch.column(i)[row].as_py() for i in range(6))
            block = b"".join(s["block"] for s in segments)
            total = next((s["total"] for s in segments if s["total"] is not None), None)
            payload, size, problem = None, None, None
            if [s["segment"] or 1 for s in segments] != list(range(1, len(segments) + 1)) or (len(segments) > 1 or segments[0]["segment"]) and total != len(block):
                problem = "segments are missing or repeated"
            else:
                head, _, body = block.partition(_BREAK.encode())
                try:
                    if about[2] == "revisit":
                        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
                    else:
                        payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else body
                        size = len(payload)
                        problem = None if digest_text(payload) == about[4] else "the digest differs"
                except (TypeError, ValueError) as e:
                    problem = f"the body can't be read: {e}"
            rows.append((*about, size, payload, problem))
            if len(rows) == 100:
                yield _table_rows(rows, _PAGE_TYPES)
                rows = []
        yield _table_rows(rows, _PAGE_TYPES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives of a folder, with segmented records put together.

    Returns id, uri, record_type, refers_to, payload_digest, payload_bytes, payload
    and problem.  The segments of a record may lie in different files; ``problem``
    says if one is missing, if lengths or digests differ, or if the transfer
    encoding is broken, and is null for sound records.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed, _RECORD)
    segment = F.struct("segment", "total", "block")
    about = ["id", "uri", "record_type", "refers_to", "payload_digest"]
    whole = records.filter("segment is null").select(*about, F.array(segment).alias("segments"))
    # The segments of one record are what one page held before it was written.
    parts = records.filter("segment is not null").groupBy("id").agg(
        *[F.max(F.when(F.col("record_type") != "continuation", F.col(c))).alias(c) for c in about[1:]],
        F.sort_array(F.collect_list(segment)).alias("segments"),
    )
    return whole.unionByName(parts).mapInArrow(_decoded, _PAGE).withColumns({"id": _page_id("id"), "refers_to": _page_id("refers_to")})


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives in the shared work folder and read them back."""
    path = work_dir(spark, "web-archive")
    write_archives(table(spark, root, "pages"), path, "page_id", "url", "html")
    return read_archives(spark, path).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "problem",
    )
