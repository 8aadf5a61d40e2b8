"""WARC archives: writing pages as records and putting segmented records together again.

Spark's text writer lays the records down, since every WARC record ends with two
line ends, so archives go to any storage that Spark can write. Large records are
cut into segments. Reading groups continuation records by their origin, orders
them by segment number, checks the total length and decodes the chunked body.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import map_rows, utf8

LINE = b"\r\n"
RECORD_END = "\r\n\r\n"
VERSION = b"WARC/1.1"
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
RECORDS_PER_FILE = 1000
MIN_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def headers(fields: dict[str, object]) -> bytes:
    return b"".join(f"{k}: {v}\r\n".encode() for k, v in fields.items() if v is not None)


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    parts = [payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken or cut off."""
    parts, at = [], 0
    while (line := body.find(LINE, at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = line + 2 + size + 2
        if size < 0 or body[at - 2 : at] != LINE:
            return None
        parts.append(body[line + 2 : at - 2])
    return None


def page_records(row: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, each without its final line ends."""
    name, revisits = f"<urn:uuid:{uuid.uuid4()}>", row["refers_to"] is not None
    http = {"Content-Type": "text/html; charset=utf-8"}
    http |= {"Content-Length": len(row["data"])} if revisits else {"Transfer-Encoding": "chunked"}
    block = b"HTTP/1.1 200 OK\r\n" + headers(http) + LINE + (b"" if revisits else chunked(row["data"]))
    parts = [block[k : k + segment_bytes] for k in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        fields = {
            "WARC-Type": "continuation" if number > 1 else "revisit" if revisits else "response",
            "WARC-Record-ID": name if number == 1 else f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": "2025-01-01T00:00:00Z",
            "WARC-Target-URI": None if row["id"] is None else f"page:{row['id']}",
            "WARC-Payload-Digest": f"sha1:{row['digest']}",
            "WARC-Profile": PROFILE if revisits else None,
            "WARC-Refers-To-Target-URI": f"page:{row['refers_to']}" if revisits else None,
            "WARC-Segment-Number": number if len(parts) > 1 else None,
            "WARC-Segment-Origin-ID": name if number > 1 else None,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) > 1 else None,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(part),
        }
        yield VERSION + LINE + headers(fields) + LINE + part


def write_archives(pages: DataFrame, path: str, id_col: str, html_col: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one response or revisit per page into compressed WARC files under ``path``.

    Of pages with equal payloads of at least 1000 bytes the one with the largest id
    is stored, and the others revisit it. Null html is an empty payload.
    """
    source = pages.select(F.col(id_col).alias("id"), utf8(html_col).alias("data")).withColumn("digest", F.sha1("data"))
    equal = source.where(F.octet_length("data") >= MIN_REVISIT_BYTES).groupBy("digest")
    equal = equal.agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    # Small pages are never revisits; a key of their own spreads them over the tasks.
    key = F.when(F.octet_length("data") >= MIN_REVISIT_BYTES, F.col("digest")).otherwise(F.concat_ws(":", F.lit("small"), F.xxhash64("id")))
    source = source.withColumn("key", key).join(equal.withColumnRenamed("digest", "key"), "key", "left").select("id", "data", "digest", refers)

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            yield from ((record,) for record in page_records(row, segment_bytes))

    records = map_rows(source, [T.StructField("record", T.BinaryType())], rows)
    records.select(F.col("record").cast("string")).write.options(lineSep=RECORD_END, maxRecordsPerFile=RECORDS_PER_FILE, compression="gzip").text(path)


RECORD = [
    T.StructField("record_id", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("refers_to", T.StringType()),
    T.StructField("digest", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("block", T.BinaryType()),
]


def parse_archive(stream: BinaryIO) -> Iterator[tuple]:
    """The records of an open WARC file one by one, in the order of ``RECORD``. A record that is
    cut off has no block, and reading ends there; one without a type, id or length is passed over."""
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields: dict[str, str] = {}
            while (line := stream.readline()).strip():
                key, _, value = line.partition(b":")
                fields[key.decode(errors="replace").lower()] = value.strip().decode(errors="replace")
            if not line or not {"warc-type", "warc-record-id"} <= fields.keys() or not fields.get("content-length", "").isdecimal():
                continue
            size = int(fields["content-length"])
            try:
                block = stream.read(size)
            except (EOFError, OSError, zlib.error):
                block = b""
            whole = len(block) == size
            name, page = fields["warc-record-id"], fields.get("warc-target-uri")
            refers = fields.get("warc-refers-to-target-uri")
            number, total = (int(v) if (v := fields.get(f"warc-segment-{c}", "")).isdecimal() else None for c in ("number", "total-length"))
            yield (
                name, fields["warc-type"], page and page.removeprefix("page:"), refers and refers.removeprefix("page:"),
                fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-segment-origin-id", name),
                number, total, block if whole else None,
            )
            if not whole:
                return
    except (EOFError, OSError, zlib.error):
        return


def read_archives(files: DataFrame) -> DataFrame:
    """The pages of compressed WARC files given as Spark's ``binaryFile`` rows.

    Returns ``page, record_type, refers_to, digest, payload, payload_bytes``. A revisit has no
    payload of its own, only its length and digest. A record that lacks a segment,
    whose length differs from the stated total or whose body is cut off has
    neither payload nor length.
    """

    def parsed(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            yield from parse_archive(gzip.open(io.BytesIO(row["content"])))

    records = map_rows(files.select("content"), RECORD, parsed)
    parts = records.where("number is not null").groupBy("origin").agg(
        *(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in ("record_id", "record_type", "page", "refers_to", "digest")),
        F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"),
    )
    joined = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"]))
    parts = parts.withColumn("block", joined).withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block")))
    columns = ["record_type", "page", "refers_to", "digest", "block"]
    whole = records.where("number is null").select(columns).unionByName(parts.select(columns))

    def decoded(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            head, _, body = (row["block"] or b"").partition(LINE + LINE)
            fields = {k.lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(LINE)[1:])}
            payload = None if row["record_type"] == "revisit" or row["block"] is None else body
            if payload is not None and fields.get(b"transfer-encoding") == b"chunked":
                payload = unchunked(body)
            size = None if payload is None else len(payload)
            if row["record_type"] == "revisit" and (stated := fields.get(b"content-length", b"")).isdigit():
                size = int(stated)
            yield *(row[c] for c in columns[:4]), payload, size

    fields = [*(f for f in RECORD[1:5]), T.StructField("payload", T.BinaryType()), T.StructField("payload_bytes", T.LongType())]
    return map_rows(whole, fields, decoded)
