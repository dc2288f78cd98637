"""Converting legacy ARC web archives to WARC, and reading WARC archives back.

An ARC file begins with a version record that names the fields of every later header line; versions 1
and 2 differ in them. Each header line declares its record's length, and only that length says where the
next record begins. The converter turns these records into WARC ones with identifiers, timestamps, types
and digests that follow from the record alone, so a conversion run again writes the same archives.

A header line that does not fit the declared fields is skipped up to the next one that does; a record cut
off by the end of its file is kept as far as it goes and marked truncated. Empty payloads are ordinary
payloads. Files may be gzip-compressed, in one member or many.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURE_TYPE = (
    "record_id string, target_uri string, ip_address string, captured_at string, content_type string,"
    " http_head binary, payload binary, payload_bytes bigint, payload_digest string, truncated boolean"
)
WARC_TYPE = (
    "record_id string, record_type string, target_uri string, captured_at string, refers_to_id string,"
    " http_head binary, payload binary, payload_bytes bigint, payload_digest string"
)

#: The fields of version 1, for files whose version record is missing.
ARC_FIELDS = ["url", "ip-address", "archive-date", "content-type", "archive-length"]

#: Records per archive file at most, and payload bytes per batch handed back to Spark.
RECORDS_PER_FILE = 4_000
BATCH_BYTES = 1 << 23

_HEAD_END = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes):
    return gzip.GzipFile(fileobj=BytesIO(content)) if content[:2] == b"\x1f\x8b" else BytesIO(content)


def _fits(values: list[bytes], fields: list[str]) -> bool:
    header = dict(zip(fields, values))
    return len(values) == len(fields) and header["archive-length"].isdigit() and header["archive-date"].isdigit()


def arc_captures(name: str, content: bytes) -> Iterator[tuple]:
    """The captures of one ARC file, as CAPTURE_TYPE; its version record is read, not returned."""
    fields, stream, number = ARC_FIELDS, _opened(content), 0
    while line := stream.readline():
        line = line.strip(b"\r\n")
        if line.startswith(b"filedesc://"):
            size = line.rsplit(b" ", 1)[-1]
            lines = stream.read(int(size)).decode("latin-1").splitlines() if size.isdigit() else []
            if len(lines) > 1 and "archive-length" in lines[1].lower():
                fields = lines[1].lower().split()
            continue
        # Only the address, the first field, may hold blanks.
        values = line.rsplit(b" ", len(fields) - 1)
        if not line or not _fits(values, fields):
            continue
        header = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
        size = int(header["archive-length"])
        block = stream.read(size)
        head, payload = None, block
        if block.startswith(b"HTTP/") and (end := _HEAD_END.search(block)):
            head, payload = block[:end.end()], block[end.end():]
        number += 1
        d = header["archive-date"].ljust(14, "0")
        yield (
            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number} {header['url']}')}",
            header["url"],
            header.get("ip-address"),
            f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            header.get("content-type"),
            head,
            payload,
            len(payload),
            payload_digest(payload),
            len(block) < size,
        )


def warc_records(content: bytes) -> Iterator[tuple]:
    """The response, resource and revisit records of one WARC file, as WARC_TYPE."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        block = stream.read(int(header["content-length"]))
        if header["warc-type"] not in ("response", "resource", "revisit"):
            continue
        head, payload = None, block
        if header["content-type"].startswith("application/http") and (end := _HEAD_END.search(block)):
            head, payload = block[:end.end()], block[end.end():]
        revisit = header["warc-type"] == "revisit"
        yield (
            header["warc-record-id"].strip("<>"),
            header["warc-type"],
            header.get("warc-target-uri"),
            header["warc-date"],
            header["warc-refers-to"].strip("<>") if revisit else None,
            head,
            None if revisit else payload,
            int(header["x-full-payload-length"]) if revisit else len(payload),
            header["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        )


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(","))])


def _read_files(files: DataFrame, read, ddl: str) -> DataFrame:
    """The records that `read` finds in each row of (path, content), a few at a time."""
    schema = _arrow_schema(ddl)
    payload = schema.get_field_index("payload")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(batch.column(c) for c in ("path", "content"))):
                rows, held = [], 0
                for row in read(path.as_py() or "", content.as_py() or b""):
                    rows.append(row)
                    held += len(row[payload] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return files.select("path", "content").mapInArrow(records, ddl)


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per capture of ARC files given as rows (path, content), as Spark's binaryFile source has them."""
    return _read_files(archives, arc_captures, CAPTURE_TYPE)


def mark_revisits(captures: DataFrame, order: Column, min_payload_bytes: int = 0) -> DataFrame:
    """Add refers_to_id and refers_to_uri: of captures with equal payloads, the first by `order` is null in
    both and the others name it. Smaller payloads than `min_payload_bytes` are never revisits.

    Payloads are equal when length and SHA-1 digest are. Ties in `order` go to the smallest record_id.
    """
    first = (
        captures.where(F.col("payload_bytes") >= min_payload_bytes)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.count("*").alias("copies"), F.min(F.struct(order.isNull(), order.alias("place"), "record_id", "target_uri")).alias("first"))
        .where("copies > 1")
        .select("payload_digest", "payload_bytes", F.col("first.record_id").alias("first_id"), F.col("first.target_uri").alias("first_uri"))
    )
    other = F.col("first_id") != F.col("record_id")
    return (
        captures.join(first, ["payload_digest", "payload_bytes"], "left")
        .withColumns({"refers_to_id": F.when(other, F.col("first_id")), "refers_to_uri": F.when(other, F.col("first_uri"))})
        .drop("first_id", "first_uri")
    )


def gzip_member(record: bytes) -> bytes:
    """A record as a gzip member of its own, without its last byte, which is always zero.

    A member ends with the record's length, lowest byte first. From 16 MiB on the highest byte may not be zero;
    then an empty member follows.
    """
    member = gzip.compress(record, 6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([gzip_member(record.as_py()) for record in batch.column(0)], pa.binary())], ["value"])


def write_warc(captures: DataFrame, folder: str) -> None:
    """Write captures (marked by mark_revisits) as WARC files in a new folder, each record compressed on its own.

    So readers can begin at any record, as the format's standard recommends.
    Revisits keep their HTTP head and the digest and length of the full payload, but not the payload.
    """
    revisit = F.col("refers_to_id").isNotNull()
    head = F.coalesce("http_head", F.lit(b""))
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    http = F.col("http_head").isNotNull()

    def line(name: str, value: Column) -> Column:
        # Control characters would end the header line early.
        return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1F]", " "))

    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("captured_at")),
        line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-IP-Address", F.when(F.col("ip_address") != "0.0.0.0", F.col("ip_address"))),
        line("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to_id", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.when(revisit, F.col("refers_to_uri"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("X-Full-Payload-Length", F.when(revisit, F.col("payload_bytes").cast("string"))),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer ends each row with a zero byte: the one that gzip_member leaves out.
    records = captures.select(F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n")).alias("value"))
    records.mapInArrow(_compressed, "value binary").select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder, lineSep="\0")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response, resource or revisit record of the WARC files in a folder."""
    files = spark.read.format("binaryFile").load(folder)
    return _read_files(files, lambda _, content: warc_records(content), WARC_TYPE)


def http_field(http_head: Column, name: str) -> Column:
    """The value of a field in an HTTP head, or null."""
    return F.nullif(F.regexp_extract(http_head.cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1), F.lit(""))
