"""Read and write WARC 1.1 archives of web pages, deduplicating payloads with revisit records.

Each record is a separate gzip member, which allows random access from an index. I/O goes through Spark's built-in
writer and reader, so any file system that Spark supports works, and failed tasks leave no partial output.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
)

from cohortline.llm.exchange import broadcast_if_small, salted_join, checkpoint
from cohortline.llm.tasks import (
    Columns,
    map_partitions,
    iter_text_blocks,
    make_text_udf,
)
from cohortline.operators.batches import register_pickle_by_value
from cohortline.sources.filesystem import glob_paths, rename

register_pickle_by_value(__name__)

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_READ_BYTES = 8 << 10
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_SCHEMA = """payload BINARY, archive STRING, offset LONG, length LONG, record_id STRING, record_type STRING,
url STRING, captured_at STRING, page_id LONG, refers_to LONG, payload_bytes LONG, payload_digest STRING"""


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    records_per_archive: int = 10_000,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url``, ``html`` and optional ``captured_at`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the largest ``page_id``
    (nulls sort lowest) are written as responses, and the rest as revisits. A null ``html`` becomes an empty payload,
    a null ``url`` omits the target URI, and a missing timestamp is written as ``UNKNOWN_DATE``. Spaces and control
    characters in URLs are percent-encoded. Other columns are ignored.
    """
    captured_at = col("captured_at") if "captured_at" in pages.columns else lit(None)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    utc = timestamp_add(
        "second",
        unix_seconds(captured_at.try_cast("timestamp")),
        expr("TIMESTAMP_NTZ '1970'"),
    )
    date = coalesce(date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(UNKNOWN_DATE))
    capture = struct(
        expr("bigint(page_id) AS page_id"),
        expr("string(url) AS url"),
        date.alias("date"),
    )
    captures = pages.select(
        payload.alias("payload"),
        capture.alias("capture"),
        sha2(payload, 256).alias("content"),
    )

    by_content = captures.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content.agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    with_originals = salted_join(
        captures, checkpoint(originals), ["content"], "capture", "left", count="copies"
    )
    member = make_text_udf(partial(_build_gzip_members, level=level), "bytes BINARY")(
        "payload", "capture", "original"
    )["bytes"]
    writer = with_originals.select(member.cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(path, compression="none", lineSep="\0")
    for part_file in glob_paths(pages.sparkSession, f"{path}/part-*.txt"):
        rename(
            pages.sparkSession, part_file, f"{part_file.removesuffix('.txt')}.warc.gz"
        )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per response or revisit record.

    ``offset`` and ``length`` locate the record, or its gzip member, in its ``archive``. ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) describe the full payload. A revisit stores no payload; ``refers_to`` identifies
    the page that does. Each task loads one archive at a time. Corrupt or truncated records raise an error.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(path)
        .select("path", "content")
    )
    records = map_partitions(
        files, partial(_read_captures, with_payloads=with_payloads), _RECORDS_SCHEMA
    )
    with_timestamps = records.withColumn(
        "captured_at", col("captured_at").try_cast("timestamp")
    )
    return with_timestamps.select(
        *records.columns[1:], *(["payload"] if with_payloads else [])
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the ``payload`` of each revisit in ``read_archives`` output from a response with the same digest.

    All rows and other columns are preserved. Revisits with a null digest or no matching response keep a null
    payload. The join is salted to spread frequently revisited payloads across tasks.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = checkpoint(
        records.filter(is_revisit).select("payload_digest", struct("*").alias("record"))
    )
    revisit_digests = checkpoint(revisits.select("payload_digest").distinct())
    responses = records.filter(~is_revisit)
    matched_responses = responses.select("payload_digest", "payload").join(
        broadcast_if_small(revisit_digests), "payload_digest"
    )
    payloads = checkpoint(matched_responses.dropDuplicates(["payload_digest"]))
    joined = salted_join(revisits, payloads, ["payload_digest"], "record", "left")
    resolved = joined.select(
        col("record").withField("payload", col("payload")).alias("record")
    )
    return responses.union(resolved.select("record.*"))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(capture: Mapping, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*capture.values(), digest))).urn}>"


def _target_uri(capture: Mapping) -> str | None:
    return capture["url"] and _UNSAFE_IN_HEADER.sub(
        lambda match: f"%{ord(match[0]):02X}", capture["url"]
    )


def _serialize_record(
    payload: bytes, capture: Mapping, original: Mapping | None
) -> bytes:
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
    }
    if original is None or original["page_id"] == capture["page_id"]:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1" + header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _build_gzip_members(
    payloads: Sequence[bytes],
    captures: Sequence[Mapping],
    originals: Sequence,
    level: int,
) -> Columns:
    """Gzip each record and strip the trailing zero byte, which the text writer restores as its line separator.

    A gzip member ends with the high byte of its uncompressed size. When that is nonzero (from 16 MiB), an empty
    member is appended so that the last byte is still zero.
    """
    members = [
        zlib.compress(_serialize_record(*row), level, _GZIP_WINDOW)
        for row in zip(payloads, captures, originals)
    ]
    return [
        [
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            for member in members
        ]
    ]


def _read_captures(files: Iterator[tuple], with_payloads: bool) -> Iterator[Columns]:
    def iter_capture_rows() -> Iterator[tuple]:
        for archive_path, content in files:
            for offset, length, fields, block in _iter_records_with_offsets(content):
                if fields.get("warc-type") in ("response", "revisit"):
                    payload, *metadata = _parse_capture(fields, block)
                    yield (
                        payload if with_payloads else None
                    ), archive_path, offset, length, *metadata

    return (zip(*block) for block in iter_text_blocks(iter_capture_rows()))


def _parse_capture(fields: Mapping[str, str], block: bytes) -> tuple:
    http_header, _, payload = (
        block.partition(_BLANK_LINE)
        if block.startswith(b"HTTP/")
        else (b"", b"", block)
    )
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        declared_digest if algorithm == "sha1" and len(declared_digest) == 32 else None
    )
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_int(_fields(http_header).get("content-length"))
        digest = declared_digest
    else:
        size, digest = len(payload), _digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError(
                f"the payload of record {fields.get('warc-record-id')} does not match its digest"
            )
    warc_values = [
        fields.get(f"warc-{name}")
        for name in ("record-id", "type", "target-uri", "date")
    ]
    return (
        payload,
        *warc_values,
        _parse_int(fields.get("page-id")),
        _parse_int(fields.get("refers-to-page-id")),
        size,
        digest,
    )


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"-?[0-9]{1,19}", value) else None


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _iter_records_with_offsets(
    content: bytes,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    if not content.startswith(_GZIP_MAGIC):
        yield from _iter_uncompressed_records(content)
        return
    position = 0
    while position < len(content):
        start = position
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        parts = []
        while not decompressor.eof:
            if not (chunk := content[position : position + _READ_BYTES]):
                raise ValueError(f"the gzip member at offset {start} is cut off")
            parts.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        for _, _, fields, block in _iter_uncompressed_records(b"".join(parts)):
            yield start, position - start, fields, block


def _iter_uncompressed_records(
    data: bytes,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    start = 0
    while start < len(data):
        header_end = data.find(_BLANK_LINE, start)
        if header_end < 0 or not data.startswith(b"WARC/", start):
            raise ValueError(f"no WARC record starts at offset {start}")
        fields = _fields(data[start:header_end])
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + max(_parse_int(fields.get("content-length")) or 0, 0)
        if not data.startswith(_BLANK_LINE, block_end):
            raise ValueError(f"the WARC record at offset {start} is cut off")
        end = block_end + len(_BLANK_LINE)
        yield start, end - start, fields, data[block_start:block_end]
        start = end
