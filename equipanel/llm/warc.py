"""Write web pages to WARC archives, and read archives that may be corrupt.

I/O uses Spark's built-in sinks and sources, so it works with any storage Spark supports, and
failed or retried tasks leave no orphaned files. Only archives too large to fit in memory are
streamed through PyArrow.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, min_by, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from equipanel.llm.batches import iter_text_chunks, to_utf8_bytes
from equipanel.llm.warc_records import (
    FileBytes,
    Gap,
    Record,
    compress_gzip_member,
    serialize_record,
    recover_records,
    format_sha1_digest,
)
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df
from equipanel.sources import directories, filesystem

log = logging.getLogger(__name__)

PAGE_ID_FIELD = "Page-ID"

# The standard WARC profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new directory.

    Each record is a gzip member, with the page id in a `Page-ID` header. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response, and
    the others as revisits that refer to it and omit the payload. Null HTML becomes an empty
    payload, a missing URL becomes `about:blank`, and a null id sorts lowest and is omitted from
    the header. Duplicate rows produce duplicate records.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = checkpoint_df(
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, chunk in iter_text_chunks(batch["payload"]):
                metadata = (
                    batch.drop_columns("payload").slice(offset, len(chunk)).to_pylist()
                )
                records = (
                    _build_page_record(warc_date, *page)
                    for page in zip(metadata, chunk)
                )
                yield pa.record_batch(
                    {"line": [_encode_for_text_sink(record) for record in records]}
                )

    joined_df = lookup_join(payloads, originals, "content", "left").drop("content")
    lines = joined_df.mapInArrow(encode_batches, "line binary").selectExpr(
        "string(line)"
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    spark = pages.sparkSession
    for name in filesystem.list_dir(spark, path):
        if name.endswith(".txt"):
            filesystem.move(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def scan_archives(
    spark: SparkSession, path: str, max_in_memory_bytes: int = 128 << 20
) -> DataFrame:
    """Scan a file, directory or glob of archives into one row per valid record or corrupt range.

    Every row has `file`, plus `offset` and `length` in bytes. A corrupt range (gap) adds only
    `problem`. A record has a null `problem`, all `headers` keyed by lower-case name (the main ones
    also as columns), and its block split into `http_headers` and `payload`. Empty files yield no
    rows.

    Each file is read by one task, which decompresses one gzip member at a time. Spark loads files
    of up to `max_in_memory_bytes` whole. Larger files, of any size, are streamed through a small
    buffer with the same result, but must be on a filesystem that PyArrow supports; otherwise,
    increase `max_in_memory_bytes` (up to 2 GB).
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for entry in _scan_file(file_path, content.as_buffer()):
                    rows.append(_to_entry_row(file_path, entry))
                    buffered_bytes += 1_000 + len(rows[-1].get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    small_files = files.where(col("length") <= max_in_memory_bytes).select(
        "path", "content"
    )
    large_files = files.where(col("length") > max_in_memory_bytes).selectExpr(
        "path", "binary(NULL)"
    )
    return small_files.union(large_files).mapInArrow(
        scan_batches, from_arrow_schema(_ENTRY_SCHEMA)
    )


def quarantine_gaps(entries: DataFrame, quarantine_path: str) -> DataFrame:
    """Write a scan's gaps to a new Parquet table, warn if any exist, and return the valid records.

    The scan runs once and is checkpointed, so drop any unneeded columns first.
    """
    scanned = checkpoint_df(entries)
    gaps = scanned.where("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )
    gaps.write.parquet(quarantine_path)
    quarantined = entries.sparkSession.read.schema(gaps.schema).parquet(quarantine_path)
    gap_count, skipped_bytes = quarantined.agg(count("*"), F.sum("length")).first()
    if gap_count:
        log.warning(
            "Skipped %d bytes in %d gaps, listed at %s.",
            skipped_bytes,
            gap_count,
            quarantine_path,
        )
    return scanned.where("problem IS NULL").drop("problem")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the response each revisit refers to.

    It is null for other record types, and for revisits whose response is not in `records`.
    """
    referenced_ids = records.where("record_type = 'revisit'").selectExpr(
        "refers_to AS record_id"
    )
    originals = checkpoint_df(
        records.where("record_type != 'revisit'")
        .join(referenced_ids.distinct(), "record_id", "left_semi")
        .groupBy("record_id")
        .agg(min_by(struct(*columns), struct("file", "offset")).alias("original"))
        .selectExpr("'revisit' AS record_type", "record_id AS refers_to", "original")
    )
    return lookup_join(
        records.drop("original"), originals, ["record_type", "refers_to"], "left"
    )


def _build_page_record(warc_date: str, page: dict, payload: bytes) -> bytes:
    digest = format_sha1_digest(payload)

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"

    url = page["url"].decode(errors="replace") or "about:blank"
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = str(page["page_id"])
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(page["original_id"]),
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return serialize_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _encode_for_text_sink(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the text sink restores as line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    non-zero, an empty member is appended so that the output still ends in zero.
    """
    member = compress_gzip_member(record)
    return (member + compress_gzip_member(b"") if member[-1] else member)[:-1]


def _scan_file(file_path: str, content: pa.Buffer | None) -> Iterator[Record | Gap]:
    if content is not None:
        yield from recover_records(memoryview(content).cast("B"))
        return
    fs, fs_path = directories.resolve_filesystem(file_path)
    with fs.open_input_file(fs_path) as input_file:
        yield from recover_records(FileBytes(input_file, input_file.size()))


def _to_entry_row(file_path: str, entry: Record | Gap) -> dict:
    location = {
        "file": file_path,
        "offset": entry.start,
        "length": entry.end - entry.start,
    }
    if isinstance(entry, Gap):
        return location | {"problem": entry.problem}
    payload_start = entry.payload_start
    return location | {
        "record_type": entry.headers["warc-type"],
        "record_id": entry.headers["warc-record-id"],
        "refers_to": entry.headers.get("warc-refers-to"),
        "url": entry.headers.get("warc-target-uri"),
        "headers": entry.headers,
        "http_headers": entry.block[:payload_start],
        "payload": entry.block[payload_start:],
    }
