"""Read and write directories of Zstandard-compressed WARC archives."""

import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timezone
from functools import reduce
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm import byte_streams
from crewledger.llm.expressions import null_to_empty
from crewledger.llm.warc_format import (
    DICTIONARY_MAGIC,
    base32_digest,
    read_records,
    serialize_record,
    build_skippable_frame,
)
from crewledger.llm.workers import BATCH_BYTES, limit_arrow_batch_size
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.sources.stores import get_file_system
from crewledger.sources.workspace import scratch_table

MEGABYTE = 1024 * 1024
MAX_VALUE_BYTES = 2**31 - 16

# The standard archive suffix. The default extensions match both it and the output of Spark's text writer.
ARCHIVE_SUFFIX = ".warc.zst"
DEFAULT_EXTENSIONS = (".zst", ".txt")

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

DICTIONARY_BYTES = 32 * 1024
DICTIONARY_SAMPLE_BYTES = MEGABYTE

_Item = TypeVar("_Item")
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    endings: Sequence[str] = DEFAULT_EXTENSIONS,
    max_record_bytes: int = MAX_VALUE_BYTES,
) -> DataFrame:
    """Read one row per WARC record from a directory, file or glob, filtered to the file extensions in ``endings``.

    Returns ``archive``, ``offset``, ``record_type``, ``record_id``, ``target_uri``, all ``headers`` keyed by lowercase
    name, the ``payload`` without HTTP headers, and ``error``. A corrupt frame, a missing or malformed field, a length
    or digest mismatch, or a record over ``max_record_bytes`` (by default, the most a row can hold) produces a row with
    an ``error`` and no payload, and reading continues with the next record. An empty file produces no rows.

    Each archive is streamed through a single task regardless of size, from any file system that Spark supports.
    """
    limit_arrow_batch_size(spark)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, file in byte_streams.iter_file_streams(batches):
            records = read_records(file, max_record_bytes)
            for chunk in _chunk_by_size(
                BATCH_BYTES, records, lambda record: 1024 + len(record.payload or b"")
            ):
                file.forget_before(chunk[-1].offset)
                rows = [{"archive": archive, **record._asdict()} for record in chunk]
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    file_chunks = reduce(
        DataFrame.union,
        (
            byte_streams.read_file_chunks(spark, path, extension)
            for extension in endings
        ),
    )
    records = file_chunks.mapInArrow(parse_archives, from_arrow_schema(_RECORD_SCHEMA))
    header_by_column = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "target_uri": "warc-target-uri",
    }
    return records.withColumns(
        {
            column: F.col("headers")[header]
            for column, header in header_by_column.items()
        }
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 * MEGABYTE,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new directory, about ``archive_bytes`` of records per archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is
    written as a response and the others as revisit records. Null html becomes an empty payload, a null url becomes
    ``urn:page:<page_id>``, and a null ``page_id`` sorts first. Duplicate rows are all written. Other columns are ignored.

    Each archive has a compression dictionary trained on its first records, unless there are too few. Spark commits the
    files, so task retries leave no duplicates. The files keep Spark's names because a rename is a copy on object
    stores; see :func:`rename_archives`. Long pages are not truncated, and empty input produces no archives.
    """
    limit_arrow_batch_size(pages.sparkSession)
    payload = null_to_empty("html").cast("binary")
    url = F.make_valid_utf8("url").alias("url")
    hashed_pages = pages.select(
        "page_id", url, payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    warc_date = fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _chunk_by_size(
            archive_bytes,
            (_serialize_page(warc_date, **row) for row in _iter_rows(batches)),
            len,
        ):
            # The text writer copies bytes unchanged but appends a newline, which completes the final skippable frame.
            yield pa.record_batch(
                {
                    "archive": [
                        _compress_archive(records) + build_skippable_frame(b"\n")[:-1]
                    ]
                }
            )

    archives = hashed_pages.join(
        broadcast_if_small(originals), "digest", "left"
    ).mapInArrow(build_archives, "archive binary")
    archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder, "none", "\n")


def rename_archives(spark: SparkSession, folder: str) -> None:
    """Give the output of :func:`write_archives` the standard suffix for other tools. Makes one rename call per file."""
    fs, path = get_file_system(spark, folder)
    files = fs.listStatusIterator(path)
    while files.hasNext():
        if (name := files.next().getPath().getName()).startswith(
            "part-"
        ) and name.endswith(".txt"):
            old_path, new_path = (
                get_file_system(spark, f"{folder}/{filename}")[1]
                for filename in (name, name.removesuffix(".txt") + ARCHIVE_SUFFIX)
            )
            if not fs.rename(old_path, new_path):
                raise OSError(f"Could not rename {name}")


def index_pages(records: DataFrame) -> DataFrame:
    """Return the page ID and the full payload's size and SHA-1 for each record written by :func:`write_archives`.

    A revisit record takes its size and digest from the response it references, whose page ID is ``refers_to``. If that
    response is not in ``records``, all three are null.
    """
    headers = F.col("headers")
    payload_info = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
    )
    page_id = headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    referenced_id = headers["warc-refers-to"].alias("link")
    metadata = scratch_table(
        records.select(
            page_id,
            "record_id",
            "record_type",
            referenced_id,
            payload_info.alias("content"),
            "error",
        )
    )
    responses = (
        metadata.where("record_type = 'response' AND error IS NULL")
        .groupBy(F.col("record_id").alias("link"))
        .agg(F.max("page_id").alias("refers_to"), F.max("content").alias("content"))
    )
    is_revisit = F.expr("record_type <=> 'revisit'")
    resolved_revisits = skew_join(
        metadata.where(is_revisit).drop("content"), responses, ["link"], "left"
    )
    combined = resolved_revisits.unionByName(
        metadata.where(~is_revisit), allowMissingColumns=True
    )
    return combined.select("page_id", "content.*", "record_type", "refers_to", "error")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _chunk_by_size(
    target_size: int, items: Iterable[_Item], size_fn: Callable[[_Item], int]
) -> Iterator[list[_Item]]:
    """Yield chunks of consecutive items, ending each as soon as its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _serialize_page(
    warc_date: str,
    digest: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id}/{digest}/{warc_date}').urn}>"

    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
        ),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{base32_digest(payload)}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return serialize_record(
        headers, http_headers if is_revisit else http_headers + payload
    )


def _compress_archive(records: list[bytes]) -> bytes:
    sample = next(
        _chunk_by_size(
            DICTIONARY_SAMPLE_BYTES,
            (record[:DICTIONARY_BYTES] for record in records),
            len,
        )
    )
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    else:
        compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dictionary_frame = build_skippable_frame(
            compressed_dictionary, DICTIONARY_MAGIC
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(compressor.compress, records)])
