"""Write pages to WARC archives, and read archives of any size in parallel byte ranges.

Tasks open files through ``pyarrow.fs``: a local mount, HDFS, S3 or any other supported filesystem.
"""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trawlwatch.llm.batches import SLICE_BYTES, iter_text_slices
from trawlwatch.llm.columns import sanitize_text
from trawlwatch.llm.warc_records import (
    ArchiveReader,
    ArchiveMember,
    build_compressed_record,
    build_header_block,
    payload_digest,
    split_header,
)
from trawlwatch.operators.skew import skew_join
from trawlwatch.runtime import add_library_to_worker_path
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.scratch import materialize

SPLIT_BYTES = 2**25
COMPRESSION_LEVEL = 4
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "warc_headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder at ``path``.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` (nulls last) is written as a
    response and the others as revisits of it. Rows that tie on payload and id are all responses.
    A null url becomes ``about:blank``, and spaces and control characters in a url are
    percent-encoded. Other columns are ignored. Returns the ``path`` and ``records`` count of each
    archive; empty input writes no archives.

    Each task writes to a hidden temp file and renames it on completion, so a retry overwrites it.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    folder.create()
    add_library_to_worker_path(pages.sparkSession)
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    originals = materialize(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(_write_partition, folder=folder.qualified_path(), date=date)
    records = skew_join(hashed_pages, originals, ["sha1"], "left")
    return materialize(records.mapInArrow(write_fn, "path string, records long"))


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files at or under ``path`` into one ``RECORD_SCHEMA`` row per record.

    Files are split into ranges of ``split_bytes`` without an index. Each task scans its range for
    the gzip magic bytes, validates a candidate by decoding it, and reads the records that start
    inside the range. Header names are lowercased. ``payload`` is the block without any HTTP header,
    and ``payload_digest`` is its base32 SHA-1. A corrupt region yields a row of type ``damaged``,
    and reading resumes where the next 64 KiB of records, or all the remaining ones, are valid.
    """
    add_library_to_worker_path(spark)
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **options)
    start_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    ranges = files.where("length > 0").select(
        "path", explode(start_offsets).alias("start")
    )
    read_fn = partial(_read_ranges, split_bytes=split_bytes)
    partitioned_ranges = ranges.repartition(max(1, ranges.count()))
    return partitioned_ranges.mapInArrow(read_fn, from_arrow_schema(RECORD_SCHEMA))


def archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata and full payload size and digest from ``write_archives`` records."""
    warc_headers = col("warc_headers")
    is_revisit = col("record_type") == "revisit"
    declared_size = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(warc_headers["warc-payload-digest"], ":", -1)
    digest = when(is_revisit, declared_digest).otherwise(col("payload_digest"))
    return records.select(
        warc_headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        warc_headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in iter_text_slices(batch["payload"])
    )
    pages = chain.from_iterable(chunks)
    first_page = next(pages, None)
    if first_page is None:
        return
    file_system, output_dir = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, SLICE_BYTES) as archive:
        for record_count, page in enumerate(chain([first_page], pages), 1):
            archive.write(_build_page_record(date=date, **page))
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    original_id: int | None,
    date: str,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id}:{sha1}').urn}>"

    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = build_header_block("HTTP/1.1 200 OK", http_fields)
    if original_id in (None, page_id):
        return build_compressed_record(fields, http_header + payload, COMPRESSION_LEVEL)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": build_record_id(original_id),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original_id,
    }
    return build_compressed_record(fields, http_header, COMPRESSION_LEVEL)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = unquote(byte_range["path"])
        start = byte_range["start"]
        file_system, file_path = _resolve_filesystem(path)
        rows, buffered_bytes = [], 0
        with file_system.open_input_file(file_path) as file:
            end = min(start + split_bytes, file.size())
            for offset, member in ArchiveReader(file).members(start, end):
                rows.append({"path": path, "offset": offset, **_record_columns(member)})
                buffered_bytes += (
                    len(member.block) + member.end - offset if member else 0
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_columns(member: ArchiveMember | None) -> dict:
    if member is None:
        return {"record_type": "damaged"}
    is_http = member.fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_header(member.block) if is_http else ({}, member.block)
    )
    return {
        "record_type": member.fields.get("warc-type"),
        "url": member.fields.get("warc-target-uri"),
        "warc_headers": member.fields,
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }
