import gzip
import random
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import make_dataframe, generate_text, run_sql
from trawlwatch.llm import queries
from trawlwatch.llm.definitions import ARCHIVED_PAGES_SQL
from trawlwatch.llm.warc import archived_pages, read_archives, write_archives
from trawlwatch.llm.warc_records import (
    GZIP_MAGIC,
    ArchiveReader,
    build_compressed_record,
)

CAPTURED_AT = datetime(2025, 3, 3, tzinfo=UTC)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    return build_compressed_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(archive: bytes, split_bytes: int) -> list[tuple[int, bytes | None]]:
    reader = ArchiveReader(pa.BufferReader(archive))
    return [
        (offset, record and record.block)
        for start in range(0, len(archive), split_bytes)
        for offset, record in reader.members(
            start, min(start + split_bytes, len(archive))
        )
    ]


def test_query_matches_sql_definition(spark, any_corpus):
    result_df = queries.warc_round_trip(spark, any_corpus)
    assert dict(result_df.dtypes)["payload_bytes"] == "bigint"
    assert_same_rows(result_df, run_sql(any_corpus, ARCHIVED_PAGES_SQL))


def test_pages_round_trip_regardless_of_split_size(spark, tmp_path):
    pages = [(n, f"https://a.example/{n}", generate_text(n, 300)) for n in range(60)]
    output_dir = str(tmp_path / "a crawl 100%")
    written_files_df = write_archives(
        make_dataframe(spark, pages, "pages"), output_dir, CAPTURED_AT
    )
    assert sum(record_count for _, record_count in rows(written_files_df)) == len(pages)
    for split_bytes in (1_999, 10**9):
        records_df = read_archives(spark, output_dir, split_bytes).selectExpr(
            "url", "string(payload)"
        )
        assert rows(records_df) == sorted(page[1:] for page in pages)


def test_revisit_references_original_response_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages = [(2, "u2", "long enough"), (1, "u1", "long enough")]
    pages += [(3, "u3", "tiny"), (4, "u4", "tiny")]
    write_archives(
        make_dataframe(spark, pages, "pages"),
        f"{tmp_path}/out",
        CAPTURED_AT,
        min_revisit_bytes=5,
    )
    records_df = read_archives(spark, f"{tmp_path}/out")
    assert rows(archived_pages(records_df).drop("payload_digest")) == [
        (1, 11, "response", None),
        (2, 11, "revisit", 1),
        (3, 4, "response", None),
        (4, 4, "response", None),
    ]
    headers = {row.url: row.warc_headers for row in records_df.collect()}
    assert headers["u2"]["warc-refers-to"] == headers["u1"]["warc-record-id"]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").iterdir()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == 4
        and decompressed.count(b"long enough") == 1
    )


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(make_dataframe(spark, [], "pages"), str(tmp_path), CAPTURED_AT)


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 7, 64, 1_000])
def test_nested_archive_is_not_parsed_as_records(split_bytes):
    blocks = [
        b"first",
        make_gzip_member(b"one") + make_gzip_member(b"two"),
        GZIP_MAGIC * 9,
        gzip.compress(b"x"),
    ]
    members = [make_gzip_member(block, level=0) for block in blocks]
    offsets = accumulate(map(len, members), initial=0)
    assert read_in_ranges(b"".join(members), split_bytes) == list(zip(offsets, blocks))


def test_large_nested_archive_is_not_parsed_as_records():
    nested_archive = b"".join(
        make_gzip_member(random.Random(n).randbytes(9_000)) for n in range(30)
    )
    assert read_in_ranges(make_gzip_member(nested_archive), 20_000) == [
        (0, nested_archive)
    ]


@pytest.mark.parametrize("split_bytes", [5_000, 33_333, 10**6])
def test_corrupt_member_is_reported_once_without_losing_other_records(split_bytes):
    # Deliberately corrupt the archive by truncating its eleventh gzip member.
    blocks = [random.Random(n).randbytes(9_000) for n in range(20)]
    members = [make_gzip_member(block) for block in blocks]
    members[10], blocks[10] = members[10][:4_000], None
    offsets = accumulate(map(len, members), initial=0)
    assert read_in_ranges(b"".join(members), split_bytes) == list(zip(offsets, blocks))
