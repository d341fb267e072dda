import gzip
import io
import random
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from ledgerloom.llm.warc import read_archives, resolve_revisits, write_archives
from ledgerloom.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from tests.llm.support import create_df, prose

DDL = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 6, 30, tzinfo=timezone.utc)


def member(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block)


def read_blocks_by_split(data: bytes, split_bytes: int) -> list[bytes]:
    ranges = [
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    return [
        record.block
        for bounds in ranges
        for record in read_records_in_range(io.BytesIO(data), len(data), *bounds)
    ]


@pytest.mark.parametrize("split", [1, 2, 7, 100, 10**6])
def test_each_record_belongs_to_exactly_one_split(split):
    blocks = [
        b"",
        b"\r\n\r\n",
        b"\x1f\x8b\x08" * 9,
        random.Random(0).randbytes(300) + b"\x1f\x8b\x08",
        b"last",
    ]
    assert read_blocks_by_split(b"".join(map(member, blocks)), split) == blocks


@pytest.mark.parametrize("inner_records", [2, 400])
def test_nested_archive_is_not_parsed_as_top_level_records(inner_records):
    rng = random.Random(1)
    inner_archive = b"".join(member(rng.randbytes(400)) for _ in range(inner_records))
    uncompressed = gzip.compress(
        gzip.decompress(member(inner_archive)), compresslevel=0
    )
    assert inner_archive[:500] in uncompressed
    data = member(b"first") + uncompressed + member(b"last")
    assert read_blocks_by_split(data, len(data) // 23) == [
        b"first",
        inner_archive,
        b"last",
    ]


@pytest.mark.parametrize("split", [500, 10**6])
def test_corruption_in_any_member_raises(split):
    rng = random.Random(2)
    members = [member(rng.randbytes(300)) for _ in range(12)]
    # Deliberately corrupt the archive: truncate it, or overwrite each gzip member's magic bytes in turn.
    corrupted = [
        b"".join([*members[:n], b"??" + members[n][2:], *members[n + 1 :]])
        for n in range(12)
    ]
    for data in [b"".join(members)[:-5], *corrupted]:
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(data, split)


def test_pages_round_trip_through_split_reads(spark, tmp_path):
    large_html = prose(0, 400)
    rows = [(n, f"http://example.com/{n}", prose(n, 30)) for n in range(10, 60)] + [
        (1, "http://example.com/a b\r\nWARC-Type: forged", large_html),
        (2, None, large_html),
        (2, None, large_html),
        (None, "http://example.com/é", large_html),
        (3, "", None),
        (4, "http://example.com/long", prose(4, 200_000) + "😀\r\n\r\n"),
    ]
    pages = create_df(spark, rows, DDL).withColumn("payload", F.lit(1))
    archive_dir = str(tmp_path / "my archives")
    assert write_archives(pages, archive_dir, CAPTURED_AT) == len(rows)
    records = read_archives(spark, archive_dir, split_bytes=3000).collect()
    actual = [
        (record.headers.get("warc-page-id", "None"), record.payload.decode())
        for record in records
    ]
    assert sorted(actual) == sorted(
        (str(page_id), "" if page_id == 1 else html or "") for page_id, _, html in rows
    )
    [revisit] = [record for record in records if record.record_type == "revisit"]
    assert revisit.target_uri == "http://example.com/a%20b%0D%0AWARC-Type:%20forged"
    assert {
        record.target_uri for record in records if record.record_id == revisit.refers_to
    } == {"about:blank"}
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir, CAPTURED_AT)


def test_resolve_revisits_restores_original_payloads(spark, tmp_path):
    rows = [(n, None, prose(n % 3, 400)) for n in (*range(12), 0, 11)] + [
        (12, None, None),
        (None, None, "short"),
    ]
    write_archives(create_df(spark, rows, DDL), str(tmp_path / "archives"), CAPTURED_AT)
    records = read_archives(spark, str(tmp_path / "archives")).withColumn(
        "row", F.col("headers")["warc-page-id"]
    )
    resolved = resolve_revisits(records)
    assert resolved.columns == records.columns
    actual = [
        (record.row or "None", record.payload.decode()) for record in resolved.collect()
    ]
    assert sorted(actual) == sorted(
        (str(page_id), html or "") for page_id, _, html in rows
    )

    unmatched_revisits = resolve_revisits(records.filter("record_type = 'revisit'"))
    assert [record.payload for record in unmatched_revisits.collect()] == [None] * 10
    assert resolve_revisits(records.limit(0)).collect() == []


@pytest.mark.parametrize(
    "htmls", [[], ["é" * 500] * 30 + ["x" * 999] * 2 + [None, "", "y" * 1000]]
)
def test_archived_pages_match_reference_sql(spark, tmp_path, htmls):
    create_df(
        spark, [(n, None, html) for n, html in enumerate(htmls)], DDL
    ).write.parquet(str(tmp_path / "pages.parquet"))
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    actual = [tuple(row) for row in archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(actual) == sorted(connection.sql(ARCHIVED_PAGES_SQL).fetchall())
