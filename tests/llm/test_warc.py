"""Tests for WARC reading, writing and recovery. All pages and records are synthetic, and corruption is deliberate."""

import gzip
import hashlib
import io
import tracemalloc
from itertools import accumulate
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import warc, warc_format
from creditloom.llm.queries import archived_pages
from creditloom.llm.warc_format import (
    FileBytes,
    Gap,
    Record,
    serialise_record,
    scan_archive,
)
from creditloom.operators import skew
from tests.llm.support import (
    assert_matches_reference_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    generate_text(30, seed).encode() + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08" * (seed % 2)
    for seed in range(6)
]
RECORDS = [
    serialise_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:test:{index}>",
            "WARC-Date": "2024-01-01",
        },
        block,
    )
    for index, block in enumerate(BLOCKS)
]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]
FOLDED_HEADER_RECORD = RECORDS[0].replace(
    b"WARC-Date", b"Comment: one\r\n two\r\n\tthree\r\nWARC-Date"
)


def recover_blocks(archive: bytes) -> list[bytes]:
    return [part.block for part in scan_archive(archive) if isinstance(part, Record)]


def test_archived_pages_matches_reference_sql(spark, samples):
    assert_matches_reference_sql(
        archived_pages(spark, samples), "archived_pages", samples, "pages"
    )


@settings(deadline=None, max_examples=500)
@given(
    st.sampled_from([RECORDS, GZIP_MEMBERS]),
    st.integers(0, 2_400),
    st.integers(0, 500),
    st.binary(max_size=40),
)
def test_recovers_all_records_outside_corrupted_range(
    chunks, start, num_removed, inserted
):
    archive = b"".join(chunks)
    offsets = list(accumulate(map(len, chunks), initial=0))
    corrupted = archive[:start] + inserted + archive[start + num_removed :]
    intact = [
        block
        for block, a, b in zip(BLOCKS, offsets, offsets[1:])
        if b <= start or a >= start + num_removed
    ]
    assert set(intact) <= set(recover_blocks(corrupted)) <= set(BLOCKS)

    parts = list(scan_archive(corrupted))
    assert [part.start for part in parts] + [len(corrupted)] == [0] + [
        part.end for part in parts
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.sampled_from([[FOLDED_HEADER_RECORD, *RECORDS], GZIP_MEMBERS]),
    st.integers(0, 2_400),
    st.integers(0, 500),
    st.lists(
        st.sampled_from(
            [b"\r", b"\n", b"\r\n", b" ", b"a:", b"WARC/1.0\r\n", b"\x1f\x8b\x08"]
        ),
        max_size=6,
    ),
    st.integers(1, 60),
)
def test_buffered_scan_matches_in_memory_scan(
    chunks, start, num_removed, inserted, block_bytes
):
    archive = b"".join(chunks)
    corrupted = archive[:start] + b"".join(inserted) + archive[start + num_removed :]
    with patch.object(warc_format, "_SEARCH_BYTES", len(corrupted) + 1):
        expected = list(scan_archive(corrupted))
    with patch.object(warc_format, "_SEARCH_BYTES", block_bytes):
        assert (
            list(scan_archive(FileBytes(io.BytesIO(corrupted), block_bytes)))
            == expected
        )


def test_folded_and_long_header_fields_are_not_truncated():
    (record,) = scan_archive(FOLDED_HEADER_RECORD.replace(b"three", b"three" * 100_000))
    assert record.fields["comment"] == "one two " + "three" * 100_000


def test_scanning_large_gap_uses_bounded_memory(tmp_path):
    gap_end = 200 << 20
    with (tmp_path / "holed.warc.gz").open("w+b") as file:
        file.write(GZIP_MEMBERS[0])
        file.seek(gap_end)
        file.write(GZIP_MEMBERS[2])
        tracemalloc.start()
        try:
            before, gap, after = scan_archive(FileBytes(file))
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
    assert (before.block, gap.start, gap.end, after.block) == (
        BLOCKS[0],
        len(GZIP_MEMBERS[0]),
        gap_end,
        BLOCKS[2],
    )
    assert peak < 16 << 20


@pytest.mark.parametrize(
    ("unit", "reason"),
    [
        (
            RECORDS[0].replace(BLOCKS[0], BLOCKS[0].swapcase()),
            "doesn't match its digest",
        ),
        (RECORDS[0].replace(b"Length: ", b"Length: 9"), "doesn't end where"),
        (RECORDS[0].replace(b"Length: ", b"Length: -"), "no number"),
        (RECORDS[0].replace(b"WARC-Date", b"Date"), "no field warc-date"),
        (RECORDS[0][:25], "comes twice"),
        (GZIP_MEMBERS[0][:-8] + bytes(8), "corrupt"),
    ],
)
def test_gap_reports_failure_reason(unit, reason):
    gap, record = scan_archive(unit + RECORDS[2])
    assert (gap.start, gap.end, record.block) == (
        0,
        len(unit),
        BLOCKS[2],
    ) and reason in gap.reason


def test_gzip_member_allows_multiple_records_within_size_limit():
    archive = gzip.compress(RECORDS[0] + b"junk" + RECORDS[1])
    assert [type(part) for part in scan_archive(archive)] == [Record, Gap, Record]
    assert list(scan_archive(archive, 100)) == [
        Gap(0, len(archive), "the gzip member holds more than 100 bytes")
    ]


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
def test_truncated_member_yields_complete_records_without_duplicates(level):
    archive = gzip.compress(b"".join(RECORDS), level)[:-40]
    assert recover_blocks(archive) == BLOCKS[:5]
    assert list(scan_archive(archive))[-1] == Gap(
        0, len(archive), "the gzip member is cut off"
    )


def test_corrupt_member_yields_only_records_with_valid_digests():
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:long>",
        "WARC-Date": "2024-01-01",
    }
    record_without_digest = RECORDS[2].replace(b"WARC-Block-Digest", b"Comment")
    long_record = serialise_record(fields, generate_text(20_000, 0).encode())
    member = gzip.compress(
        RECORDS[0] + record_without_digest + RECORDS[4] + long_record
    )
    assert recover_blocks(member[:-500] + bytes(500) + GZIP_MEMBERS[5]) == [
        BLOCKS[0],
        BLOCKS[4],
        BLOCKS[5],
    ]


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_edge_case_pages_round_trip_as_standard_gzip(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    large = "é" * 500
    small = "x" * 999
    huge = "WARC/1.1\r\n\r\n\0" * 1_400_000
    htmls = [None, "", small, small, large, large, large, huge, "after"]
    url = "http://example.org/a b\r\nWARC-Type: x"
    rows = [
        (page_id, url if page_id % 2 else None, html)
        for page_id, html in enumerate(htmls)
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, [*rows, rows[6], (None, None, "lost")])
    warc.write_archives(with_conflicting_columns(pages_df), str(tmp_path / "out"))

    index = collect_sorted_rows(
        warc.build_page_index(warc.read_archives(spark, str(tmp_path / "out")))
    )
    payloads = [(html or "").encode() for html in htmls]
    record_info = [
        ("revisit", 6) if page_id in (4, 5) else ("response", None)
        for page_id in range(9)
    ]
    assert index == [
        (i, len(data), hashlib.sha1(data).hexdigest(), *record_info[i])
        for i, data in enumerate(payloads)
    ]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert [type(part) for part in scan_archive(decompressed)] == [Record] * 9


@pytest.mark.parametrize(
    "whole_file_bytes", [0, len(RECORDS[3]) + 4, warc.WHOLE_FILE_BYTES]
)
def test_read_archives_recovers_valid_records_and_quarantines_gaps(
    spark, tmp_path, whole_file_bytes
):
    (tmp_path / "cut #1 at 50%20.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:50] + GZIP_MEMBERS[2]
    )
    (tmp_path / "plain.warc").write_bytes(b"junk" + RECORDS[3])
    (tmp_path / "empty.warc").write_bytes(b"")
    contents_df = warc.read_archives(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    )
    payloads = [row.payload for row in contents_df.filter("reason IS NULL").collect()]
    assert sorted(payloads) == sorted([BLOCKS[0], BLOCKS[2], BLOCKS[3]])
    assert collect_sorted_rows(
        warc.get_quarantined_gaps(contents_df).select("offset", "length")
    ) == [(0, 4), (len(GZIP_MEMBERS[0]), 50)]


def test_revisit_with_missing_response_has_no_payload(spark, tmp_path):
    pages_df = spark.range(40).selectExpr(
        "id AS page_id", "'http://example.org' AS url", "repeat('x', 1000) AS html"
    )
    warc.write_archives(pages_df, str(tmp_path / "out"), archive_bytes=1_000)
    assert max(path.stat().st_size for path in tmp_path.rglob("*.warc.gz")) < 1_600
    contents_df = warc.read_archives(spark, str(tmp_path / "out")).filter(
        "record_type != 'response'"
    )
    assert collect_sorted_rows(warc.build_page_index(contents_df)) == [
        (page_id, None, None, "revisit", None) for page_id in range(39)
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(create_df(spark, PAGE_SCHEMA, []), str(tmp_path / "out"))
    assert (
        collect_sorted_rows(
            warc.build_page_index(warc.read_archives(spark, str(tmp_path / "out")))
        )
        == []
    )
