from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.building import collect_multiset, generate_text, read_sample_rows
from toolcast.llm import warc
from toolcast.llm.jobs import archived_pages
from toolcast.llm.warc import assemble_captures, read_records, write_archives

CAPTURE_TIME = datetime(2020, 1, 2, 3, 4, 5)
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
# Synthetic test data, including URLs and payloads that mimic WARC record framing.
EDGE_CASE_PAGES = [
    (5, "http://a.example/x?q=1#part", "same"),
    (3, "http://b.example/é y\r\nWARC-Type: forged", "same"),
    (3, "http://b.example/é y\r\nWARC-Type: forged", "same"),
    (None, "http://c.example", "same"),
    (-1, None, None),
    (8, "", ""),
    (9, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n漢\x00"),
    (10, "http://e.example/", "long " * 3_500_000),
]


def pages(spark, rows):
    """Build a pages DataFrame with extra columns that collide with the writer's internal column names."""
    schema = "page_id long, url string, html string, payload string, digest string, first string"
    return spark.createDataFrame(
        [(*row, "p", "d", "f") for row in rows], schema
    ).coalesce(3)


def expected_summary(rows):
    first_page_by_payload, summary = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", first_page_by_payload[payload])
            if payload in first_page_by_payload
            else ("response", None)
        )
        summary[
            page_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
        first_page_by_payload.setdefault(payload, page_id)
    return summary


def record(record_type, record_id, *concurrent_ids, block=b"", more=""):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_sample_round_trips_through_archives(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", ["page_id", "url", "html"])
    assert collect_multiset(
        archived_pages(spark, sample_dir), *SUMMARY_COLUMNS
    ) == expected_summary(rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(spark, tmp_path, rows):
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_multiset(
        archived_pages(spark, str(tmp_path)), *SUMMARY_COLUMNS
    ) == expected_summary(rows)


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES[4:7],
        (1, "http://a.example/p?q#r", "large"),
        (2, "http://b.example", "large"),
    ]
    write_archives(
        pages(spark, rows), str(tmp_path / "crawl"), CAPTURE_TIME, min_revisit_bytes=5
    )
    captures = assemble_captures(read_records(spark, str(tmp_path / "crawl"))).collect()
    captures_by_page = {int(row.metadata[0].fields.split()[1]): row for row in captures}
    assert {
        page_id: (row.response.record_type, row.response.payload)
        for page_id, row in captures_by_page.items()
    } == {
        **{page_id: ("response", (html or "").encode()) for page_id, _, html in rows},
        2: ("revisit", b""),
    }
    assert captures_by_page[2].response.refers_to == captures_by_page[1].capture_id
    assert (
        captures_by_page[1].request.http_head == "GET /p?q HTTP/1.1\r\nHost: a.example"
    )
    assert captures_by_page[1].response.date == "2020-01-02T03:04:05Z"
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages(spark, rows), str(tmp_path / "crawl"), CAPTURE_TIME)


def test_files_have_bounded_size_and_one_gzip_member_per_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "BLOCK_BYTES", 5000)
    rows = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id, 100))
        for page_id in range(200)
    ]
    write_archives(
        pages(spark, rows), str(tmp_path / "crawl"), CAPTURE_TIME, archive_bytes=10_000
    )
    type_counts = Counter()
    for path in (tmp_path / "crawl").glob("*.warc.gz"):
        remaining = path.read_bytes()
        assert len(remaining) < 15_000
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
            assert (
                int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
            )
            type_counts[re.search(rb"WARC-Type: (\w+)", header)[1]] += 1
            remaining = decompressor.unused_data
    assert type_counts == {b"request": 200, b"response": 200, b"metadata": 200}


def test_concurrent_to_links_resolve_in_both_directions_and_across_files(
    spark, tmp_path
):
    first = (
        record("warcinfo", "i")
        + record("response", "r1")
        + record("request", "q2")
        + record("resource", "r3")
    )
    second = (
        record("request", "q1", "r1")
        + record("metadata", "m1", "r1", "q1")
        + record("metadata", "m2", "r1")
    )
    second += (
        record("revisit", "r2", "q2")
        + record("metadata", "m3", "q2")
        + record("request", "lost", "absent")
    )
    (tmp_path / "a.warc").write_bytes(first)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(second + first))
    captures = assemble_captures(read_records(spark, str(tmp_path))).orderBy(
        "capture_id"
    )
    assert list(
        map(
            tuple,
            captures.select(
                "capture_id", "request.record_id", "metadata.record_id"
            ).collect(),
        )
    ) == [
        ("<r1>", "<q1>", ["<m1>", "<m2>"]),
        ("<r2>", "<q2>", ["<m3>"]),
        ("<r3>", None, []),
    ]


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        record("response", "r", block=b"payload")[:-8],
        record(
            "response",
            "r",
            block=b"payload",
            more=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n",
        ),
        gzip.compress(record("response", "r"))[:-9],
        b"not an archive",
    ],
    ids=["short", "digest", "gzip", "other"],
)
def test_corrupt_archive_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(PythonException, match="Damaged archive .*bad.warc"):
        read_records(spark, str(tmp_path)).collect()
