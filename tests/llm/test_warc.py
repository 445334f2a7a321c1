"""Tests for writing WARC archives and reading them back through their index."""

import gzip

import pytest

from matchprint.llm import warc_records
from matchprint.llm.warc import WebArchive
from tests.comparing import collect_sorted_rows
from tests.llm.samples import PAGE_SCHEMA

# Synthetic pages and URLs; some mimic WARC record headers.
ROWS = [(n, f"https://s{n % 3}.example.org/{n}", f"<p>{n % 40}</p>") for n in range(50)]
ROWS += [
    (100 + n, "http://hot.example.com/#top", "<p>one and the same</p>")
    for n in range(40)
]
ROWS += [
    (200, None, None),
    (201, "", ""),
    (None, "http://example.org.test/", "é" * 500_000),
]
ROWS += [(202, "http://example.net/a b\r\nWARC-Type: x/ü", "\r\n\r\nWARC/1.1\r\n")] * 2
ROWS += [
    (60, "http://EXAMPLE.org", "\r\n\r\nWARC/1.1\r\n"),
    (61, "http://example-shop.org/", "x"),
]


def test_round_trip_with_revisits_and_index_lookups(tight, tmp_path):
    pages_df = tight.createDataFrame(ROWS, PAGE_SCHEMA).selectExpr("*", "1 AS payload")
    path = tmp_path / "a b%20"
    WebArchive.write(
        pages_df, str(path), min_revisit_bytes=1, file_bytes=3000, block_entries=4
    )
    archive = WebArchive(tight, str(path))
    captures = archive.with_payloads(archive.captures_of_pages(pages_df)).collect()
    actual = [(row.page_id, row.url, row.payload.decode()) for row in captures]
    assert sorted(actual, key=repr) == sorted(
        ((page_id, url, html or "") for page_id, url, html in ROWS), key=repr
    )
    assert all(row.payload_bytes == len(row.payload) for row in captures)
    expected_revisits = (
        {n: n + 40 for n in range(10)} | dict.fromkeys(range(100, 139), 139) | {60: 202}
    )
    assert {
        row.page_id: row.refers_to for row in captures if row.record_type == "revisit"
    } == expected_revisits

    urls_df = tight.sql(
        "SELECT explode(array('https://HOT.example.com/', 'http://s1.example.org/1', 'x://y')) AS url"
    )
    assert collect_sorted_rows(archive.captures_of_urls(urls_df).select("page_id")) == [
        (n,) for n in (1, *range(100, 140))
    ]
    domains_df = tight.sql("SELECT 'example.org' AS domain")
    assert collect_sorted_rows(
        archive.captures_of_domains(domains_df).select("page_id")
    ) == [(n,) for n in (*range(50), 60)]

    files = list((path / "records").glob("*.warc.gz"))
    assert len(files) > 8
    assert gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo"
    )
    with pytest.raises(FileExistsError):
        WebArchive.write(pages_df, str(path))


def test_empty_archive_returns_no_captures(spark, tmp_path):
    archive = WebArchive.write(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert (
        archive.captures_of_urls(
            spark.sql("SELECT 'http://example.org/' AS url")
        ).count()
        == 0
    )


def test_corrupted_payload_fails_digest_check():
    member = warc_records.build_page_record(
        1, "http://example.org/", b"abc", None, "2025-01-01T00:00:00Z"
    )
    assert (
        warc_records.read_record(member).payload_digest
        == "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    )
    # Corrupt the payload so it no longer matches the stored digest.
    with pytest.raises(ValueError, match="digest"):
        warc_records.read_record(
            gzip.compress(gzip.decompress(member).replace(b"\nabc", b"\nabd"))
        )
