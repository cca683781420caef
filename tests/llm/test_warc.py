"""Test WARC round trips and compare the merged capture index with a plain sort. All pages are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from cohortline.llm import capture_index
from cohortline.llm.capture_index import capture_histories, index_captures, url_key
from cohortline.llm.loser_tree import merge_runs
from cohortline.llm.queries import archived_pages
from cohortline.llm.warc import read_archives, resolve_revisits, write_archives
from tests.helpers import settings
from tests.llm.samples import assert_rows, body

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
PLAIN_RECORD = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


@given(st.lists(st.lists(st.integers(0, 9), max_size=8).map(sorted), max_size=9))
def test_loser_tree_merge_is_stable(runs):
    assert list(merge_runs(runs)) == sorted(
        (key, run_index) for run_index, run in enumerate(runs) for key in run
    )


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://user@www.Example.org:443/A?y=2&x=1#top")
        == "org,example)/a?x=1&y=2"
    )
    assert url_key("http://m.example.org:8080") == "org,example,m:8080)/"


@given(st.text("a.:/?#@[\0\n8"))
def test_url_key_handles_malformed_urls(url):
    assert "\0" not in url_key(url)


def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, no_broadcasts
):
    rows = [
        (page_id, f"http://a.test/{page_id}", "<p>same</p>") for page_id in range(1500)
    ]
    rows += [
        (None, "http://b.test", "<p>same</p>"),
        (1499, "http://a.test/1499", "<p>same</p>"),
        (-1, None, None),
    ]
    rows += [
        (-2, "", ""),
        (2000, "a b\r\nWARC-Type: x", PLAIN_RECORD.decode() + "é\0"),
        (2001, "x", "ab" * 9_000_000),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "1 AS content", "1 AS original"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))

    def build_expected_row(page_id, html):
        digest = base64.b32encode(hashlib.sha1(body(html)).digest()).decode()
        response_id = {"<p>same</p>": 1499, "": -1}.get(html, page_id)
        return (
            page_id,
            len(body(html)),
            digest,
            *(
                ("response", None)
                if page_id == response_id
                else ("revisit", response_id)
            ),
        )

    index_df = archived_pages(spark, str(tmp_path))
    assert_rows(
        index_df.select(index_df.columns[:5]),
        [build_expected_row(page_id, html) for page_id, _, html in rows],
    )


@pytest.fixture
def local_time(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        yield


def test_index_is_globally_sorted_with_valid_record_offsets(
    spark, tmp_path, monkeypatch, local_time
):
    monkeypatch.setattr(capture_index, "CAPTURES_PER_RANGE", 40)
    pages = spark.range(900).selectExpr(
        "id AS page_id",
        "IF(id % 3 = 0, 'http://hot.test/', 'https://www.site' || id % 7 || '.test/' || id % 11) AS url",
        "'<p>' || id % 400 || '</p>' AS html",
        "timestamp_seconds(1700000000 + id * 7919 % 500) AS captured_at",
    )
    write_archives(pages, str(tmp_path / "out"), records_per_archive=50)
    index_df = index_captures(read_archives(spark, str(tmp_path / "out")))
    sorted_rows = sorted(index_df.collect(), key=lambda row: row.position)
    capture_counts = Counter()
    assert [row.position for row in sorted_rows] == list(range(900))
    expected_captures = [(url_key(row.url), row.captured_at) for row in pages.collect()]
    assert [(row.url_key, row.captured_at) for row in sorted_rows] == sorted(
        expected_captures
    )
    for row in sorted_rows:
        capture_counts[row.url_key] += 1
        gzip_member = Path(urlparse(row.archive).path).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert row.capture_no == capture_counts[
            row.url_key
        ] and f"\nPage-ID: {row.page_id}\r".encode() in gzip.decompress(gzip_member)
    assert_rows(
        capture_histories(index_df).select("url_key", "n_captures"),
        capture_counts.items(),
    )


def test_reads_uncompressed_archives_and_rejects_truncated_archives(spark, tmp_path):
    (tmp_path / "whole.warc").write_bytes(PLAIN_RECORD * 2)
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(PLAIN_RECORD)[:-9])
    records = read_archives(spark, str(tmp_path / "whole.warc"))
    assert_rows(
        records.select("offset", "payload"), [(0, b"hi"), (len(PLAIN_RECORD), b"hi")]
    )
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_revisits_resolve_to_response_payloads(spark, no_broadcasts):
    unchanged = [("response", "A", b"hot")] * 2 + [
        ("response", "B", b""),
        ("response", "C", b"alone"),
    ]
    unchanged += [
        ("revisit", "absent", None),
        ("revisit", None, None),
        (None, None, None),
    ]
    resolved = [("revisit", "A", b"hot")] * 1500 + [("revisit", "B", b"")]
    rows = unchanged + [
        (record_type, digest, None) for record_type, digest, _ in resolved
    ]
    records = spark.createDataFrame(
        rows, "record_type STRING, payload_digest STRING, payload BINARY"
    ).coalesce(2)
    records = records.selectExpr("*", "1 AS record", "2 AS _slice")
    assert_rows(
        resolve_revisits(records), [(*row, 1, 2) for row in unchanged + resolved]
    )
    assert resolve_revisits(records.limit(0)).collect() == []


def test_empty_table_produces_empty_index(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).collect() == []
