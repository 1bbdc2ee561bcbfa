"""Tests for WARC archives: round trips, revisit records and single-record lookups."""

import base64
import hashlib
import re
from datetime import datetime, timezone

import pytest
import zstandard

from gaitkeeper.llm import queries, sql, warc
from gaitkeeper.operators import joins
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_table, row_multiset, frame, run_duckdb

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including a payload that mimics a WARC record and a URL that mimics a header.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/é", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://c.example/\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀",
    ),
    (5, "http://d.example/", "long " * 400_000),
    *[(6, "http://e.example/", "twice")] * 2,
]


def round_trip_warc(spark, archive_dir, pages=PAGES, **options):
    warc.write_warc(
        with_clashing_columns(frame(spark, PAGE_SCHEMA, pages)),
        str(archive_dir),
        **options,
    )
    return warc.read_warc(spark, str(archive_dir))


def test_round_trip_preserves_pages_and_deduplicates_payloads(either_spark, tmp_path):
    refers_to, expected = {1: 7, None: 7, 2: 3}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_page_id = refers_to.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_page_id else ("response", payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                original_page_id,
                len(payload),
                digest,
                stored_payload,
            )
        )
    records_df = round_trip_warc(either_spark, tmp_path / "an archive")
    assert row_multiset(records_df.drop("url", "record_id")) == row_multiset(expected)
    urls = dict(records_df.select("page_id", "url").collect())
    assert [urls[n] for n in (7, 2, 3)] == ["http://b.example/é", None, ""]
    assert urls[4] == "http://c.example/%0D%0AWARC-Type:%20x"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    revisits_df = round_trip_warc(spark, tmp_path / "a", min_revisit_bytes=1).filter(
        "record_type = 'revisit'"
    )
    assert row_multiset(revisits_df.select("page_id")) == row_multiset([(1,), (None,)])


def test_archive_decompresses_to_standard_warc_records(spark, tmp_path):
    round_trip_warc(
        spark, tmp_path / "a", captured_at=datetime(2024, 5, 1, tzinfo=timezone.utc)
    )
    records = []
    for path in (tmp_path / "a/data").iterdir():
        with zstandard.open(path) as stream:
            remaining = stream.read()
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            records.append(dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode())))
            content_length = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[content_length : content_length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[content_length + 4 :]
    assert [record["WARC-Date"] for record in records] == [
        "2024-05-01T00:00:00Z"
    ] * len(PAGES)
    records_by_page_id = {record.get("WARC-Page-ID"): record for record in records}
    assert (
        records_by_page_id["1"]["WARC-Refers-To"]
        == records_by_page_id["7"]["WARC-Record-ID"]
    )


def test_record_lookup_skips_other_frames(spark, tmp_path):
    pages_df = frame(
        spark, PAGE_SCHEMA, [(n, "http://a.example/", f"page {n}") for n in range(50)]
    )
    archive_dir = str(tmp_path / "a")
    warc.write_warc(pages_df.coalesce(1), archive_dir, frame_bytes=2_000)
    last_record = warc.read_warc(spark, archive_dir).filter("page_id = 49").first()
    # Deliberately corrupt the first frame.
    (path,) = (tmp_path / "a/data").iterdir()
    path.write_bytes(bytes(40) + path.read_bytes()[40:])

    requested_ids_df = frame(spark, "record_id string", [(last_record.record_id,)] * 2)
    assert warc.read_warc(spark, archive_dir, requested_ids_df).collect() == [
        last_record
    ]
    with pytest.raises(Exception, match="frame 0"):
        warc.read_warc(spark, archive_dir).collect()


def test_ignores_orphan_files_from_failed_task_attempts(spark, tmp_path):
    round_trip_warc(spark, tmp_path / "a")
    for path in list((tmp_path / "a/data").iterdir()):
        path.with_name(f"lost-{path.name}").write_bytes(path.read_bytes())
    assert warc.read_warc(spark, str(tmp_path / "a")).count() == len(PAGES)


def test_skewed_payload_is_deduplicated_to_one_response(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 200)
    pages = [(n, None, f"page {n}" if n % 3 else "hot") for n in range(3_000)]
    records_df = round_trip_warc(shuffling_spark, tmp_path / "a", pages)
    assert row_multiset(records_df.select("refers_to")) == {
        (None,): 2_001,
        (2_997,): 999,
    }


def test_empty_input_returns_no_records_and_existing_output_raises(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path / "a", []).collect() == []
    with pytest.raises(FileExistsError):
        round_trip_warc(spark, tmp_path / "a")


def test_archived_pages_query_matches_reference_sql(spark, sample_dir):
    actual = queries.archived_pages(spark, sample_dir).toArrow()
    assert_same_table(actual, run_duckdb(sample_dir, sql.ARCHIVED_PAGES))
