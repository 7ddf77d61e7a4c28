"""Tests for reading WARC files and resolving revisit records. All records are synthetic."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from earshot.llm.revisits import resolve_revisits
from earshot.llm.urls import canonical_url
from earshot.llm.warc import parse_records, read_records
from tests.helpers import bag, make_df
from tests.llm.corpora import add_conflicting_columns

MONDAY = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
TUESDAY = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"

CANONICAL_URL_CASES = {
    "HTTP://User:pw@Example.COM.:80#top": "http://example.com/",
    "<https://example.com:443/a/./b/../c/..?b=2&utm_source=x&&a=1>": "https://example.com/a/?a=1&b=2",
    "https://example.com:80/%7euser/%2f%c3%A9%zz/.well-known?": "https://example.com:80/~user/%2F%C3%A9%zz/.well-known",
    "http://example.com/../../Case//x": "http://example.com/Case//x",
    "example.com/relative": None,
    "": None,
    None: None,
}


def record(record_id, url, minute, status, headers=(), payload=b"", fields=()):
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + payload
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {'soon' if minute is None else (datetime(2024, 1, 1) + timedelta(minutes=minute)).isoformat()}Z",
        *fields,
        f"Content-Length: {len(http_block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + http_block


def resolved(spark, records):
    return resolve_revisits(
        add_conflicting_columns(
            parse_records(
                add_conflicting_columns(make_df(spark, zip(records), "record binary"))
            )
        )
    )


def test_canonicalizes_urls(spark):
    assert (
        dict(
            make_df(spark, zip(CANONICAL_URL_CASES), "url string")
            .select("url", canonical_url("url"))
            .collect()
        )
        == CANONICAL_URL_CASES
    )


def test_splits_files_by_content_length_until_first_corrupt_record(spark, tmp_path):
    payload = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 50_000
    records = [
        record("é", "http://a.example/", 1, 200, ["X: folded", " line"], payload),
        record("b", "", 2, 304),
    ]
    compressed = b"".join(
        gzip.compress(raw_record + b"\r\n\r\n") for raw_record in records
    )
    contents = {
        "plain": b"\r\n\r\n".join(records),
        "zipped": compressed,
        "cut": compressed[:-60],
        "text": b"hi",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_records(spark, str(tmp_path))
    intact_records = [
        (name, raw_record) for name in ("plain", "zipped") for raw_record in records
    ]
    expected = [*intact_records, ("cut", records[0]), ("cut", None), ("text", None)]
    assert bag(
        (Path(row.file).name, row.record) for row in records_df.collect()
    ) == bag(expected)
    parsed = parse_records(records_df).filter("status = 200").first()
    assert (parsed.record_id, parsed.headers, parsed.payload) == (
        "é",
        [("x", "folded line")],
        payload,
    )


def test_as_of_join_matches_brute_force_with_skewed_urls(either_session):
    rng = random.Random(1)
    statuses = enumerate(rng.choices([200, 404, 304], [1, 1, 9], k=1500))
    captures = [
        (f"id{n:04d}", rng.choice([0, 0, n % 40]), 7 * rng.randrange(200), status)
        for n, status in statuses
    ]
    captures += [("only", 77, 0, 200), *[("again", 77, 5, 304)] * 400, *captures[:50]]
    records = [
        record(
            record_id,
            f"http://a.example/{page}#{record_id}",
            minute,
            status,
            payload=record_id.encode(),
        )
        for record_id, page, minute, status in captures
    ]
    expected = []
    for record_id, page, minute, _ in (
        capture for capture in captures if capture[3] == 304
    ):
        earlier = [
            (ts, other_id)
            for other_id, other_page, ts, status in captures
            if (other_page, status) == (page, 200) and ts < minute
        ]
        expected.append(
            (record_id, max(earlier)[1], max(earlier)[1].encode())
            if earlier
            else (record_id, None, None)
        )
    assert bag(
        resolved(either_session, records).select("record_id", "original_id", "payload")
    ) == bag(expected)


def test_cache_validators_determine_outcome(spark):
    cases = [
        (['ETag: "1"', MONDAY], ['ETag: "1"', TUESDAY], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', MONDAY], ['ETag: "2"', MONDAY], "validator_mismatch"),
        (['ETag: "1"', MONDAY], [MONDAY], "resolved"),
        ([MONDAY], [TUESDAY], "validator_mismatch"),
        ([MONDAY], ['ETag: "1"'], "unverifiable"),
        ([], [], "resolved"),
    ]
    records = [
        record(
            str(index),
            f"http://a.example/{index}",
            minute,
            status,
            headers,
            b"page" * (status == 200),
        )
        for index, case in enumerate(cases)
        for minute, status, headers in zip((1, 2), (200, 304), case)
    ]
    for minute, status in ((1, 200), (2, 304)):
        digest = f"WARC-Payload-Digest: sha1:{minute}"
        records.append(
            record("8", "http://b.example", minute, status, [MONDAY], fields=[digest])
        )
    rows = sorted(resolved(spark, records).collect())
    assert [row.outcome for row in rows] == [
        *(case[2] for case in cases),
        "validator_mismatch",
    ]
    assert all(
        (row.payload == b"page")
        == (row.headers is not None)
        == (row.outcome == "resolved")
        for row in rows
    )


def test_only_permitted_headers_are_updated(spark):
    stored_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: old",
        "X-Hop: stored",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: fresh",
        "Expires: never",
    ]
    records = [
        record("a", "http://a.example", 1, 200, stored_headers, b"page"),
        record("b", "http://a.example", 2, 304, revisit_headers),
    ]
    expected = [
        "content-length: 4",
        "server: old",
        "x-hop: stored",
        "set-cookie: c",
        "expires: never",
    ]
    assert list(map(": ".join, resolved(spark, records).first().headers)) == expected


def test_ignores_invalid_originals_and_reports_unmatched_revisits(spark):
    url = "http://a.example"
    records = [
        None,
        b"",
        b"\xff\r\n\r\n",
        record("short", url, 1, 200, (), b"page")[:-2],
    ]
    records += [record("undated", url, None, 200), record("same instant", url, 9, 200)]
    records += [
        record("cut", url, 2, 200, (), b"p", ["WARC-Truncated: length"]),
        record("nowhere", "", 1, 200),
    ]
    records += [
        record("a", url, 9, 304),
        record("b", url, None, 304),
        record("c", "", 9, 304),
    ]
    assert bag(resolved(spark, records).select("record_id", "outcome")) == bag(
        (record_id, "no_original") for record_id in "abc"
    )


@pytest.mark.parametrize("records", [[], [record("a", "http://a.example", 1, 200)]])
def test_returns_no_rows_without_revisits(spark, records):
    assert resolved(spark, records).isEmpty()
