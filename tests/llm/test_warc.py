"""Tests for WARC parsing and revisit resolution. All records are synthetic, some malformed."""

import gzip
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from rowferry.llm.frames import materialize
from rowferry.llm.warc import canonical_url, parse_records, resolve_revisits
from rowferry.llm.warc_files import read_records
from rowferry.session import create_small_dataframe
from tests.support import count_rows_by_value

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
START = datetime(2024, 3, 30, tzinfo=timezone.utc)


def record(record_id, url, offset_seconds, status, headers=(), payload=b"", **fields):
    http_response = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
    )
    fields = {
        "Type": "revisit" if status == 304 else "response",
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": (START + timedelta(seconds=offset_seconds)).isoformat(),
        "Profile": REVISIT_PROFILE_PREFIX + "server-not-modified",
    } | fields
    lines = [f"WARC-{field}: {value}" for field, value in fields.items() if value]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"content-length: {len(http_response)}", "", ""]
    )
    return warc_header.encode() + http_response + b"\r\n\r\n"


def parse_test_records(spark, records):
    rows = [(raw, 1, 2) for raw in records]
    return parse_records(
        create_small_dataframe(spark, rows, "record binary, at int, url int")
    )


def parse_and_resolve(spark, records):
    return resolve_revisits(materialize(parse_test_records(spark, records))).collect()


def test_files_are_split_by_content_length(spark, tmp_path):
    nested_record = record("inner", "http://a.test/", 0, 200)
    records = [
        record("a", "http://a.test/", 0, 200, payload=nested_record),
        record("b", None, 1, 304),
    ]
    compressed = b"".join(map(gzip.compress, records))
    (tmp_path / "plain.warc").write_bytes(b"junk\n".join(records))
    (tmp_path / "whole.warc.gz").write_bytes(compressed)
    (tmp_path / "cut.warc.gz").write_bytes(compressed[:-60])
    parsed_df = parse_records(read_records(spark, str(tmp_path))).select(
        "record_id", "payload"
    )
    assert count_rows_by_value(parsed_df) == {
        ("a", nested_record): 3,
        ("b", b""): 2,
        (None, b""): 1,
    }


def test_records_are_parsed_bytewise(spark):
    payload = b"\xff\x00\r\n\r\nWARC/1.1" * 20_000
    full_record = record(
        "a", "<http://é.test/>", 0, 200, ["ETag:  é ", "X: 1,", "\t2", "junk"], payload
    )
    valid, truncated, *malformed = parse_test_records(
        spark, [full_record, full_record[:-10], b"", b"\xffjunk", None]
    ).collect()
    assert (valid.url, valid.status, valid.truncated) == ("http://é.test/", 200, False)
    assert (valid.headers, valid.payload) == ([("etag", "é"), ("x", "1, 2")], payload)
    assert truncated.truncated
    assert [(row.warc_type, row.headers, row.payload) for row in malformed] == [
        (None, [], b"")
    ] * 3


def test_urls_are_canonicalized(spark):
    cases = [
        ("HTTP://Host.Test:80", "http://host.test/"),
        (
            "https://host.test:443/A?b=2&utm_source=x&a=1#top",
            "https://host.test/A?a=1&b=2",
        ),
        ("https://host.test:80/?gclid=1", "https://host.test:80/"),
        ("host.test/a", None),
        (None, None),
    ]
    urls_df = create_small_dataframe(spark, cases, "url string, expected string")
    assert count_rows_by_value(
        urls_df.select("url", canonical_url(F.col("url")))
    ) == count_rows_by_value(cases)


def test_revisits_resolve_to_latest_full_response_when_validators_match(spark):
    url = "http://host.test/page"
    last_modified = "Last-Modified: Mon"
    stored_headers = [
        'ETag: "2"',
        last_modified,
        "Content-Length: 3",
        "Set-Cookie: old",
        "Vary: Accept",
    ]
    revisit_headers = [
        'ETag: W/"2"',
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 1",
    ]
    revisit_headers += ["Set-Cookie: a", "Set-Cookie: b"]
    records = [
        record("old", url, 10, 200, ['ETag: "1"'], b"one"),
        record("new 0", url, 20, 200, ['ETag: "0"'], b"tie"),
        *[
            record(
                "new 1", "HTTP://HOST.test:80/page#x", 20, 200, stored_headers, b"two"
            )
        ]
        * 2,
        record("error", url, 21, 500),
        record("part", url, 22, 200, Truncated="length"),
        record("later", url, 30, 200, ['ETag: "3"']),
        record("by tag", url, 30, 304, revisit_headers),
        *[record("by date", url, 25, 304, [last_modified])] * 2,
        record("stale tag", url, 25, 304, ['ETag: "1"', last_modified]),
        record("bare", url, 25, 304),
        record("too early", url, 10, 304, ['ETag: "1"']),
        record("no url", None, 25, 304),
        record("no date", url, 25, 304, Date="soon"),
        record(
            "same digest",
            url,
            25,
            304,
            Profile=REVISIT_PROFILE_PREFIX + "identical-payload-digest",
        ),
        None,
    ]
    rows = parse_and_resolve(spark, records)
    assert count_rows_by_value(
        (r.record_id, r.resolution, r.response_id, r.payload, r.at) for r in rows
    ) == count_rows_by_value(
        [
            ("by tag", "resolved", "new 1", b"two", 1),
            *[("by date", "resolved", "new 1", b"two", 1)] * 2,
            ("stale tag", "validator_mismatch", "new 1", None, 1),
            ("bare", "unvalidated", "new 1", b"two", 1),
            ("too early", "no_earlier_response", None, None, 1),
            ("no url", "no_earlier_response", None, None, 1),
            ("no date", "no_earlier_response", None, None, 1),
        ]
    )
    (merged_headers,) = (row.headers for row in rows if row.record_id == "by tag")
    retained_headers = [
        ("last-modified", "Mon"),
        ("content-length", "3"),
        ("vary", "Accept"),
    ]
    assert merged_headers == [
        *retained_headers,
        ("etag", 'W/"2"'),
        ("set-cookie", "a"),
        ("set-cookie", "b"),
    ]


def test_revisits_resolve_across_time_buckets_in_long_history(spark):
    rng, visits = random.Random(0), []
    for i in range(1500):
        offset_seconds = round(rng.uniform(-1, 1) * rng.choice([3, 3e3, 3e9]), 1)
        url = rng.choice(["http://hot.test/", f"http://cold.test/{i % 40}"])
        visits.append(
            (f"{i:04}", url, offset_seconds, rng.choices([200, 304], [1, 6])[0])
        )
    expected = []
    for record_id, url, offset_seconds, _ in (
        visit for visit in visits if visit[3] == 304
    ):
        earlier_responses = [
            (t, response_id)
            for response_id, u, t, status in visits
            if (u, status) == (url, 200) and t < offset_seconds
        ]
        expected.append((record_id, max(earlier_responses, default=(0, None))[1]))
    rows = parse_and_resolve(spark, [record(*visit) for visit in visits])
    assert count_rows_by_value(
        (row.record_id, row.response_id) for row in rows
    ) == count_rows_by_value(expected)


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve(spark, []) == []
