import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tracegrade.llm.revisits import resolve_revisits
from tracegrade.llm.urls import canonicalize_url
from tracegrade.llm.warc import parse_records, read_records
from tracegrade.runtime.bounds import create_local_df

# All archives, hosts and headers here are synthetic test data.


def record(
    record_id: str,
    url: str,
    offset_seconds: int | None,
    headers=(),
    body: bytes | None = None,
    status=None,
) -> bytes:
    status = status or (304 if body is None else 200)
    http_block = "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + (
        body or b""
    )
    date = (
        "soon"
        if offset_seconds is None
        else (
            datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)
        ).isoformat()
    )
    fields = {
        "Type": "revisit" if body is None else "response",
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": date,
    }
    warc_headers = "".join(
        f"WARC-{field}: {value}\r\n" for field, value in fields.items()
    )
    return (
        f"WARC/1.1\r\n{warc_headers}Content-Length: {len(http_block)}\r\n\r\n".encode()
        + http_block
        + b"\r\n\r\n"
    )


def make_captures_df(spark, records):
    parsed_df = parse_records(
        create_local_df(
            spark, [(data, "x") for data in records], "record binary, status string"
        )
    )
    return parsed_df.withColumns(
        dict.fromkeys(
            ["full", "capture", "response", "outcome", "number"], lit("extra")
        )
    )


def test_canonicalizes_urls(spark):
    expected_by_url = {
        "<HTTP://user@Site.Test.:80?b=2&utm_source=x&a=1#top>": "http://site.test/?a=1&b=2",
        "https://site.test:443/A/b?": "https://site.test/A/b",
        "https://site.test:80/": "https://site.test:80/",
        "site.test/a": None,
        "": None,
        None: None,
    }
    urls_df = create_local_df(spark, zip(expected_by_url), "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect())
        == expected_by_url
    )


def test_resolve_revisits_checks_validators_merges_headers_and_handles_malformed_records(
    spark,
):
    body = b"\xff\x00\r\n\r\n" + b"x" * 3_000_000
    original_headers = [
        'ETag: "1"',
        "Last-Modified: then",
        "Content-Length: 9",
        "Link: a",
        "Link: b",
        "TE: x",
        "X-Old: o\r\n k",
    ]
    revisit_headers = [
        'etag: "1"',
        "LINK: c",
        "Content-Length: 0",
        "Content-Encoding: br",
        "Connection: X-Hop",
        "X-Hop: h",
    ]
    records = [
        record("full", "http://a.test/é", 10, original_headers, body),
        record("error", "http://a.test/é", 15, [], b"gone", status=500),
        record("weak", "http://b.test/", 10, ['ETag: W/"1"'], b""),
        record("merged", "HTTP://A.test:80/é#x", 20, revisit_headers),
        record("by weak tag", "http://a.test/é", 20, ['ETag: W/"1"']),
        record("by date", "http://a.test/é", 20, ["Last-Modified: then"]),
        record("bare", "http://b.test/", 20),
        record(
            "other tag", "http://a.test/é", 20, ['ETag: "2"', "Last-Modified: then"]
        ),
        record("other date", "http://a.test/é", 20, ["Last-Modified: now"]),
        record("strong against weak", "http://b.test/", 20, ['ETag: "1"']),
        record("same instant", "http://a.test/é", 10),
        record("never fetched", "http://c.test/", 20),
        record("no date", "http://a.test/é", None),
        record("no url", "", 20),
        record("other profile", "http://a.test/é", 20, status=200),
        *(None, b"", b"rubbish"),
    ]
    rows = resolve_revisits(make_captures_df(spark, records + records[:4])).collect()
    outcomes = dict.fromkeys(["merged", "by weak tag", "by date", "bare"], "resolved")
    outcomes |= dict.fromkeys(
        ["other tag", "other date", "strong against weak"], "validator_mismatch"
    )
    outcomes |= dict.fromkeys(["same instant", "never fetched"], "no_earlier_response")
    outcomes |= dict.fromkeys(["no date", "no url"], "unplaceable")
    assert sorted((row.record_id, row.outcome) for row in rows) == sorted(
        [*outcomes.items(), ("merged", "resolved")]
    )
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome != "resolved")
        for row in rows
    )
    merged = next(row for row in rows if row.record_id == "merged")
    assert (merged.payload == body, merged.response_id, merged.validator) == (
        True,
        "full",
        "etag",
    )
    retained_headers = [
        ("last-modified", "then"),
        ("content-length", "9"),
        ("x-old", "o k"),
    ]
    assert merged.headers == [*retained_headers, ("etag", '"1"'), ("link", "c")]


def test_empty_archive_has_no_revisits(spark):
    assert resolve_revisits(make_captures_df(spark, [])).collect() == []


@pytest.mark.parametrize("stream_above", [0, 300, 2**20])
def test_read_records_splits_files_and_reports_corrupt_records(
    spark, tmp_path, stream_above
):
    first = record("1", "http://a.test/", 1, body=b"WARC/1.1\r\n\r\n")
    second = record("2", "http://a.test/", 2)
    (tmp_path / "plain é #1 100%25.warc").write_bytes(first + second)
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)
    )
    (tmp_path / "short.warc").write_bytes(first + second[:-12])
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "endless.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 9999999999\r\n\r\n"
    )
    rows = read_records(spark, str(tmp_path), stream_above).collect()
    assert (
        sorted(row.record + b"\r\n\r\n" for row in rows if row.record)
        == [first] * 3 + [second] * 2
    )
    errors = [(row.file.rsplit("/")[-1], row.error) for row in rows if row.error]
    assert sorted(errors) == [
        ("endless.warc", "a record is longer than a row can be"),
        ("short.warc", "the last record is cut short"),
    ]
