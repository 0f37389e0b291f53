"""Tests for WARC parsing and revisit resolution, using synthetic valid and corrupt archives."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from claimflow.llm.blocking.aliases import extract_http_redirects
from claimflow.llm.warc.records import parse_archives, read_archives
from claimflow.llm.warc.revisits import resolve_revisits
from claimflow.operators.frames import create_literal_df
from tests.llm.samples import collect_sorted_tuples, with_clashing_columns

URL = "http://site.example/a"
PROFILES = "http://netpreserve.org/warc/1.1/revisit"


def record(
    warc_type: str, record_id: str, minute, url, block: bytes, *fields: str
) -> bytes:
    date = (
        "soon"
        if minute is None
        else f"2025-03-09T{minute // 60:02}:{minute % 60:02}:00Z"
    )
    lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
    ]
    lines += [
        *fields,
        *[f"WARC-Target-URI: {url}"] * bool(url),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def build_http_response(status: int, headers, body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body


def response(
    record_id, minute, *headers, url=URL, status=200, fields=(), body=None
) -> bytes:
    block = build_http_response(
        status, headers, record_id.encode() if body is None else body
    )
    return record("response", record_id, minute, url, block, *fields)


def revisit(record_id, minute, *headers, url=URL, fields=()) -> bytes:
    profile = f"WARC-Profile: {PROFILES}/server-not-modified"
    return record(
        "revisit",
        record_id,
        minute,
        url,
        build_http_response(304, headers),
        profile,
        *fields,
    )


def parse_warc_contents(spark, *contents):
    rows = [("crawl.warc", content) for content in contents]
    return parse_archives(
        create_literal_df(spark, rows, {"path": "string", "content": "binary"})
    )


def outcomes(records) -> list[tuple]:
    return collect_sorted_tuples(
        resolve_revisits(records).select(
            "record_id", "outcome", "response_id", "payload"
        )
    )


def test_plain_and_gzipped_files_yield_same_records(spark, tmp_path):
    body = b"\xff\r\n\r\nWARC/1.1\r\n" + bytes(3_000_000)
    records = [
        record("warcinfo", "info", 0, None, b"software: test"),
        response("page", 1, "X-Long: one", "\ttwo", body=body, url=f"<{URL}>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    parsed_df = read_archives(spark, str(tmp_path)).withColumn(
        "second", F.unix_timestamp("warc_date") % 3600
    )
    assert collect_sorted_tuples(
        parsed_df.select("record_id", "second", "target_uri", "http_headers", "payload")
    ) == [
        *[("info", 0, None, None, b"software: test")] * 2,
        *[("page", 60, URL, [("X-Long", "one two")], body)] * 2,
    ]


def test_parses_header_folded_over_many_lines(spark):
    (row,) = parse_warc_contents(
        spark, response("r", 1, "X-Long:", " ", *[" word"] * 500_000)
    ).collect()
    assert row.http_headers == [("X-Long", " ".join(["word"] * 500_000))]


def test_reports_corruption_and_continues_parsing(spark):
    record_without_length = response("b", 1).replace(b"Content-Length", b"Length")
    contents = [
        b"junk\r\nmore junk\r\n"
        + response("a", 1)
        + record_without_length
        + response("c", 1),
        response("d", 1)[:-5],
        gzip.compress(response("e", 1)) + gzip.compress(response("f", 1))[:12],
        None,
        b"",
    ]
    assert collect_sorted_tuples(
        parse_warc_contents(spark, *contents).select("record_id", "problem")
    ) == [
        (None, "damaged compression"),
        (None, "data outside any record"),
        ("a", None),
        ("b", "no usable Content-Length"),
        ("c", None),
        ("d", "the archive ends inside the record"),
        ("e", None),
    ]


@pytest.mark.parametrize(
    "place", [0, 12, 50_000, -6], ids=["magic", "length", "body", "checksum"]
)
def test_corrupt_gzip_member_does_not_affect_other_records(spark, place):
    body = random.Random(1).randbytes(100_000)
    members = [
        bytearray(gzip.compress(response(record_id, 1, body=body)))
        for record_id in "abc"
    ]
    members[1][place] ^= 0xFF
    parsed_df = parse_warc_contents(spark, b"".join(members)).select(
        "record_id", "payload", "problem"
    )
    assert collect_sorted_tuples(parsed_df) == [
        (None, None, "damaged compression"),
        ("a", body, None),
        ("c", body, None),
    ]


def test_handles_arbitrary_gzip_member_boundaries_and_padding(spark):
    content = response("a", 1) + response("b", 1)
    members = [
        gzip.compress(content[start : start + 50])
        for start in range(0, len(content), 50)
    ]
    parsed_df = parse_warc_contents(
        spark,
        gzip.compress(content),
        b"".join([gzip.compress(b""), *members, bytes(9)]),
    )
    assert (
        collect_sorted_tuples(parsed_df.select("payload", "problem"))
        == [(b"a", None)] * 2 + [(b"b", None)] * 2
    )


def test_revisit_resolves_to_latest_prior_full_response_for_canonical_url(spark):
    etag = 'ETag: "1"'
    digest_profile = f"WARC-Profile: {PROFILES}/identical-payload-digest"
    records = parse_warc_contents(
        spark,
        revisit("too early", 1, etag),
        response("old", 1, etag),
        *[
            response("tie a", 2, etag),
            response("tie b", 2, etag),
            response("tie b", 2, etag),
        ],
        response("error", 3, etag, status=500),
        response("cut", 4, etag, fields=["WARC-Truncated: length"]),
        response("undated", None, etag, url=f"{URL}/b"),
        response("nowhere", 1, etag, url=None),
        *[revisit("twice", 5, etag, url="HTTP://Site.Example:80/a?utm_source=x#top")]
        * 2,
        response("later", 6, etag),
        revisit("other page", 7, etag, url=f"{URL}/b"),
        revisit("no url", 7, etag, url=None),
        revisit("no date", None, etag),
        record(
            "revisit",
            "other profile",
            7,
            URL,
            build_http_response(200, [etag]),
            digest_profile,
        ),
    )
    assert outcomes(
        with_clashing_columns(records, "outcome", "stored", "salt", "payload_key")
    ) == [
        ("no date", "incomplete_record", None, None),
        ("no url", "incomplete_record", None, None),
        ("other page", "no_earlier_response", None, None),
        ("too early", "no_earlier_response", None, None),
        *[("twice", "resolved", "tie b", b"tie b")] * 2,
    ]


def test_cache_validators_determine_revisit_outcome(spark):
    monday = "Last-Modified: Mon, 03 Mar 2025"
    friday = "last-modified: Fri, 07 Mar 2025"
    cases = {
        "weak selects strong": (['ETag: "1"'], ['etag: W/"1"'], "resolved"),
        "strong needs strong": (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        "tag beats date": (
            ['ETag: "1"', monday],
            ['ETag: "2"', monday],
            "validator_mismatch",
        ),
        "same date": (['ETag: "1"', monday], [monday], "resolved"),
        "other date": ([monday], [friday], "validator_mismatch"),
        "none at all": ([], [], "resolved"),
        "none shared": ([monday], ['ETag: "1"'], "unverified"),
    }
    contents = [
        response("r", 1, *stored_headers, url=f"{URL}/{index}")
        + revisit(name, 2, *revisit_headers, url=f"{URL}/{index}")
        for index, (name, (stored_headers, revisit_headers, _)) in enumerate(
            cases.items()
        )
    ]
    contents.append(
        response("r", 1, 'ETag: "1"', fields=["WARC-Payload-Digest: sha1:AA"])
    )
    contents.append(
        revisit("other digest", 2, 'ETag: "1"', fields=["WARC-Payload-Digest: sha1:BB"])
    )
    expected = {name: outcome for name, (*_, outcome) in cases.items()}
    actual = {
        name: outcome
        for name, outcome, *_ in outcomes(parse_warc_contents(spark, *contents))
    }
    assert actual == {**expected, "other digest": "validator_mismatch"}


def test_incomparable_digests_are_not_a_mismatch(spark):
    stored_digest = "sha1:" + "A" * 32
    digests = {
        "of the empty 304 body": "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "in another notation": "sha1:" + "0" * 40,
        "by another algorithm": "md5:" + "0" * 32,
    }
    records = parse_warc_contents(
        spark,
        response("r", 1, 'ETag: "1"', fields=[f"WARC-Payload-Digest: {stored_digest}"]),
        *[
            revisit(name, 2, 'ETag: "1"', fields=[f"WARC-Payload-Digest: {digest}"])
            for name, digest in digests.items()
        ],
    )
    assert outcomes(records) == [
        (name, "resolved", "r", b"r") for name in sorted(digests)
    ]


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Type: text/html",
        "Content-Length: 1",
        "Vary: a",
        "vary: b",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 3",
    ]
    (row,) = resolve_revisits(
        parse_warc_contents(
            spark, response("r", 1, *stored_headers), revisit("v", 2, *revisit_headers)
        )
    ).collect()
    assert [": ".join(field) for field in row.http_headers] == [
        *[
            "Content-Type: text/html",
            "Content-Length: 1",
            "X-Hop: old",
            "VARY: c",
            "Age: 3",
        ]
    ]


def test_resolution_matches_brute_force_with_skewed_urls_and_payloads(strained_spark):
    rng = random.Random(1)
    captures = [
        (f"r{index:03}", rng.randrange(200), f"{URL}/{max(rng.randrange(-20, 20), 0)}")
        for index in range(600)
    ]
    responses, revisits = captures[:60], captures[60:]
    bodies = {
        record_id: rng.choice([b"same", record_id.encode()])
        for record_id, *_ in responses
    }
    contents = [
        response(record_id, minute, url=url, body=bodies[record_id])
        for record_id, minute, url in responses
    ]
    contents += [
        revisit(record_id, minute, url=url) for record_id, minute, url in revisits
    ]
    expected = []
    for record_id, minute, url in revisits:
        candidates = [
            (resp_minute, resp_id)
            for resp_id, resp_minute, resp_url in responses
            if resp_url == url and resp_minute < minute
        ]
        _, latest_id = max(candidates, default=(None, None))
        expected.append(
            (
                record_id,
                "resolved" if latest_id else "no_earlier_response",
                latest_id,
                bodies.get(latest_id),
            )
        )
    assert outcomes(parse_warc_contents(strained_spark, *contents)) == expected


def test_empty_input_yields_no_revisits(spark):
    assert outcomes(parse_warc_contents(spark)) == []


def test_redirects_become_edges_to_absolute_urls(spark):
    records = parse_warc_contents(
        spark,
        response("m", 1, "location: ../b", status=301),
        response("r", 1, "Location: /c"),
    )
    assert collect_sorted_tuples(extract_http_redirects(records)) == [
        (URL, "http://site.example/b")
    ]
