"""Web archives and their derivatives. All records are made up for the tests."""

import base64
import gzip
import hashlib
import json

import pytest
from pyspark.errors import PythonException

from claimloom.llm import warc
from claimloom.llm.derivatives import build_derivatives, derive_records
from tests.llm.corpus import sort_rows, with_conflicting_columns

PAGE = "<title>Café</title><p>Crème <a href='/b?x=1&amp;y'>brûlée</a><p>WARC/1.1"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def make_response_record(record_id, block, *headers):
    return [("WARC-Type", "response"), ("WARC-Record-ID", record_id), *headers], block


def group_by_source_record(records_df):
    """Group derived records by source record ID and WARC type, verifying block digests."""
    grouped = {}
    for row in records_df.collect():
        headers = dict(row.headers)
        assert headers["WARC-Block-Digest"] == sha1(row.block)
        by_type = grouped.setdefault(headers.get("WARC-Refers-To"), {})
        by_type[headers["WARC-Type"]] = (headers, bytes(row.block))
    return grouped


def test_builds_linked_derivatives_from_handwritten_archive(spark, tmp_path):
    body = PAGE.encode("latin-1")
    block = make_http_response(
        body, "Content-Type: text/html; charset=ISO-8859-1", "Link: a", "Link: b"
    )
    raw_headers = (
        "WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
        "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:1>\r\n"
        "WARC-Target-URI: http://a.test/\r\nWARC-Date: 2026-01-02T03:04:05Z\r\n"
        f"X-Note: folded\r\n  line\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
        f"WARC-Block-Digest: {sha1(b'wrong')}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    (tmp_path / "_a crawl é%20.warc").write_bytes(
        raw_headers.encode() + block + b"\r\n\r\n"
    )

    derived = group_by_source_record(
        build_derivatives(spark, tmp_path, tmp_path / "out")
    )
    assert list(derived) == ["<urn:x:1>"]
    (metadata_headers, metadata), (text_headers, text) = map(
        derived["<urn:x:1>"].get, ("metadata", "conversion")
    )
    assert text.decode() == "Crème brûlée\nWARC/1.1"
    assert (
        text_headers["WARC-Concurrent-To"]
        == metadata_headers["WARC-Record-ID"]
        != text_headers["WARC-Record-ID"]
    )
    for headers in (metadata_headers, text_headers):
        assert headers["WARC-Target-URI"] == "http://a.test/"
        assert headers["WARC-Date"] == "2026-01-02T03:04:05Z"
        assert headers["WARC-Refers-To-Payload-Digest"] == sha1(body)
    metadata = json.loads(metadata)
    assert (metadata["title"], metadata["links"]) == ("Café", ["/b?x=1&y"])
    assert (metadata["payload_digest_matches"], metadata["block_digest_matches"]) == (
        True,
        False,
    )
    assert ["X-Note", "folded line"] in metadata["warc_headers"]
    assert metadata["http_headers"][1:] == [["Link", "a"], ["Link", "b"]]

    (output_path,) = (tmp_path / "out").glob("*.warc.gz")
    decompressed = gzip.decompress(output_path.read_bytes())
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: metadata\r\n")
    assert decompressed.endswith(
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(text), text)
    )


def test_records_round_trip_through_files(spark, tmp_path):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        bytes(range(256)) * 40_000,
        b"twice",
        b"twice",
    ]
    rows = [
        ([("X-Name", "é"), ("Content-Length", str(len(block)))], block)
        for block in blocks
    ]
    records_df = spark.createDataFrame(rows, warc.RECORD_SCHEMA)
    written_files = warc.write_records(
        with_conflicting_columns(records_df, "file"), tmp_path
    ).collect()
    assert sum(row.n_records for row in written_files) == 5
    assert sort_rows(warc.read_records(spark, tmp_path).collect()) == sort_rows(
        records_df.collect()
    )


def test_prevents_header_injection_and_writes_nulls_as_empty(spark, tmp_path):
    rows = [
        ([("X-Url", "a\r\nWARC-Type: forged"), ("X-None", None)], None),
        (None, b"x"),
    ]
    warc.write_records(spark.createDataFrame(rows, warc.RECORD_SCHEMA), tmp_path)
    headers_df = warc.read_records(spark, tmp_path).select(
        warc.header("x-url"), warc.header("WARC-Type")
    )
    assert sort_rows(headers_df.collect()) == [
        ("a  WARC-Type: forged", None),
        (None, None),
    ]


def test_header_extraction_is_case_insensitive(spark):
    rows = [
        ([(None, "?"), ("x-a", "first"), ("X-A", "second")], b""),
        ([], b""),
        (None, None),
    ]
    records_df = with_conflicting_columns(
        spark.createDataFrame(rows, warc.RECORD_SCHEMA), "names", "a"
    )
    actual_df = warc.with_headers(records_df, {"a": "X-a", "b": "X-B"}).select(
        "a", "b", "names"
    )
    assert actual_df.collect() == [
        ("first", None, "clash"),
        *[(None, None, "clash")] * 2,
    ]


def test_handles_encoded_and_edge_case_responses(spark):
    compressed = gzip.compress(b"<p>zipped")
    chunked = b"4\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        compressed[:4],
        len(compressed) - 4,
        compressed[4:],
    )
    rows = [
        make_response_record(
            "zip",
            make_http_response(
                chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
            ),
        ),
        make_response_record(
            "plain",
            make_http_response(b"a <b>\xff", "Content-Type: text/plain; charset=bogus"),
        ),
        make_response_record("empty", make_http_response(b"")),
        make_response_record("long", make_http_response(b"word " * 400_000)),
        make_response_record(
            "image", make_http_response(b"\x89PNG", "Content-Type: image/png")
        ),
        # Intentionally malformed records.
        make_response_record(
            "corrupt", make_http_response(b"not gzip", "Content-Encoding: gzip")
        ),
        *[make_response_record("void", None)] * 2,
        ([("WARC-Type", "request")], b"GET /"),
        (None, None),
    ]
    derived_df = derive_records(
        with_conflicting_columns(spark.createDataFrame(rows, warc.RECORD_SCHEMA))
    )
    grouped = group_by_source_record(derived_df)
    texts = {
        record_id: by_type["conversion"][1]
        for record_id, by_type in grouped.items()
        if "conversion" in by_type
    }
    assert texts == {
        "zip": b"zipped",
        "plain": "a <b>\ufffd".encode(),
        "empty": b"",
        "long": (b"word " * 400_000).strip(),
    }
    failed_ids = {
        record_id
        for record_id, by_type in grouped.items()
        if b'"problem"' in by_type["metadata"][1]
    }
    assert failed_ids == {"corrupt", "void"}
    assert derived_df.count() == 8 + 4


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(PythonException, match="cut.warc"):
        warc.read_records(spark, tmp_path).collect()


def test_empty_archive_produces_no_derivatives(spark, tmp_path):
    warc.write_records(spark.createDataFrame([], warc.RECORD_SCHEMA), tmp_path / "in")
    assert build_derivatives(spark, tmp_path / "in", tmp_path / "out").collect() == []
