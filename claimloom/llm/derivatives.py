"""Derive metadata and plain-text records from WARC response records."""

import codecs
import json
import re
import zlib
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import warc
from claimloom.llm.markup import link_target, parse_page
from claimloom.llm.warc import Record
from claimloom.shipping import Batches, map_batches
from claimloom.sources.filesystem import Location

HTML_TYPES = ("text/html", "application/xhtml+xml")
# Bodies that decompress past this limit are reported as a `problem` to avoid running out of memory.
MAX_INFLATED_BYTES = 256 * 2**20

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
# HTML must declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_WARC_HEADERS_BY_COLUMN = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "url": "WARC-Target-URI",
    "source_payload_digest": "WARC-Refers-To-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}


def build_derivatives(
    spark: SparkSession, archive_path: Location, output_path: Location
) -> DataFrame:
    """Write an archive's derived records to a new directory and read them back as a DataFrame.

    No shuffle is needed: each task streams its input files into one output file.
    """
    warc.convert_records(spark, archive_path, output_path, _derive_from_response)
    return warc.read_records(spark, output_path)


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive a `metadata` record for each response, plus a `conversion` record for HTML or text.

    Both reference the response in `WARC-Refers-To` and include its URI, date and digests. The
    conversion record contains all visible text, one line per block, and references the metadata
    record in `WARC-Concurrent-To`. The metadata is JSON containing the source's WARC and HTTP
    headers, status, title, links and digest validation results (null for non-SHA-1 digests).

    Other record types and rows without headers are skipped. An empty or undecodable response
    produces only a metadata record, with the error in `problem`. An empty page produces an empty
    conversion record. Duplicate responses are not deduplicated.
    """
    return map_batches(
        records_df.select("headers", "block"), _derive_batches, warc.RECORD_SCHEMA
    )


def flatten_records(derived_df: DataFrame) -> DataFrame:
    """Flatten derived records into reference and digest columns (null if missing) and `content`."""
    content = F.col("block").cast("string").alias("content")
    return warc.with_headers(derived_df, _WARC_HEADERS_BY_COLUMN).select(
        *_WARC_HEADERS_BY_COLUMN, content
    )


def _derive_batches(batches: Batches) -> Batches:
    return warc.to_batches(
        chain.from_iterable(
            map(_derive_from_response, warc.records_from_batches(batches))
        )
    )


def _derive_from_response(response: Record) -> Iterator[Record]:
    warc_headers = warc.headers_to_dict(response.headers)
    if warc_headers.get("warc-type", "").lower() != "response":
        return
    header_end = _HEADER_END_PATTERN.search(response.block)
    status_line, *header_lines = (
        response.block[: header_end.start()].decode("latin-1").split("\n")
    )
    http_headers = warc.parse_fields(header_lines)
    payload = response.block[header_end.end() :]
    digests = {"Block": warc.digest(response.block), "Payload": warc.digest(payload)}
    declared_digests = {
        part: warc_headers.get(f"warc-{part.lower()}-digest") for part in digests
    }

    metadata = {
        "warc_headers": response.headers,
        "status": status_line.strip(),
        "http_headers": http_headers,
    }
    for part, computed_digest in digests.items():
        metadata[f"{part.lower()}_digest"] = computed_digest
        metadata[f"{part.lower()}_digest_matches"] = _digest_matches(
            declared_digests[part], computed_digest
        )
    text = None
    try:
        if not status_line.startswith("HTTP/"):
            raise ValueError("not an HTTP response")
        text, payload_metadata = _extract_payload_text(
            warc.headers_to_dict(http_headers), payload
        )
        metadata |= payload_metadata
    except (ValueError, zlib.error) as error:
        metadata["problem"] = str(error)

    provenance_headers = {
        "WARC-Refers-To": warc_headers.get("warc-record-id"),
        "WARC-Target-URI": warc_headers.get("warc-target-uri"),
        "WARC-Date": warc_headers.get("warc-date"),
        **{
            f"WARC-Refers-To-{part}-Digest": declared_digests[part] or digests[part]
            for part in digests
        },
    }
    common_headers = [
        (name, value) for name, value in provenance_headers.items() if value is not None
    ]
    metadata_headers = [*common_headers, ("Content-Type", "application/json")]
    metadata_record = warc.new_record(
        "metadata", metadata_headers, json.dumps(metadata).encode()
    )
    yield metadata_record
    if text is not None:
        concurrent_to_header = (
            "WARC-Concurrent-To",
            dict(metadata_record.headers)["WARC-Record-ID"],
        )
        conversion_headers = [
            *common_headers,
            concurrent_to_header,
            ("Content-Type", "text/plain; charset=utf-8"),
        ]
        yield warc.new_record(
            "conversion", conversion_headers, text.encode(errors="replace")
        )


def _digest_matches(declared: str | None, computed: str) -> bool | None:
    if (
        declared is None
        or len(declared) != len(computed)
        or declared[:5].lower() != "sha1:"
    ):
        return None
    return declared.upper() == computed.upper()


def _extract_payload_text(
    http_headers: dict[str, str], payload: bytes
) -> tuple[str | None, dict]:
    """Return a payload's text (None unless it is HTML or plain text) and its metadata."""
    content_type = http_headers.get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None, {"media_type": media_type}
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        payload = _dechunk(payload)
    body = _decode(
        _decompress(payload, http_headers.get("content-encoding", "").lower()),
        content_type,
    )
    if media_type not in HTML_TYPES:
        return body, {"media_type": media_type}
    page = parse_page(body)
    links = list(filter(None, map(link_target, page.anchors)))
    text = "\n".join(block.text for block in page.blocks)
    return text, {"media_type": media_type, "title": page.title, "links": links}


def _dechunk(payload: bytes) -> bytes:
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(payload, position)) and (
        chunk_size := int(size_match[1], 16)
    ):
        position = min(size_match.end() + chunk_size, len(payload))
        chunks.append(payload[size_match.end() : position])
    # Some crawlers dechunk the body but leave the Transfer-Encoding header in place.
    return b"".join(chunks) if size_match or chunks else payload


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    # This window size accepts both gzip and zlib framing.
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    body = decompressor.decompress(payload, MAX_INFLATED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError(f"the body inflates to more than {MAX_INFLATED_BYTES} bytes")
    return body


def _decode(body: bytes, content_type: str) -> str:
    if body.startswith(codecs.BOM_UTF8):
        return body.decode("utf-8-sig", errors="replace")
    prefix = body[:_CHARSET_SNIFF_BYTES].decode("latin-1")
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        prefix
    )
    try:
        return body.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
    except LookupError:
        return body.decode(errors="replace")
