"""Serialize and parse WARC 1.1 records. Lengths, ids and digests are always derived from the content."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_record string, payload binary, file string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(file_name: str, warc_date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _serialize_record(
        "warcinfo",
        _make_record_id(warc_date, file_name),
        warc_date,
        headers,
        b"format: WARC File Format 1.1\r\n",
    )


def build_page_record(page: dict, duplicate_index: int, warc_date: str) -> bytes:
    """Build a response record for a page, or a revisit record if it has an ``original``.

    ``duplicate_index`` gives identical pages distinct record ids.
    """
    original = page["original"]
    digest = base64.b32encode(page["digest"]).decode()
    headers = {
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    record_id = _make_record_id(
        warc_date, page["page_id"], page["url"], digest, duplicate_index
    )
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["size"]
    )
    if original is None:
        return _serialize_record(
            "response", record_id, warc_date, headers, http_headers + page["payload"]
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            warc_date, original["page_id"], original["url"], digest, 0
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record("revisit", record_id, warc_date, headers, http_headers)


def read_pages(stream: BinaryIO, file_name: str) -> Iterator[dict]:
    """Yield the response and revisit records of an uncompressed stream as dicts matching ``RECORD_SCHEMA``.

    Raises ``ValueError`` if a record is corrupt.
    """
    for headers, block in _parse_records(stream, file_name):
        record_type = headers["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        digest = headers["warc-payload-digest"]
        if record_type == "response" and digest != _compute_digest(payload):
            raise ValueError(
                f"{file_name}: the payload of {headers['warc-record-id']} does not match its digest"
            )
        content_length = _parse_optional_int(
            _parse_header_fields(http_headers.split(b"\r\n")[1:]).get("content-length")
        )
        yield {
            "page_id": _parse_optional_int(headers.get("page-id")),
            "url": headers["warc-target-uri"],
            "record_id": headers["warc-record-id"],
            "record_type": record_type,
            "payload_bytes": (
                len(payload) if record_type == "response" else content_length
            ),
            "payload_digest": digest.removeprefix("sha1:"),
            "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
            "refers_to_record": headers.get("warc-refers-to"),
            "payload": payload if record_type == "response" else None,
            "file": file_name,
        }


def _parse_records(
    stream: BinaryIO, file_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version_line := stream.readline():
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"{file_name}: a record does not start with its version")
        headers = _parse_header_fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or headers[
            "warc-block-digest"
        ] != _compute_digest(block):
            raise ValueError(
                f"{file_name}: record {headers['warc-record-id']} is cut short or damaged"
            )
        yield headers, block


def _serialize_record(
    record_type: str,
    record_id: str,
    warc_date: str,
    headers: dict[str, object],
    block: bytes,
) -> bytes:
    base_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
    }
    block_headers = {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (base_headers | headers | block_headers).items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _parse_header_fields(lines) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_uri(url: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that a URL cannot corrupt a header."""
    return quote(url, safe=string.punctuation) or "about:blank"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
