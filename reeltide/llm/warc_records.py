"""Serialize and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import gzip
import hashlib
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_URL = "urn:unknown"

_WARC_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The unique key of a page's record. ``repeat`` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    payload_digest: str
    repeat: int = 0

    @property
    def uri(self) -> str:
        """The header-safe URL, with anything other than visible ASCII percent-encoded."""
        return UNKNOWN_URL if self.url is None else quote(self.url, safe=punctuation)


class Page(NamedTuple):
    """A parsed record. Revisit records have a payload size and digest, but no ``html``."""

    page_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    html: str | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: reeltide\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", (file_name,), date, headers, block)


def build_response_record(capture: Capture, date: str, payload: bytes) -> bytes:
    """Build a response record containing the payload."""
    block = _build_http_header(len(payload)) + payload
    return _build_record(RESPONSE, capture, date, _build_page_headers(capture), block)


def build_revisit_record(
    capture: Capture, date: str, payload_bytes: int, original: Capture
) -> bytes:
    """Build a revisit record that references the response with the same payload."""
    headers = {
        **_build_page_headers(capture),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, date),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_record(
        REVISIT, capture, date, headers, _build_http_header(payload_bytes)
    )


def read_pages(compressed: BinaryIO) -> Iterator[Page]:
    """Stream pages from a gzipped WARC file, raising ``ValueError`` on a digest mismatch."""
    with gzip.open(compressed) as stream:
        while version := stream.readline():
            lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
            headers = dict(line.split(": ", 1) for line in lines)
            block = stream.read(int(headers["Content-Length"]))
            is_framed = (
                version.decode().strip() == _WARC_VERSION
                and stream.read(4) == _BLANK_LINE
            )
            if (
                not is_framed
                or _format_digest(_sha1(block)) != headers["WARC-Block-Digest"]
            ):
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            if headers["WARC-Type"] in (RESPONSE, REVISIT):
                yield _page(headers, block)


def _page(headers: Mapping[str, str], block: bytes) -> Page:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    http_header, _, payload = block.partition(_BLANK_LINE)
    record_type = headers["WARC-Type"]
    uri = headers["WARC-Target-URI"]
    digest = b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if record_type == RESPONSE and _sha1(payload) != digest:
        raise ValueError(f"wrong payload in record {headers['WARC-Record-ID']}")
    return Page(
        page_id=get_int_header("Page-ID"),
        url=None if uri == UNKNOWN_URL else uri,
        payload_bytes=int(http_header.rpartition(b"Content-Length: ")[2]),
        payload_digest=digest,
        record_type=record_type,
        refers_to=get_int_header("Refers-To-Page-ID"),
        html=payload.decode(errors="replace") if record_type == RESPONSE else None,
    )


def _build_page_headers(capture: Capture) -> dict[str, object]:
    return {
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": _format_digest(capture.payload_digest),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }


def _build_http_header(payload_bytes: int) -> bytes:
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    return f"{header}Content-Length: {payload_bytes}".encode() + _BLANK_LINE


def _build_record(
    record_type: str,
    key: tuple,
    date: str,
    extra_headers: dict[str, object],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(key, date),
        "WARC-Date": date,
        **extra_headers,
        "WARC-Block-Digest": _format_digest(_sha1(block)),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join([_WARC_VERSION, *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=6, mtime=0)


def _record_id(key: tuple, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*key, date))).urn}>"


def _sha1(content: bytes) -> str:
    return hashlib.sha1(content, usedforsecurity=False).hexdigest()


def _format_digest(hex_digest: str) -> str:
    return f"sha1:{b32encode(bytes.fromhex(hex_digest)).decode()}"
