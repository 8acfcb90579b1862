"""Serialise and parse WARC 1.1 records (ISO 28500) for web pages."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:page:unknown"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the compressed ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:warcinfo:{name}:{date}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: driftmap\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a compressed ``response`` record, or a ``revisit`` record if the page has an ``original``."""
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _format_record_id(page, page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original, page["sha1"]),
            "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _compress_record(
        headers, _HTTP_HEADER_TEMPLATE.format(page["size"]).encode() + page["payload"]
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield pages from a decompressed WARC stream. Raises ``OSError`` on a digest mismatch."""
    while version := stream.readline():
        headers = _fields(b"".join(iter(lambda: stream.readline() or b"\r\n", b"\r\n")))
        block = stream.read(int(headers.get("Content-Length", 0)))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise OSError("A WARC record is cut off or malformed.")
        _verify_digest(headers, "WARC-Block-Digest", block)
        if headers["WARC-Type"] == "warcinfo":
            continue
        http_header, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        if is_response:
            _verify_digest(headers, "WARC-Payload-Digest", payload)
        yield {
            "page_id": _parse_page_id(headers["WARC-Record-ID"]),
            "url": (
                None
                if headers["WARC-Target-URI"] == _UNKNOWN_URL
                else headers["WARC-Target-URI"]
            ),
            "record_type": headers["WARC-Type"],
            "refers_to": (
                None if is_response else _parse_page_id(headers["WARC-Refers-To"])
            ),
            "payload_bytes": (
                len(payload)
                if is_response
                else int(_fields(http_header)["Content-Length"])
            ),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if is_response else None,
        }


def _compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Compress a record as one gzip member, omitting the timestamp so the output is deterministic."""
    block_headers = {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in {**headers, **block_headers}.items()
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=16 + zlib.MAX_WBITS
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _verify_digest(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    if headers[header_name] != _format_digest(hashlib.sha1(data).digest()):
        raise OSError(
            f"Record {headers['WARC-Record-ID']} does not match its {header_name}."
        )


def _fields(raw_header: bytes) -> dict[str, str]:
    return dict(line.partition(": ")[::2] for line in raw_header.decode().split("\r\n"))


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match.group()), url)
        if url
        else _UNKNOWN_URL
    )


def _format_record_id(page: Mapping, sha1: bytes) -> str:
    content_hash = hashlib.sha1(
        sha1 + _sanitize_target_uri(page["url"]).encode()
    ).hexdigest()[:16]
    return f"<urn:page:{'' if page['page_id'] is None else page['page_id']}:{content_hash}>"


def _parse_page_id(record_id: str) -> int | None:
    page_id = record_id.split(":")[2]
    return int(page_id) if page_id else None
