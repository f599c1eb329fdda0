"""Encode, locate and parse WARC records stored as individual gzip members."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
# A deflate stored block holds up to this many bytes verbatim, which may include an archive nested in a payload.
_MAX_STORED_BLOCK_BYTES = 65535


class _GzipMember(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


def encode_page(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    captured: datetime,
) -> bytes:
    """Encode a gzipped response record, or a revisit record if ``original`` is set. Page ids go in extension fields."""
    digest = _digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, captured),
        "WARC-Date": f"{captured:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, captured
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": fields["WARC-Date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=6, mtime=0
    )


def read_records_in_range(
    archive: pa.NativeFile, path: str, start: int, end: int
) -> Iterator[dict]:
    """Yield the records whose gzip member starts in ``[start, end)``; the last may extend past ``end``."""
    end = min(end, archive.size())
    candidates = _find_magic_offsets(archive, start, end)
    offset = (
        0
        if start == 0
        else next(
            (pos for pos in candidates if _is_record_boundary(archive, pos)), None
        )
    )
    if offset is None:
        return
    while offset < end:
        if (member := _read_member(archive, offset)) is None:
            raise ValueError(f"{path} has no valid WARC record at byte {offset}")
        yield {"file": path, "offset": offset, **_parse_record(member)}
        offset = member.end
    # The next task would silently skip records that fail this check, so raise here.
    if not _is_record_boundary(archive, offset):
        raise ValueError(
            f"{path} has no valid WARC record at or shortly after byte {offset}"
        )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=")


def _record_id(
    page_id: int | None, url: str | None, digest: str, captured: datetime
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {captured}').urn}>"


def _find_magic_offsets(archive: pa.NativeFile, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        data = archive.read_at(
            min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1, offset
        )
        yield from (offset + match.start() for match in re.finditer(_GZIP_MAGIC, data))


def _is_record_boundary(archive: pa.NativeFile, offset: int) -> bool:
    """Check that valid records run from ``offset`` to EOF, or span too many bytes to be nested in a payload."""
    scan_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, archive.size())
    while offset < scan_end:
        if (member := _read_member(archive, offset)) is None:
            return False
        offset = member.end
    return True


def _read_member(archive: pa.NativeFile, offset: int) -> _GzipMember | None:
    """Read the gzip member at ``offset``; return None unless it has a valid checksum and exactly one WARC record."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    while not decompressor.eof:
        data = archive.read_at(_READ_BYTES, offset)
        offset += len(data)
        try:
            content += decompressor.decompress(data)
        except zlib.error:
            return None
        if not data or not _VERSION.startswith(content[: len(_VERSION)]):
            return None
    headers, body = _split_headers(bytes(content))
    length = _parse_int(headers.get("content-length"))
    if "warc-type" not in headers or length is None or body[length:] != _BLANK_LINE:
        return None
    return _GzipMember(headers, body[:length], offset - len(decompressor.unused_data))


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lower-case name, and its body. The start line is skipped."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"-?[0-9]{1,19}", value) else None


def _parse_record(member: _GzipMember) -> dict:
    headers = member.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(member.block) if is_http else ({}, member.block)
    )
    if headers["warc-type"] == "revisit":
        size = _parse_int(http_headers.get("content-length"))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        payload = None
    else:
        size, digest = len(payload), _digest(payload)
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest or None,
        "payload": payload,
        "headers": list(headers.items()),
    }
