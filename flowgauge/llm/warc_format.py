"""Serialization of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_URL_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A captured page. A revisit has no ``payload``; ``refers_to`` is the page that stores it."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can refer to a record without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn}>"


def _target(url: str | None) -> str:
    """Percent-encode spaces, line breaks and other URL characters that are invalid in a header."""
    return quote(url, safe=_URL_CHARACTERS) if url else _NO_URL


def serialize_record(
    record: Record, size: int, original_url: str | None, date: str, level: int
) -> bytes:
    """Serialize and compress a record. ``size`` is the page's full payload size in bytes."""
    block = (
        (
            f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
        ).encode()
        + _BLANK_LINE
        + (record.payload or b"")
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.url, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target(record.url),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                record.refers_to, original_url, record.payload_digest
            ),
            "WARC-Refers-To-Target-URI": _target(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": record.refers_to,
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP)


def deserialize_record(member: bytes) -> Record:
    """Parse the record in a gzip member. Corrupt input raises an error."""
    header, _, body = zlib.decompress(member, _GZIP).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    size = int(fields["content-length"])
    if not version.startswith("WARC/1.") or body[size:] != _BLANK_LINE:
        raise ValueError("the bytes are not one whole WARC record")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    url = fields["warc-target-uri"]
    record_type = fields["warc-type"]
    return Record(
        page_id=get_int_field("page-id"),
        url=None if url == _NO_URL else url,
        record_type=record_type,
        payload_digest=fields["warc-payload-digest"].partition(":")[2],
        refers_to=get_int_field("refers-to-page-id"),
        payload=(
            body[:size].partition(_BLANK_LINE)[2] if record_type == "response" else None
        ),
    )
