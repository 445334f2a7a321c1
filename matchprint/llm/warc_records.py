"""Build and parse WARC 1.1 records of HTML pages. Each is a separate gzip member, allowing range reads."""

import base64
import gzip
import hashlib
import json
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4


class Capture(NamedTuple):
    """A parsed page record. A revisit has no payload, but reports the original's size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None


CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_url string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _encode_exact_url(url: str | None) -> str | None:
    """Return the URL as JSON if it differs from its `_target_uri`, otherwise None."""
    return None if url == _target_uri(url) else json.dumps(url)


def _read_url(fields: dict[str, str], prefix: str) -> str | None:
    exact_url = fields.get(f"{prefix}Page-URL")
    return (
        json.loads(exact_url) if exact_url else fields.get(f"WARC-{prefix}Target-URI")
    )


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    record = (
        _build_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: matchprint\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit if `original` gives the `page_id` and `url` of an identical page."""
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Page-URL": _encode_exact_url(url),
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
        "Refers-To-Page-URL": _encode_exact_url(original["url"]),
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def read_record(member: bytes) -> Capture:
    """Parse a record from `build_page_record`. Raise ValueError if a response's payload digest does not match."""
    fields, body = _split_header(gzip.decompress(member))
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id, refers_to = (
        int(fields[n]) if n in fields else None
        for n in ("Page-ID", "Refers-To-Page-ID")
    )
    url = _read_url(fields, "")
    original_url = _read_url(fields, "Refers-To-")
    if fields["WARC-Type"] == REVISIT:
        size = int(http_fields["Content-Length"])
        return Capture(
            page_id, url, REVISIT, size, digest, refers_to, original_url, None
        )
    if payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not have its digest"
        )
    return Capture(page_id, url, RESPONSE, len(payload), digest, None, None, payload)
