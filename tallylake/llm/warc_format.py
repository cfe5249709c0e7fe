"""Serialize and parse WARC 1.1 records. Each record is a separate gzip member, which allows random access."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# The WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class CorruptArchive(Exception):
    """Raised when archive data is not a valid WARC record."""


class Record(NamedTuple):
    """A page's WARC record. A revisit has no payload, only the size and digest of the referenced response's payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None

    @classmethod
    def of_page(
        cls, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
    ) -> "Record":
        target_uri = quote(url, safe=string.punctuation) if url else "about:blank"
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        return cls(
            page_id,
            target_uri,
            record_type,
            refers_to,
            compute_digest(payload),
            len(payload),
            stored_payload,
        )


def compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize(record: Record, date: str, compression: int) -> bytes:
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % record.payload_bytes
    )
    block = http_header + _BLANK_LINE + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE_URI
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.payload_digest)
        fields["Refers-To-Page-ID"] = record.refers_to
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
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compression, _GZIP_WBITS
    )


def parse(member: bytes) -> Record:
    """Parse one record, validating its length and payload digest against its header."""
    try:
        header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    except zlib.error as error:
        raise CorruptArchive(f"not a whole gzip member: {error}") from error
    fields = _fields(header)
    length = _parse_int(fields.get("content-length"))
    if (
        not header.startswith(b"WARC/")
        or length is None
        or body[length:] != _BLANK_LINE
    ):
        raise CorruptArchive("a gzip member does not hold exactly one WARC record")
    http_header, payload = b"", body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        expected_digest
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    page_fields = (
        _parse_int(fields.get("page-id")),
        fields.get("warc-target-uri"),
        fields.get("warc-type", ""),
    )
    if fields.get("warc-type") == "revisit":
        payload_bytes = _parse_int(_fields(http_header).get("content-length"))
        return Record(
            *page_fields,
            _parse_int(fields.get("refers-to-page-id")),
            expected_digest,
            payload_bytes,
            None,
        )
    digest = compute_digest(payload)
    if expected_digest not in (None, digest):
        raise CorruptArchive(
            f"the payload of {fields.get('warc-record-id')} does not have its stated digest"
        )
    return Record(*page_fields, None, digest, len(payload), payload)


def iter_gzip_members(archive: BinaryIO) -> Iterator[bytes]:
    """Read a file sequentially and yield each of its gzip members, still compressed."""
    chunk = archive.read(2**16)
    while chunk:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        member = bytearray()
        while not decompressor.eof:
            if not chunk:
                raise CorruptArchive("the file ends within a record")
            try:
                decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchive(f"not a gzip member: {error}") from error
            member += chunk[: len(chunk) - len(decompressor.unused_data)]
            chunk = decompressor.unused_data or archive.read(2**16)
        yield bytes(member)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
