"""The subset of the WARC 1.1 format (ISO 28500) needed for response and revisit records."""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
# The standard profile URI for a revisit whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension field that holds the id of the record's source row.
CAPTURE_FIELD = "WARC-Capture-ID"
COMPRESSION_LEVEL = 4

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def compute_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _format_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a record as a separate gzip member so that readers can seek to it."""
    computed = {
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (fields | computed).items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        BLANK_LINE.join([header, block, b""]), COMPRESSION_LEVEL, mtime=0
    )


def format_warcinfo(file_name: str, date: str) -> bytes:
    """Serialise the ``warcinfo`` record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: shoptrail\r\nformat: WARC File Format 1.1\r\n"
    )


def format_capture(header: dict, payload: bytes | None, original: dict | None) -> bytes:
    """Serialise a capture as a response, or as a revisit if an ``original`` header is given.

    Record ids are derived deterministically from headers, so a revisit can reference a response
    that another task is writing.
    """
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*header.values()),
        "WARC-Date": header["date"],
        "WARC-Target-URI": _format_target_uri(header["url"]),
        CAPTURE_FIELD: header["capture_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(header['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(*original.values()),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    http_head = (
        header["http_head"]
        or b"HTTP/1.1 200 OK\r\nContent-Length: %d" % header["bytes"]
    )
    return _build_gzip_member(fields, http_head + BLANK_LINE + (payload or b""))


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-cased name, and its content block.

    ``chunks`` is one archive split on blank lines. Only one record is held in memory at a time.
    """
    chunks, remainder = iter(chunks), b""
    while (header := remainder.strip() or next(chunks, None)) is not None:
        if not header.strip():
            continue
        unfolded = re.sub(r"\r\n[ \t]+", " ", header.strip().decode(errors="replace"))
        version, *lines = unfolded.split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"not the head of a WARC record: {header[:80]!r}")
        length = int(fields["content-length"])
        block = bytearray()
        while len(block) < length:
            if (chunk := next(chunks, None)) is None:
                raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
            block += chunk + BLANK_LINE
        remainder = bytes(block[length:])
        yield fields, bytes(block[:length])


def _parse_payload_digest(fields: dict[str, str]) -> str | None:
    """Return the declared payload digest, with SHA-1 as unprefixed Base32 even if given in hex."""
    declared = fields.get("warc-payload-digest", "").upper().removeprefix("SHA1:")
    if re.fullmatch("[0-9A-F]{40}", declared):
        return base64.b32encode(bytes.fromhex(declared)).decode()
    return declared or None


def parse_capture(fields: dict[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into a row."""
    http_head, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    capture_id = fields.get(CAPTURE_FIELD.lower())
    declared = _parse_payload_digest(fields)
    row = {
        "capture_id": int(capture_id) if capture_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "http_head": http_head,
        "payload_digest": declared,
    }
    if row["record_type"] == "response":
        actual = compute_digest(payload)
        row |= {"payload_digest": declared or actual, "payload_bytes": len(payload)}
        row |= {
            "intact": declared == actual if declared and ":" not in declared else None
        }
        row["payload"] = payload
    return row
