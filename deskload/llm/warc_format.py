"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# Defined by the standard: the line terminator and the profile URI for identical-payload revisit records.
CRLF = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class MalformedArchiveError(ValueError):
    """Raised when a file contains invalid, truncated or corrupt WARC records."""


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the digest and length of ``block`` to the header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1", CRLF, header.encode(), CRLF, block, CRLF, CRLF])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and block, holding one record in memory at a time."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise MalformedArchiveError(
                f"expected the start of a record, found {version[:40]!r}"
            )
        fields = _parse_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchiveError(
                f"record {fields.get('warc-record-id')} states no length"
            )
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != CRLF + CRLF:
            raise MalformedArchiveError(
                f"record {fields.get('warc-record-id')} does not end where its length says"
            )
        expected = fields.get("warc-block-digest", "")
        actual = f"sha1:{digest(block)}"
        if (
            expected.startswith("sha1:")
            and len(expected) == len(actual)
            and expected.upper() != actual.upper()
        ):
            raise MalformedArchiveError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the block with any HTTP headers stripped."""
    return (
        block.partition(CRLF + CRLF)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = ""
    while line := stream.readline().rstrip(CRLF).decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t")
    return fields
