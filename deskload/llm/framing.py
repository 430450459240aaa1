"""TFRecord framing: each record holds a length, length checksum, payload and payload checksum, all little-endian."""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

from deskload.llm.crc32c import crc32c

LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
HEADER_BYTES = LENGTH.size + CHECKSUM.size
# TFRecord masks each CRC by rotating it right by 15 bits and adding this constant, so that it stays reliable for
# data that contains embedded CRCs.
MASK_DELTA = 0xA282EAD8


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord."""
    lengths = [LENGTH.pack(len(payload)) for payload in payloads]
    crcs = crc32c([*lengths, *payloads])
    masked_crcs = list(
        map(
            CHECKSUM.pack,
            (((crcs >> 15) | (crcs << 17)) + np.uint32(MASK_DELTA)).tolist(),
        )
    )
    return list(
        map(b"".join, zip(lengths, masked_crcs, payloads, masked_crcs[len(payloads) :]))
    )


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    """Return the payload of each record after validating its length and both checksums."""
    payloads = [record[HEADER_BYTES : -CHECKSUM.size] for record in records]
    if frame_records(payloads) != list(records):
        raise CorruptRecord("a record's length or checksum does not match its content")
    return payloads
