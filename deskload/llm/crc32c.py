"""Vectorized CRC-32C for batches of byte strings. The standard library's CRC-32 uses a different polynomial."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from deskload.llm.workers import lengths_to_offsets

# Castagnoli's polynomial, bit-reversed.
POLYNOMIAL = 0x82F63B78
BLOCK_BYTES = 128


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C checksum of each message.

    A CRC is linear, and zero bytes leave a zero register unchanged. Messages are therefore left-padded to a whole
    number of blocks, all block CRCs are computed at once, and adjacent CRCs are combined pairwise until one remains
    per message.
    """
    prefix = _compute_init_prefix()
    padded = [
        bytes(-(len(message) + len(prefix)) % BLOCK_BYTES) + prefix + message
        for message in messages
    ]
    blocks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, BLOCK_BYTES // 4)
    crcs = np.zeros(len(blocks), np.uint32)
    for column in blocks.T:
        crcs = _advance_registers(crcs ^ column, 4)
    block_counts = np.array(
        [len(message) // BLOCK_BYTES for message in padded], np.int64
    )
    blocks_after = (
        np.repeat(lengths_to_offsets(block_counts)[1:], block_counts)
        - np.arange(len(crcs))
        - 1
    )
    span_bytes = BLOCK_BYTES
    while len(crcs) > len(messages):
        is_odd = blocks_after % 2 == 1
        crcs[np.flatnonzero(is_odd) + 1] ^= _advance_registers(crcs[is_odd], span_bytes)
        crcs = crcs[~is_odd]
        blocks_after = blocks_after[~is_odd] // 2
        span_bytes = 2 * span_bytes
    return ~crcs


def _advance_registers(registers: np.ndarray, zero_bytes: int) -> np.ndarray:
    low_table, high_table = _build_lookup_tables(zero_bytes)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _build_lookup_tables(zero_bytes: int) -> np.ndarray:
    """Build tables that advance a register's low and high 16 bits over ``zero_bytes`` zeros (a power of two)."""
    if zero_bytes > 1:
        return _advance_registers(
            _build_lookup_tables(zero_bytes // 2), zero_bytes // 2
        )
    half_words = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([half_words, half_words << 16])
    for _ in range(8):
        registers = (registers >> 1) ^ ((registers & 1) * np.uint32(POLYNOMIAL))
    return registers


@cache
def _compute_init_prefix() -> bytes:
    """Run the CRC in reverse to find the four bytes that set a zero register to the all-ones initial value."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (register ^ POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
    return register.to_bytes(4, "little")
