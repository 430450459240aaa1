"""Byte-level BPE as a tree reduction: encode two halves, then join them by re-encoding around the boundary.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes,
since the first merge across any boundary would also occur between those two tokens in isolation. So if re-encoding a
window around the boundary preserves its first and last token, every adjacent pair is part of a valid encoding, and
nothing outside the window can change. Joining is therefore associative, with the empty sequence as its identity.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from deskload.config import InvalidParameters
from deskload.frames import require_columns
from deskload.functions.literals import quoted
from deskload.llm.unicode_classes import split
from deskload.llm.workers import (
    Columns,
    lengths_to_offsets,
    broadcast_file,
    to_list_array,
    evict_if_full,
    map_batches,
    map_texts,
)

# Standard pre-tokenization pattern used to train byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Supported ``encode_texts`` outputs: token ids, ids packed as little-endian 32-bit integers, and decoded bytes.
OUTPUT_TYPES = {"ids": "ARRAY<INT>", "packed_ids": "BINARY", "decoded": "BINARY"}

# Per-worker cache limits: number of pieces, number of halves and boundary windows, and input length in bytes.
PIECE_CACHE_SIZE = 500_000
PART_CACHE_SIZE = 60_000
MAX_CACHED_LENGTH = 64
LONG_PART_CACHE_SIZE = 64
DECODE_LEAF_SIZE = 1_024

type Tokens = tuple[bytes, ...]


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    keep: Sequence[str] = ("doc_id",),
    outputs: Sequence[str] = ("ids",),
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize each ``text`` in full and return the ``keep`` columns plus ``outputs``, without a shuffle.

    ``ranks_path`` is a tiktoken rank file, and the ids match tiktoken's output without special tokens. Each match of
    ``pattern`` is encoded separately. Null text yields no ids. Rows are processed independently, so all are returned,
    including duplicates and rows with a null id. An output replaces a ``keep`` column of the same name, other columns
    are ignored, and empty input produces empty output.

    Letter and number classes are pinned to Unicode 16.0, so the ids are stable across ``regex`` package versions.
    """
    if unknown_outputs := set(outputs) - set(OUTPUT_TYPES):
        raise InvalidParameters(
            f"outputs must be among {list(OUTPUT_TYPES)}, got {sorted(unknown_outputs)}"
        )
    require_columns(docs, ["text", *keep])
    ranks_broadcast = broadcast_file(docs.sparkSession, ranks_path)
    df = _pack_passthrough_columns(
        docs, keep, outputs, "make_valid_utf8(coalesce(text, '')) AS text"
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = load_codec(ranks_broadcast.value, pattern)
        packed_ids = [codec.encode(text) for text in batch["text"].to_pylist()]
        ids = np.frombuffer(b"".join(packed_ids), "<i4")
        offsets = lengths_to_offsets([len(row) // 4 for row in packed_ids])
        columns = {"ids": to_list_array(ids, offsets), "packed_ids": packed_ids}
        if "decoded" in outputs:
            columns["decoded"] = [
                codec.decode(ids[start:end]) for start, end in pairwise(offsets)
            ]
        return [batch["carried"], *(columns[name] for name in outputs)]

    return _unpack_passthrough_columns(
        map_texts(df, encode_batch, _schema(df, outputs)), outputs
    )


def decode_ids(
    df: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` to bytes and return the ``keep`` columns plus ``decoded``.

    The bytes may not be valid UTF-8, since a token can contain a partial character. Null arrays and null ids decode to
    empty bytes; out-of-vocabulary ids raise an error.
    """
    require_columns(df, ["ids", *keep])
    ranks_broadcast = broadcast_file(df.sparkSession, ranks_path)
    df = _pack_passthrough_columns(
        df, keep, ["decoded"], "coalesce(ids, array()) AS ids"
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        codec = load_codec(ranks_broadcast.value, SPLIT_PATTERN)
        return [
            batch["carried"],
            [codec.decode(row.values.drop_null().to_numpy()) for row in batch["ids"]],
        ]

    return _unpack_passthrough_columns(
        map_batches(df, decode_batch, _schema(df, ["decoded"])), ["decoded"]
    )


class BpeCodec:
    """Byte-level BPE encoder and decoder. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._spellings = np.full(max(ranks.values()) + 1, None, object)
        self._spellings[list(ranks.values())] = np.array(list(ranks), object)
        self._is_id = np.not_equal(self._spellings, None)
        self._known: dict[str, bytes] = {}
        self._reduce_short = lru_cache(PART_CACHE_SIZE)(self.reduce)
        # Cache long inputs too: a run of one repeated character splits into matching halves at each level.
        self._reduce_long = lru_cache(LONG_PART_CACHE_SIZE)(self.reduce)
        self._merge_short = lru_cache(PART_CACHE_SIZE)(self._merge)

    def encode(self, text: str) -> bytes:
        """Encode text as little-endian 32-bit ids. Merges never cross pieces, so their encodings are concatenated."""
        get_cached = self._known.get
        return b"".join(
            [
                get_cached(piece) or self._encode_piece(piece)
                for piece in split(self._pattern, text)
            ]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, recursively splitting long arrays in half."""
        if len(ids) > DECODE_LEAF_SIZE:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        if len(ids) and not (
            0 <= ids.min() and ids.max() < len(self._is_id) and self._is_id[ids].all()
        ):
            raise ValueError("an id is not in the vocabulary")
        return b"".join(self._spellings[ids].tolist())

    def reduce(self, data: bytes) -> Tokens:
        """Tokenize ``data`` by recursively encoding and joining its halves."""
        if len(data) <= 1:
            return (data,) if data else ()
        cached_reduce = (
            self._reduce_short if len(data) <= MAX_CACHED_LENGTH else self._reduce_long
        )
        return self.join(
            cached_reduce(data[: len(data) // 2]), cached_reduce(data[len(data) // 2 :])
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a boundary window, doubling it until its edge tokens are unchanged."""
        radius = 1
        while left and right:
            prefix, suffix = left[:-radius], right[radius:]
            window = b"".join(left[-radius:] + right[:radius])
            merged = (
                self._merge_short(window)
                if len(window) <= MAX_CACHED_LENGTH
                else self._merge(window)
            )
            if (not prefix or merged[0] == left[-radius]) and (
                not suffix or merged[-1] == right[radius - 1]
            ):
                return prefix + merged + suffix
            radius *= 2
        return left + right

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        # Emit an in-vocabulary piece as a single token, even if no merge sequence produces it.
        tokens = (data,) if data in self._ranks else self.reduce(data)
        packed_ids = struct.pack(
            f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens)
        )
        if len(data) <= MAX_CACHED_LENGTH:
            evict_if_full(self._known, PIECE_CACHE_SIZE)
            self._known[piece] = packed_ids
        else:
            self._reduce_long.cache_clear()
        return packed_ids

    def _merge(self, window: bytes) -> Tokens:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
        ranks, size = self._ranks, len(window)
        # Map each token's start offset to its end offset and to the previous token's start offset.
        token_ends = {i: i + 1 for i in range(size)}
        prev_starts = list(range(-1, size))
        heap = sorted(
            (ranks[pair], i, i + 2)
            for i in range(size - 1)
            if (pair := window[i : i + 2]) in ranks
        )
        while heap:
            _, start, end = heapq.heappop(heap)
            if token_ends.get(token_ends.get(start)) == end:
                del token_ends[token_ends[start]]
                token_ends[start], prev_starts[end] = end, start
                for pair_start, pair_end in (
                    (prev_starts[start], end),
                    (start, token_ends.get(end)),
                ):
                    if (
                        pair_start >= 0
                        and pair_end
                        and window[pair_start:pair_end] in ranks
                    ):
                        heapq.heappush(
                            heap,
                            (ranks[window[pair_start:pair_end]], pair_start, pair_end),
                        )
        return tuple(window[start:end] for start, end in token_ends.items())


def parse_ranks(content: bytes) -> Iterator[tuple[bytes, int]]:
    """Yield ``(token, rank)`` pairs from a rank file with one base64 token and its rank per line."""
    for token, rank in map(bytes.split, filter(bytes.strip, content.splitlines())):
        yield base64.b64decode(token), int(rank)


@lru_cache(maxsize=1)
def load_codec(content: bytes, pattern: str) -> BpeCodec:
    """Build a codec from the contents of a rank file, cached across tasks."""
    return BpeCodec(dict(parse_ranks(content)), pattern)


def _pack_passthrough_columns(
    df: DataFrame, keep: Sequence[str], outputs: Sequence[str], input_expr: str
) -> DataFrame:
    """Select ``input_expr`` and pack the ``keep`` columns into a struct to avoid name collisions."""
    passthrough_cols = ", ".join(
        quoted(name) for name in keep if name.lower() not in outputs
    )
    return df.selectExpr(f"struct({passthrough_cols}) AS carried", input_expr)


def _schema(df: DataFrame, outputs: Sequence[str]) -> str:
    return ", ".join(
        [
            df.select("carried").schema.toDDL(),
            *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs),
        ]
    )


def _unpack_passthrough_columns(df: DataFrame, outputs: Sequence[str]) -> DataFrame:
    return df.select("carried.*", *outputs)
