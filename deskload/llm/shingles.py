"""Word shingle sets and exact Jaccard similarity checks."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskload.config import InvalidParameters, require_positive
from deskload.llm.words import WordBatch
from deskload.llm.workers import lengths_to_offsets


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        require_positive("words", self.words)
        if not isinstance(self.percent, int) or not 50 <= self.percent <= 100:
            raise InvalidParameters(
                f"percent must be a whole number from 50 to 100, got {self.percent!r}"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

        A text shorter than the shingle size produces one shingle, and a text with no words produces none.
        """
        words = WordBatch(pc.ascii_lower(texts))
        counts, starts, widths = words.shingles(self.words)
        hashes = words.hashes(starts, widths).view(np.int64)
        return [
            _unique_sorted(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        ]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two full shingle sets meet the Jaccard similarity threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def may_link(self, left: bytes, right: bytes, total_shingles: int) -> bool:
        """Return whether two sets could meet the threshold, based on their ``parity_bits`` bitmaps.

        Each differing bit implies at least one shingle in the symmetric difference.
        """
        width = min(len(left), len(right)) // 8
        xor_bitmap = np.bitwise_xor.reduce(
            np.frombuffer(left + right, np.uint64).reshape(-1, width)
        )
        return (100 + self.percent) * int(np.bitwise_count(xor_bitmap).sum()) <= (
            100 - self.percent
        ) * total_shingles


def parity_bits(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap with two to four bits per shingle (Sandes et al., 2020).

    A bit is set if an odd number of shingles hash to it.
    """
    n_bits = max(64, 1 << (2 * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits) % 2 == 1
    ).tobytes()


def _unique_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
