"""Word tokenization and n-gram hashing for SQL expressions and Arrow batches."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deskload.llm.workers import lengths_to_offsets, concat_ranges

# Regex matching a word delimited by ASCII whitespace, as a SQL literal.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

# SplitMix64 constants: the odd increment and the finalizer's multipliers.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 where every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


class WordBatch:
    """A batch of texts tokenized into a flat array. The words of text ``i`` are ``flat[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        non_empty = pc.greater(pc.binary_length(tokens.values), 0)
        self.flat = tokens.values
        self.bounds = tokens.offsets.to_numpy().astype(np.int64)
        if non_empty.false_count:
            self.flat = self.flat.filter(non_empty)
            self.bounds = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
                self.bounds
            ]
        self.counts = np.diff(self.bounds)

    @cached_property
    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding of the words: the vocabulary and each word's index into it."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset in ``flat`` of each ``width``-word sliding window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle counts per text and each shingle's start and width. A short, non-empty text is one shingle."""
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        return (
            counts,
            concat_ranges(self.bounds[:-1], counts),
            np.repeat(widths, counts),
        )

    def hashes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Compute a position-independent 64-bit rolling hash of each n-gram, in constant time regardless of width."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        vocab, codes = self.coded
        vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[codes]
        bases = (GOLDEN_RATIO, pow(GOLDEN_RATIO, -1, 1 << 64))
        powers, inverse_powers = (
            np.full(len(codes), base, np.uint64).cumprod() for base in bases
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]),
            inverse_powers,
        )
