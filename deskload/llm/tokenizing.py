"""Batch tokenization with the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from deskload.llm.words import WordBatch
from deskload.llm.workers import lengths_to_offsets, evict_if_full, concat_ranges

# Normalizers that process each word independently of its context, and leading pre-tokenizers that discard whitespace.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Limits for the per-worker token id cache: number of words and maximum word length.
WORD_CACHE_SIZE = 600_000
MAX_CACHED_LENGTH = 64
# Uncached words are encoded in batches of this size, joined into one text with a control character as a separator word.
WORDS_PER_CALL = 200
SEPARATOR = " \x01 "


class BatchTokenizer:
    """Encodes full texts to the same ids as the library, caching per word if tokenization is context-independent."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._separator = self._library_ids(SEPARATOR)
        self.is_wordwise = _supports_word_caching(json.loads(definition))
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.is_wordwise:
            return _concat_packed_ids(
                [self._library_ids(text).tobytes() for text in texts.to_pylist()]
            )
        words = WordBatch(texts)
        distinct_words, codes = words.coded
        ids, offsets = _concat_packed_ids(
            self._remembered(distinct_words.to_numpy(zero_copy_only=False).tolist())
        )
        lengths = np.diff(offsets)[codes]
        return (
            ids[concat_ranges(offsets[codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _remembered(self, words: list[str]) -> list[bytes]:
        evict_if_full(self._known, WORD_CACHE_SIZE)
        packed_ids = list(map(self._known.get, words))
        uncached_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        word_batches = batched((words[i] for i in uncached_indices), WORDS_PER_CALL)
        for i, ids in zip(
            uncached_indices, chain.from_iterable(map(self._encode_words, word_batches))
        ):
            packed_ids[i] = ids
            if len(words[i]) <= MAX_CACHED_LENGTH:
                self._known[words[i]] = ids
        return packed_ids

    def _encode_words(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode the words in one call and split on the separator id, or one at a time if that id is ambiguous."""
        ids = self._library_ids(SEPARATOR.join(words))
        split_indices = (
            np.flatnonzero(ids == self._separator[0]).tolist()
            if len(self._separator) == 1
            else []
        )
        if len(split_indices) != len(words) - 1:
            return [self._library_ids(word).tobytes() for word in words]
        packed_ids = ids.tobytes()
        return [
            packed_ids[4 * (left + 1) : 4 * right]
            for left, right in pairwise([-1, *split_indices, len(ids)])
        ]

    def _library_ids(self, text: str) -> np.ndarray:
        # Only the batch API skips offset tracking, and a single-item batch stays on the task's own core.
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> BatchTokenizer:
    """Load a tokenizer from its JSON definition and cache it across tasks."""
    return BatchTokenizer(definition.decode())


def _concat_packed_ids(packed_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(packed_ids), "<u4"), lengths_to_offsets(
        np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
    )


def _supports_word_caching(definition: dict) -> bool:
    normalizers = _get_stage_steps(definition.get("normalizer"), "normalizers")
    first_step, *remaining_steps = _get_stage_steps(
        definition.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    return (
        all(step in WORDWISE_NORMALIZERS for step in normalizers)
        and first_step in WHITESPACE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            char.isspace()
            for token in definition.get("added_tokens", [])
            for char in token["content"]
        )
        and not definition["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])
