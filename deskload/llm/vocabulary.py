"""Text quality features based on words and byte trigrams.

Both term types are hashed into a fixed number of slots (feature hashing), and Spark computes each slot's document
frequency in the good and the bad labelled texts. Texts are assigned to folds by content hash, and their features use
out-of-fold counts only. A labelled text, or a duplicate of one, is therefore treated like unseen text, which prevents
label leakage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from deskload.frames import aggregate_by
from deskload.llm.words import GOLDEN_RATIO, WordBatch
from deskload.llm.workers import Columns, map_partitions, slices

FOLDS, KINDS, SLOT_BITS = 4, 2, 18
COUNTS_SHAPE = (2, FOLDS, KINDS, 1 << SLOT_BITS)
NUM_VOCABULARY_FEATURES = 2 * KINDS
# Smoothing pseudo-count, in documents, used to shrink a term's odds toward the odds over all terms.
PRIOR_DOCUMENTS = 2.0


class Terms(NamedTuple):
    """A text's fold and the hash slots of its words and byte trigrams."""

    fold: int
    slots: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Out-of-fold term statistics, indexed by fold, term type and hash slot.

    ``evidence`` is a term's contribution to the log odds of good quality. ``attested`` is whether any good text has it.
    """

    evidence: np.ndarray
    attested: np.ndarray

    @classmethod
    def count(cls, train_df: DataFrame) -> Vocabulary:
        """Fit on rows of ``text`` and ``good``. The driver collects at most one count per slot, fold and label."""
        partial_counts = map_partitions(
            train_df.select("text", "good"), _count_terms, "cell INT, documents INT"
        )
        totals = aggregate_by(
            partial_counts, ["cell"], documents="INT(sum(documents))"
        ).toArrow()
        counts = np.zeros(COUNTS_SHAPE, np.float32)
        counts.flat[totals["cell"].to_numpy()] = totals["documents"].to_numpy()
        out_of_fold_counts = counts.sum(axis=1, keepdims=True) - counts
        class_totals = out_of_fold_counts.sum(axis=-1, keepdims=True) + 0.5
        log_bad, log_good = np.log1p(
            out_of_fold_counts
            / (PRIOR_DOCUMENTS * class_totals / class_totals.sum(axis=0))
        )
        return cls(log_good - log_bad, out_of_fold_counts[1] > 0)

    def features(self, terms: Terms) -> Iterator[float]:
        """For each term type, yield the mean evidence and the square root of the fraction unseen in good texts.

        Strong evidence is damped so that repeating one high-scoring word cannot outweigh all other features.
        """
        for evidence, seen_in_good, slots in zip(
            self.evidence[terms.fold], self.attested[terms.fold], terms.slots
        ):
            yield np.arcsinh(10 * evidence.take(slots).mean()) / 10
            yield np.sqrt(1 - np.count_nonzero(seen_in_good.take(slots)) / len(slots))


def extract_terms(texts: pa.Array, words: WordBatch) -> Iterator[Terms]:
    """Yield the hashed terms of each text. ``words`` holds the same ``texts``, already split into words."""
    word_slots = (
        words.hashes(np.arange(len(words.flat)), 1) >> (64 - SLOT_BITS)
    ).astype(np.intp)
    for text, (start, end) in zip(
        texts.fill_null("").cast(pa.large_binary()).to_pylist(), pairwise(words.bounds)
    ):
        text_bytes = np.frombuffer(b" %b " % text.lower(), np.uint8).astype(np.uint32)
        trigrams = (
            text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:]
        ) * np.uint32(GOLDEN_RATIO >> 32)
        yield Terms(
            xxhash.xxh3_64_intdigest(text) % FOLDS,
            (word_slots[start:end], trigrams >> (32 - SLOT_BITS)),
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(COUNTS_SHAPE, np.int32)
    for batch in slices(batches, "text"):
        for label, terms in zip(
            batch["good"].to_pylist(),
            extract_terms(batch["text"], WordBatch(batch["text"])),
        ):
            for slot_counts, slots in zip(counts[int(label), terms.fold], terms.slots):
                # NumPy increments duplicate indices only once, so this counts documents rather than occurrences.
                slot_counts[slots] += 1
    nonzero_indices = np.flatnonzero(counts)
    yield [nonzero_indices, counts.flat[nonzero_indices]]
