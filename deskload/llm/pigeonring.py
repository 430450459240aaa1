"""Hamming distance self-join of 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into segments arranged in a ring. If two fingerprints are within the distance threshold, some segment
starts a chain in which every prefix stays within a budget of differing bits proportional to its length. A stretch is a
span of segments with the same budget. The first stretch has a budget of zero, so its bits serve as the bucket key.
Within a bucket, the later budgets prune candidate pairs, and the rest are verified against the full Hamming distance.

An oversized bucket is split on the next stretch instead of being searched. The few differences allowed there fall in a
few segments, and for each choice of those segments all other bits are added to the key. At the last stretch, the number
of free segments is at most the distance, which bounds the bucket size: 256 fingerprints for distance 2 and 16 segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskload.config import InvalidParameters, require_positive
from deskload.frames import with_columns
from deskload.llm.components import stars
from deskload.llm.rows import save
from deskload.llm.workers import Columns, map_partitions

FINGERPRINT_BITS = 64
# ``turned`` is the fingerprint rotated so its chain starts at bit 0; ``free`` masks the segments allowed to differ.
ENTRY_COLUMNS = ("doc_id", "start", "turned", "free")
MATCH_SCHEMA = "doc_id BIGINT, start INT, turned BIGINT, free BIGINT, other BIGINT"


@dataclass(frozen=True)
class Pigeonring:
    """Matches fingerprints that differ in at most ``distance`` bits. Buckets over ``leaf_size`` are split further."""

    distance: int = 2
    segments: int = 16
    leaf_size: int = 256

    def __post_init__(self) -> None:
        for name in ("distance", "segments", "leaf_size"):
            require_positive(name, getattr(self, name))
        if FINGERPRINT_BITS % self.segments or self.distance >= self.segments:
            raise InvalidParameters(
                f"segments must divide {FINGERPRINT_BITS} and exceed the distance, got {self.segments}"
            )
        if self.distance * self.width > 16:
            raise InvalidParameters(
                f"a distance of {self.distance} needs more segments to keep its buckets small"
            )

    @property
    def width(self) -> int:
        """Number of bits per segment."""
        return FINGERPRINT_BITS // self.segments

    def stretch(self, budget: int) -> list[int]:
        """Return a bitmask for each segment at which the chain's cumulative budget is exactly ``budget`` bits."""
        indices = (
            i
            for i in range(self.segments)
            if (i + 1) * self.distance // self.segments == budget
        )
        return [((1 << self.width) - 1) << (i * self.width) for i in indices]

    def chain(self, budget: int) -> int:
        """Return the bitmask of the longest chain limited to ``budget`` differing bits."""
        return (1 << self.stretch(budget)[-1].bit_length()) - 1

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return materialized edges (``doc_id``, ``other``) between the distinct ``fingerprints``.

        The edges form the same connected components as the full set of matching pairs.
        """
        entries = with_columns(
            fingerprints,
            start=f"explode(sequence(0, {FINGERPRINT_BITS - 1}, {self.width}))",
            turned=f"shiftrightunsigned(fingerprint, start) | shiftleft(fingerprint, {FINGERPRINT_BITS} - start)",
            free="0L",
        )
        edges = []
        for budget in range(self.distance):
            results = save(
                self._search(
                    self._extended(entries, budget), budget == self.distance - 1
                ),
                "chains",
            )
            edges.append(results.filter("other IS NOT NULL").select("doc_id", "other"))
            entries = results.filter("other IS NULL")
        return reduce(DataFrame.union, edges)

    def viable(self, diff_bits: np.ndarray) -> np.ndarray:
        """Return the indices of rotated-fingerprint XORs that meet every chain budget short of the full ring."""
        indices = np.arange(len(diff_bits))
        for budget in range(self.distance):
            indices = indices[
                np.bitwise_count(diff_bits[indices] & self.chain(budget)) <= budget
            ]
        return indices

    def _extended(self, entries: DataFrame, budget: int) -> DataFrame:
        """Explode each entry over the choices of free segments in its next stretch, and compute each ``bucket``."""
        masks = (
            sum(free_segments)
            for size in range(budget + 1)
            for free_segments in combinations(self.stretch(budget), size)
        )
        exploded = with_columns(
            entries, choice=f"explode(array({', '.join(f'{mask}L' for mask in masks)}))"
        )
        within_budget = with_columns(exploded, free="free | choice").filter(
            f"bit_count(free) <= {budget * self.width}"
        )
        return within_budget.selectExpr(
            f"xxhash64(start, free, turned & {self.chain(budget)}L & ~free) AS bucket",
            *ENTRY_COLUMNS,
        )

    def _search(self, entries: DataFrame, is_last_pass: bool) -> DataFrame:
        """Return edges and the entries deferred to the next pass. Range partitioning spreads huge buckets over tasks."""
        partitioned = (
            entries.repartition("bucket")
            if is_last_pass
            else entries.repartitionByRange("bucket", "turned")
        )
        return map_partitions(
            partitioned.sortWithinPartitions("bucket"),
            partial(self._scan, is_last_pass),
            MATCH_SCHEMA,
        )

    def _scan(
        self, is_last_pass: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for entries, is_leaf in _rebatch_by_bucket(
            batches, math.inf if is_last_pass else self.leaf_size
        ):
            if not is_last_pass:
                deferred = entries.filter(~is_leaf)
                entries = entries.filter(is_leaf)
                yield [*deferred.select(ENTRY_COLUMNS).columns, pa.nulls(len(deferred))]
            nodes, roots = stars(
                entries["doc_id"].to_numpy()[self._close_pairs(entries)]
            )
            is_child = nodes != roots
            yield [
                nodes[is_child],
                *[pa.nulls(is_child.sum())] * (len(ENTRY_COLUMNS) - 1),
                roots[is_child],
            ]

    def _close_pairs(self, entries: pa.RecordBatch) -> np.ndarray:
        buckets = entries["bucket"].to_numpy()
        rotated = entries["turned"].to_numpy().view(np.uint64)
        remaining_in_bucket = (
            np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
        )
        pairs = [np.zeros((2, 0), int)]
        indices = np.arange(len(buckets))
        for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
            indices = indices[remaining_in_bucket[indices] >= offset]
            candidates = indices[
                self.viable(rotated[indices] ^ rotated[indices + offset])
            ]
            matches = candidates[
                np.bitwise_count(rotated[candidates] ^ rotated[candidates + offset])
                <= self.distance
            ]
            pairs.append(np.stack([matches, matches + offset]))
        return np.hstack(pairs)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], max_size: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted entries at bucket boundaries, with a mask of the rows in complete buckets of at most ``max_size``.

    A partition's first and last buckets may continue in other partitions, so they never count as complete.
    """
    pending, partial_bucket = None, None
    for batch in filter(len, batches):
        if pending is None:
            pending = batch.slice(0, 0)
            partial_bucket = batch["bucket"][0].as_py()
        batch = pa.concat_batches([pending, batch])
        buckets, sizes = np.unique(batch["bucket"].to_numpy(), return_counts=True)
        is_leaf = np.repeat((sizes <= max_size) & (buckets != partial_bucket), sizes)
        num_ready = len(batch) - sizes[-1]
        if sizes[-1] > max_size:
            num_ready = len(batch)
            partial_bucket = buckets[-1]
        yield batch.slice(0, num_ready), is_leaf[:num_ready]
        pending = batch.slice(num_ready)
    if pending is not None:
        yield pending, np.zeros(len(pending), bool)
