"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), implemented with sorting instead of tries.

In each tree a document has a path of twelve MinHash values, and two documents match on each value with a probability
equal to their Jaccard similarity. Sorting by path makes every subtree contiguous, so a document's longest common prefix
is always with an adjacent entry. The first four values form the ``region`` (the LSH bucket), and only documents in the
same region can be candidates.

When a region is crowded with moderately similar documents, a longer prefix is needed to separate them. True pairs are
also less likely to share a longer prefix, so additional trees are needed to maintain recall. The number of trees grows
sublinearly with the size of the region.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskload.config import InvalidParameters, require_positive
from deskload.frames import with_columns, repartition_for_explode, aggregate_by
from deskload.functions.literals import literal
from deskload.llm.posting_lists import mixed_lists
from deskload.llm.rows import save
from deskload.llm.words import mix64
from deskload.llm.workers import (
    Columns,
    lengths_to_offsets,
    split_by_size,
    map_batches,
    map_partitions,
)

REGION_DEPTH = 4
# The remaining MinHash values are reduced to one byte each and packed into a 64-bit ``path``.
PATH_DEPTH = 8
# The depth of the additional trees targets about this many false positives per document per tree.
FALSE_POSITIVES_PER_TREE = 0.25
# Approximate cost of inserting a document into a tree, measured in joined candidate pairs.
ENTRY_COST = 2
TREE_BATCH_SIZE = 16


@dataclass(frozen=True)
class LshForest:
    """Generates near-duplicate candidate pairs from MinHash signatures.

    ``miss_rate`` is the false negative rate for a pair exactly at the threshold, and determines the number of trees.
    Each region is split until a subtree has at most ``leaf_size`` documents. A document in a crowded region uses exact
    search if that yields at most ``exact_partners`` candidates or is cheaper than building additional trees.
    """

    miss_rate: float = 1e-6
    leaf_size: int = 12
    seed: int = 0
    exact_partners: int = 2_048

    def __post_init__(self) -> None:
        require_positive("leaf_size", self.leaf_size)
        if not 0 < self.miss_rate < 1:
            raise InvalidParameters(
                f"miss_rate must be between 0 and 1, got {self.miss_rate!r}"
            )

    def trees(self, threshold_pct: int, depth: int = REGION_DEPTH) -> int:
        """Return the number of trees needed for a pair at the threshold to share a ``depth``-long prefix in any tree.

        A pair may have to be found twice, in a region and then at a greater depth, so each search gets half the miss
        rate.
        """
        collision_prob = (threshold_pct / 100) ** depth
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def signatures(
        self, shingle_sets: list[np.ndarray], trees: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the region and path of each set (row) in each tree (column). Empty sets get placeholder values."""
        shingle_sets = [
            shingles if len(shingles) else np.zeros(1, np.int64)
            for shingles in shingle_sets
        ]
        minhashes = _compute_minhashes(
            shingle_sets,
            np.random.default_rng(self.seed),
            trees,
            REGION_DEPTH + PATH_DEPTH,
        )
        regions = np.arange(trees, dtype=np.uint64) << 32
        paths = np.zeros(minhashes.shape[1:], np.uint64)
        for level in minhashes[:REGION_DEPTH]:
            regions = mix64(regions + level)
        for level in minhashes[REGION_DEPTH:]:
            paths = (paths << 8) | (mix64(level) >> 56)
        return regions.view(np.int64), paths.view(np.int64)

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return candidate pairs (``doc_id``, ``other``) and documents in crowded regions (``doc_id``, ``region``).

        All trees are sorted in one range shuffle whose partition boundaries can fall anywhere, so a large region is
        spread over many tasks. Every pair that shares a region is a candidate unless the region is reported as crowded.
        """
        entries = signatures.selectExpr(
            "inline(arrays_zip(regions, paths)) AS (region, path)", "doc_id"
        )
        return map_batches(
            entries.orderBy(*entries.columns),
            self._scan,
            "doc_id BIGINT, other BIGINT, region BIGINT",
        )

    def depths(self, crowded_docs: DataFrame, threshold_pct: int) -> DataFrame:
        """Materialize a prefix ``depth`` for each document whose additional trees would cost less than its ``load``.

        ``crowded_docs`` holds signatures, ``component_id`` and ``load``. The rate at which false positives decay with
        depth is estimated from how many documents of other components share a document's region and how many share its
        full path. The chosen depth affects only the cost of the search.
        """
        entries = with_columns(
            crowded_docs.selectExpr(
                "doc_id",
                "component_id",
                "inline(arrays_zip(regions, paths)) AS (region, path)",
            ),
            whole="explode(array(false, true))",
            subtree="IF(whole, xxhash64(region, path), region)",
        )
        count_exprs = {
            "in_region": "sum(IF(whole, 0, partners))",
            "on_path": "sum(IF(whole, partners, 0))",
        }
        collisions = aggregate_by(
            mixed_lists(entries.drop("region", "path"), "subtree"),
            ["doc_id"],
            **count_exprs,
        )
        log_excess = f"ln((in_region + 1) / {literal(FALSE_POSITIVES_PER_TREE * self.trees(threshold_pct))})"
        # Space the allowed depths so that each step doubles the number of trees.
        step = round(math.log(2, 100 / min(threshold_pct, 99)))
        depth_plan = with_columns(
            crowded_docs.select("doc_id", "load")
            .join(collisions, "doc_id", "left")
            .fillna(0),
            thinning=f"greatest(ln((in_region + 1) / (on_path + 1)) / {PATH_DEPTH}, 0.001)",
            depth=f"INT({REGION_DEPTH} + {step} * greatest(round({log_excess} / thinning / {step}), 0))",
        )
        cost = f"{literal(-ENTRY_COST * math.log(self.miss_rate / 2))} * pow({literal(100 / threshold_pct)}, depth)"
        return save(
            depth_plan.filter(f"{cost} < load").select("doc_id", "depth"), "depths"
        )

    def further_trees(self, crowded_docs: DataFrame, threshold_pct: int) -> DataFrame:
        """Build additional trees and materialize the posting lists (``mixed_lists``) of each ``subtree``.

        ``crowded_docs`` holds ``shingles``, ``component_id`` and ``depth``. Each depth has its own trees, and a pair is
        searched at the smaller of its two depths. A document is therefore also inserted into the shallower trees,
        marked ``deferred``, only so that others can find it. This roughly doubles its number of entries.
        """
        depths = sorted(
            depth for (depth,) in crowded_docs.select("depth").distinct().collect()
        )

        def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in filter(len, batches):
                for (start, end), depth in product(
                    split_by_size(4 * batch["n_shingles"].to_numpy()), depths
                ):
                    chunk = batch.slice(start, end - start)
                    yield from self._entries(
                        chunk.filter(pc.greater_equal(chunk["depth"], depth)),
                        depth,
                        threshold_pct,
                    )

        documents = repartition_for_explode(
            crowded_docs.select(
                "doc_id", "component_id", "depth", "n_shingles", "shingles"
            ),
            "doc_id",
        )
        schema = "doc_id BIGINT, component_id BIGINT, deferred BOOLEAN, subtree BIGINT"
        entries = save(
            map_partitions(documents, generate_entries, schema), "further-trees"
        )
        return save(mixed_lists(entries, "subtree"), "subtree-lists")

    def _entries(
        self, batch: pa.RecordBatch, depth: int, threshold_pct: int
    ) -> Iterator[Columns]:
        shingle_sets = [row.values.to_numpy() for row in batch["shingles"]]
        rng = np.random.default_rng([self.seed, depth])
        columns = [
            batch["doc_id"].to_numpy(),
            batch["component_id"].to_numpy(),
            batch["depth"].to_numpy() > depth,
        ]
        for tree_ids in batched(
            range(self.trees(threshold_pct, depth) if shingle_sets else 0),
            TREE_BATCH_SIZE,
        ):
            subtrees = mix64(np.array(tree_ids, np.uint64) + (depth << 48))
            for level in _compute_minhashes(shingle_sets, rng, len(tree_ids), depth):
                subtrees = mix64(subtrees + level)
            yield [
                *(column.repeat(len(tree_ids)) for column in columns),
                subtrees.view(np.int64).ravel(),
            ]

    def _scan(self, entries: pa.RecordBatch) -> Columns:
        regions, paths, doc_ids = (column.to_numpy() for column in entries.columns)
        # A document's leaf is one level below the deepest subtree that contains it and exceeds ``leaf_size``.
        crowded_depth = np.full(len(doc_ids), -1)
        overflow_depth = _common_prefix_depth(regions, paths, self.leaf_size)
        for offset in range(self.leaf_size + 1):
            depth_view = crowded_depth[offset : offset + len(overflow_depth)]
            np.maximum(depth_view, overflow_depth, out=depth_view)
        pairs = []
        for gap in range(1, self.leaf_size + 1):
            depth = _common_prefix_depth(regions, paths, gap)
            indices = np.flatnonzero(
                depth >= 0 if gap == 1 else depth > crowded_depth[:-gap]
            )
            pairs.append(np.stack([doc_ids[indices], doc_ids[indices + gap]]))
        low_ids, high_ids = np.sort(np.hstack(pairs), axis=0)
        # The first and last regions may continue in other batches, so treat them as crowded.
        is_crowded = (
            (crowded_depth >= 0) | (regions == regions[0]) | (regions == regions[-1])
        )
        return [
            np.concatenate([high_ids, doc_ids[is_crowded]]),
            pa.concat_arrays(
                [pa.array(low_ids), pa.nulls(is_crowded.sum(), pa.int64())]
            ),
            pa.concat_arrays(
                [pa.nulls(len(low_ids), pa.int64()), pa.array(regions[is_crowded])]
            ),
        ]


def _compute_minhashes(
    shingle_sets: list[np.ndarray], rng: np.random.Generator, trees: int, depth: int
) -> np.ndarray:
    """Compute the MinHash values of non-empty shingle sets, indexed by level, set and tree."""
    values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    offsets = lengths_to_offsets(list(map(len, shingle_sets)))[:-1]
    multipliers = rng.integers(1 << 32, size=trees * depth, dtype=np.uint32) | 1
    minhashes = [
        np.minimum.reduceat(values * multiplier, offsets) for multiplier in multipliers
    ]
    return (
        np.array(minhashes, np.uint64)
        .reshape(trees, depth, len(shingle_sets))
        .transpose(1, 2, 0)
    )


def _common_prefix_depth(
    regions: np.ndarray, paths: np.ndarray, gap: int
) -> np.ndarray:
    """Return the common path prefix length of entries ``gap`` positions apart, or -1 where their regions differ."""
    diff_bits = (paths[gap:] ^ paths[:-gap]).view(np.uint64)
    suffix_lengths = np.searchsorted(
        256 ** np.arange(PATH_DEPTH, dtype=np.uint64), diff_bits, side="right"
    )
    return np.where(regions[gap:] == regions[:-gap], PATH_DEPTH - suffix_lengths, -1)
