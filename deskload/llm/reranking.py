"""Task-local reranking by exact cosine similarity between a bucket's vectors and the queries that probe it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskload.llm.workers import Columns

# Maximum number of similarities held in memory, and maximum number of pairs per exact scoring block.
PRODUCT_SIZE, EXACT_AT_ONCE = 1 << 19, 2_048
# Per-dimension bound on the rounding error between a matrix product and the exact sum.
ROUNDING_TOLERANCE = 1e-15


def best_per_cell(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield query ids, neighbour ids and cosine similarities for at least the top ``k`` matches of each query.

    Input must be sorted by ``cell``, with each cell's vectors before its queries (``asks``). Only vectors are buffered
    across batches, so any number of queries can be streamed.
    """
    buffered_vectors = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered_vectors, batch])
        buffered_vectors = [
            batch.filter(
                pc.and_not(pc.equal(batch["cell"], batch["cell"][-1]), batch["asks"])
            )
        ]
        for group in group_by_dimension(
            batch.filter(pc.is_in(batch["cell"], batch["cell"].filter(batch["asks"])))
        ):
            matrix, norms = _rescale_vectors(group["embedding"])
            for pairs in _select_candidates(group, matrix / norms[:, None], k + 1):
                yield _rerank_top_k(pairs, group["vec_id"].to_numpy(), matrix, norms, k)


def group_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch by ``embedding`` dimension, preserving row order within each group."""
    dims = pc.list_value_length(batch["embedding"])
    distinct_dims = dims.unique()
    yield from (
        [batch]
        if len(distinct_dims) == 1
        else (batch.filter(pc.equal(dims, dim)) for dim in distinct_dims)
    )


def unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return vectors of equal dimension as a matrix of L2-normalized rows."""
    matrix, norms = _rescale_vectors(vectors)
    return matrix / norms[:, None]


def _rescale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their L2 norms.

    Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring extreme values.
    """
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.vecdot(matrix, matrix))


def _select_candidates(
    batch: pa.RecordBatch, normalized: np.ndarray, top_n: int
) -> Iterator[np.ndarray]:
    """Yield row index pairs matching each query to the vectors in its cell that may rank in its ``top_n``."""
    _, starts, sizes = np.unique(
        batch["cell"].to_numpy(), return_index=True, return_counts=True
    )
    query_counts = np.add.reduceat(batch["asks"].to_numpy(zero_copy_only=False), starts)
    cell_bounds = np.stack(
        [starts, starts + sizes - query_counts, starts + sizes], axis=1
    )[(query_counts > 0) & (query_counts < sizes)]
    pairs, n_pairs = [], 0
    for start, first_query, end in cell_bounds.tolist():
        block_size = max(PRODUCT_SIZE // (first_query - start), 1)
        cutoff_index = max(first_query - start - top_n, 0)
        for block_start in range(first_query, end, block_size):
            similarities = (
                normalized[block_start : min(block_start + block_size, end)]
                @ normalized[start:first_query].T
            )
            thresholds = (
                np.partition(similarities, cutoff_index, axis=1)[:, cutoff_index, None]
                - ROUNDING_TOLERANCE * normalized.shape[1]
            )
            query_indices, vector_indices = np.divmod(
                np.flatnonzero(similarities >= thresholds), first_query - start
            )
            pairs.append([query_indices + block_start, vector_indices + start])
            if (n_pairs := n_pairs + len(query_indices)) >= PRODUCT_SIZE:
                yield np.hstack(pairs)
                pairs, n_pairs = [], 0
    if pairs:
        yield np.hstack(pairs)


def _rerank_top_k(
    pairs: np.ndarray, ids: np.ndarray, matrix: np.ndarray, norms: np.ndarray, k: int
) -> Columns:
    """Rescore candidate pairs and return the top ``k`` per query, excluding self-matches and duplicates.

    Unlike a matrix product, this sums every pair in the same order, so identical vectors tie exactly.
    """
    pairs = pairs[:, ids[pairs[0]] != ids[pairs[1]]]
    blocks = np.array_split(pairs, pairs.shape[1] // EXACT_AT_ONCE + 1, axis=1)
    scores = np.concatenate([np.vecdot(*matrix[block]) for block in blocks]) / norms[
        pairs
    ].prod(axis=0)
    query_ids, neighbour_ids = ids[pairs]
    order = np.lexsort((neighbour_ids, -scores, query_ids))
    is_duplicate = (query_ids[order[1:]] == query_ids[order[:-1]]) & (
        neighbour_ids[order[1:]] == neighbour_ids[order[:-1]]
    )
    order = np.delete(order, np.flatnonzero(is_duplicate))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return [query_ids[order], neighbour_ids[order], scores[order]]
