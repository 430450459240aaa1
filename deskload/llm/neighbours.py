"""Approximate nearest neighbour search by cosine similarity, using multi-probe LSH and exact reranking.

Hash buckets are the shuffle keys. Each vector is hashed once and sent to its bucket in each of a few tables, regardless
of the number of queries; each query is sent only to the buckets it probes. Skewed buckets are sharded by id, and their
queries are replicated to every shard. Each bucket emits its local top-k results, which are merged per query.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskload.config import InvalidParameters, require_positive
from deskload.frames import (
    with_columns,
    repartition_for_explode,
    get_shuffle_partitions,
    aggregate_by,
)
from deskload.functions.literals import literal
from deskload.llm.multiprobe import HashTables
from deskload.llm.reranking import best_per_cell, group_by_dimension, unit_vectors
from deskload.llm.rows import deduplicate_by_key, save
from deskload.llm.workers import Columns, to_list_array, map_partitions
from deskload.operators.joins import left_join_lookup

log = logging.getLogger(__name__)

# Slot width is WIDTH_FACTOR times a high quantile of the true neighbour distances, with LEAST_WIDTH as a lower bound.
WIDTH_FACTOR, LEAST_WIDTH = 3.0, 0.05
# Projection counts per table to try during tuning, most selective first.
PROJECTION_CHOICES = (32, 26, 22, 19, 16, 14, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
HASH_BATCH_SIZE = 1_024
# Buckets of up to this many vectors are not split just to balance tasks.
MIN_SHARD_ROWS = 256


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``recall`` is the target fraction of true neighbours, within ``max_probes`` buckets per query.

    The hash tables are tuned to that target using the exact neighbours of up to ``tuning_queries`` sampled queries.
    Each vector is shuffled once per table, and a task holds about ``shard_rows`` vectors at a time.
    """

    recall: float = 0.96
    tables: int = 3
    max_probes: int = 128
    tuning_queries: int = 200
    shard_rows: int = 8_192
    seed: int = 0

    def __post_init__(self) -> None:
        for name in ("tables", "max_probes", "tuning_queries", "shard_rows"):
            require_positive(name, getattr(self, name))
        if not 0 < self.recall <= 1:
            raise InvalidParameters(
                f"recall must be above 0 and at most 1, got {self.recall!r}"
            )


class ProbeConfig(NamedTuple):
    """Tuned hash tables and the number of buckets to probe per query."""

    tables: HashTables
    probes: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is cosine similarity in double precision, ties go to the
    smaller id, and a query never matches its own id. Queries with fewer than ``k`` results are retried with retuned
    tables, and the last few fall back to exact search, so each gets ``k`` results if that many exist. Vectors that are
    null, all zero, or contain a null or non-finite value are skipped, and only vectors of equal dimension are compared.
    Null ids are dropped and duplicate ids count once. Other columns are ignored. If either input is empty, no rows are
    returned.
    """
    require_positive("k", k)
    vectors = save(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), k), "vectors"
    )
    queries = save(_filter_valid_vectors(queries), "queries")
    results, num_queries = [], queries.count()
    while True:
        neighbours = save(
            _search(
                vectors,
                queries,
                k,
                config.shard_rows,
                _tune_probe_config(vectors, queries, k, config),
            ),
            "neighbours",
        )
        completed_ids = neighbours.filter(f"rank = {k}").select("query_id")
        if not (num_incomplete := num_queries - completed_ids.count()):
            return reduce(DataFrame.union, results, neighbours)
        results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
        queries = save(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti"),
            "starved-queries",
        )
        # Replicating a few queries to every shard shuffles no more data than the vectors themselves.
        if num_incomplete <= config.shard_rows or num_incomplete == num_queries:
            return reduce(
                DataFrame.union,
                results,
                _search(vectors, queries, k, config.shard_rows),
            )
        num_queries = num_incomplete


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SearchConfig.shard_rows,
) -> DataFrame:
    """Run a brute-force search, giving ground truth for measuring ``nearest_neighbours`` recall on sample queries."""
    return _search(
        _filter_valid_vectors(vectors), _filter_valid_vectors(queries), k, shard_rows
    )


def assign_cells(
    vectors: DataFrame,
    queries: DataFrame,
    shard_rows: int,
    probe_config: ProbeConfig | None,
) -> DataFrame:
    """Emit each vector and query (flagged by ``asks``) once per assigned ``cell``, which is a bucket or part of one.

    Without ``probe_config``, all vectors of the same dimension share a bucket, which makes the search exact.
    """
    df = with_columns(vectors, asks="false").union(with_columns(queries, asks="true"))
    bucket_expr = "size(embedding)"
    if probe_config:
        df = save(_with_hash_buckets(df, probe_config), "index")
        bucket_expr = "explode(buckets)"
    df = with_columns(df, bucket=bucket_expr).drop("buckets")
    skewed_buckets = _find_skewed_buckets(df, shard_rows)
    joined = left_join_lookup(
        df, skewed_buckets, "bucket", skewed_buckets.count()
    ).fillna(1, ["shards", "blocks"])
    salt_expr = "array(pmod(xxhash64(vec_id), {}))".format
    replicate_expr = "sequence(0L, {} - 1)".format
    return with_columns(
        joined,
        shard=f"explode(IF(asks, {replicate_expr('shards')}, {salt_expr('shards')}))",
        block=f"explode(IF(asks, {salt_expr('blocks')}, {replicate_expr('blocks')}))",
    ).selectExpr(
        "xxhash64(bucket, shard, block) AS cell", "asks", "vec_id", "embedding"
    )


def _find_skewed_buckets(df: DataFrame, shard_rows: int) -> DataFrame:
    """Return buckets larger than an average task, with their numbers of vector ``shards`` and query ``blocks``.

    The shards are replicated for each block, but total replication is at most one shard per task.
    """
    sizes = aggregate_by(
        df, ["bucket"], stored="count_if(NOT asks)", asking="count_if(asks)"
    )
    sizes = save(
        sizes.filter(f"greatest(stored, asking) > {min(MIN_SHARD_ROWS, shard_rows)}"),
        "bucket-sizes",
    )

    def get_task_load(load_expr: str) -> int:
        return sizes.selectExpr(f"coalesce(sum({load_expr}), 0)").first()[
            0
        ] // get_shuffle_partitions(df)

    shards_expr = f"greatest(ceil(stored / {min(max(get_task_load('stored'), MIN_SHARD_ROWS), shard_rows)}), 1)"
    blocks_expr = f"greatest(ceil(asking / {max(get_task_load(f'asking * {shards_expr}'), shard_rows)}), 1)"
    return sizes.selectExpr(
        "bucket", f"{shards_expr} AS shards", f"{blocks_expr} AS blocks"
    ).filter("shards * blocks > 1")


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int,
    probe_config: ProbeConfig | None = None,
) -> DataFrame:
    cells = repartition_for_explode(
        assign_cells(vectors, queries, shard_rows, probe_config), "cell"
    ).sortWithinPartitions("cell", "asks")
    local_top_k = map_partitions(
        cells, partial(best_per_cell, k), "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    # A vector found in several tables has the same score each time, so its duplicates share a dense rank.
    ranked = with_columns(
        local_top_k,
        rank="dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return (
        ranked.filter(f"rank <= {k}")
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = f"forall(embedding, x -> coalesce(abs(x) <= {literal(float(np.finfo(float).max))}, false))"
    valid_vectors = deduplicate_by_key(vectors, "vec_id", "embedding").filter(
        f"{is_finite} AND exists(embedding, x -> x != 0)"
    )
    return with_columns(valid_vectors, vec_id="CAST(vec_id AS BIGINT)")


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids among identical vectors: ties break by id, and one may be the query's own."""
    numbered = with_columns(
        vectors,
        copy="row_number() OVER (PARTITION BY xxhash64(embedding), embedding ORDER BY vec_id)",
    )
    return numbered.filter(f"copy <= {k + 1}").drop("copy")


def _with_hash_buckets(df: DataFrame, probe_config: ProbeConfig) -> DataFrame:
    """Add a ``buckets`` column: one bucket per table for a vector, or the buckets to probe for a query."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch.slice(offset, HASH_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), HASH_BATCH_SIZE)
        )
        for chunk, is_query in (
            (chunk, is_query) for chunk in chunks for is_query in (False, True)
        ):
            for group in group_by_dimension(
                chunk.filter(pc.equal(chunk["asks"], is_query))
            ):
                normalized = unit_vectors(group["embedding"])
                keys = (
                    probe_config.tables.probes(normalized, probe_config.probes)
                    if is_query
                    else probe_config.tables.buckets(normalized)
                )
                yield [
                    *group.columns,
                    to_list_array(
                        keys.ravel(), keys.shape[1] * np.arange(len(group) + 1)
                    ),
                ]

    return map_partitions(
        df, hash_partition, f"{df.schema.toNullable().toDDL()}, buckets ARRAY<BIGINT>"
    )


def _tune_probe_config(
    vectors: DataFrame, queries: DataFrame, k: int, config: SearchConfig
) -> ProbeConfig:
    """Choose the most selective hash tables that reach the target recall on a query sample within ``max_probes``."""
    sample = (
        with_columns(queries, draw=f"xxhash64({config.seed}, vec_id)")
        .orderBy("draw")
        .limit(config.tuning_queries)
    )
    sample = save(sample.drop("draw"), "tuning-queries")
    ground_truth = _search(vectors, sample, k, config.shard_rows).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    ground_truth = (
        vectors.join(save(ground_truth, "true-neighbours"), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )
    pairs = [
        list(map(unit_vectors, group.columns))
        for batch in ground_truth.to_batches()
        for group in group_by_dimension(batch)
    ]
    if not pairs:
        return ProbeConfig(
            HashTables(config.tables, PROJECTION_CHOICES[0], LEAST_WIDTH, config.seed),
            config.tables,
        )
    radius = np.quantile(
        np.concatenate([np.linalg.norm(left - right, axis=1) for left, right in pairs]),
        config.recall,
    )
    for projections in PROJECTION_CHOICES:
        tables = HashTables(
            config.tables,
            projections,
            max(WIDTH_FACTOR * float(radius), LEAST_WIDTH),
            config.seed,
        )
        probe_counts = np.concatenate(
            [_count_required_probes(tables, *pair, config.max_probes) for pair in pairs]
        )
        if (
            required_probes := int(
                np.quantile(probe_counts, config.recall, method="higher")
            )
        ) <= config.max_probes:
            return ProbeConfig(
                tables, min(max(required_probes, config.tables), config.max_probes)
            )
    achieved_recall = np.mean(probe_counts <= config.max_probes)
    log.warning(
        "%d probes reach a recall of only %.2f instead of %.2f",
        config.max_probes,
        achieved_recall,
        config.recall,
    )
    return ProbeConfig(tables, config.max_probes)


def _count_required_probes(
    tables: HashTables, queries: np.ndarray, neighbours: np.ndarray, max_probes: int
) -> np.ndarray:
    hits = (
        tables.probes(queries, max_probes)[:, :, None]
        == tables.buckets(neighbours)[:, None]
    ).any(axis=2)
    return np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, max_probes + 1)
