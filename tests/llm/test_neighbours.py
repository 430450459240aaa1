"""Test multiprobe LSH search against a brute-force NumPy reference."""

from __future__ import annotations

import numpy as np
import pytest

from deskload.llm.multiprobe import HashTables
from deskload.llm.neighbours import (
    ProbeConfig,
    SearchConfig,
    exact_neighbours,
    nearest_neighbours,
    assign_cells,
)
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import untidy

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_cosine_similarities(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(points))


def recall(results, scores, k):
    true_neighbours = {
        query_id: set(np.argsort(-scores[query_id], kind="stable")[:k])
        for query_id in {row.query_id for row in results}
    }
    return np.mean([row.vec_id in true_neighbours[row.query_id] for row in results])


def generate_unit_vectors(rng, count, around=0.0):
    points = around + rng.normal(size=(count, 32)) / 32**0.5
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("clustered", [False, True])
def test_meets_target_recall_on_held_out_queries(spark, clustered):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3_000, 32)) * rng.uniform(0.1, 10, (3_000, 1))
    if clustered:
        points[:1_000] = points[0] + 0.001 * rng.normal(size=(1_000, 32))
    vectors_df = create_local_dataframe(
        spark, enumerate(points.tolist()), VECTORS_SCHEMA
    )
    scores = compute_cosine_similarities(points)
    config = SearchConfig(tuning_queries=60, shard_rows=400)
    results = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 5 = 0"), 5, config
    )
    results = results.orderBy("query_id", "rank").collect()
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 3_000, 5) for rank in range(1, 6)
    ]
    assert [row.score for row in results] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in results], abs=1e-12
    )
    assert all(
        previous.score >= current.score
        for previous, current in zip(results, results[1:])
        if current.rank > 1
    )
    assert recall(results, scores, 5) >= 0.9
    assert (
        recall(
            exact_neighbours(
                vectors_df, vectors_df.where("vec_id % 99 = 0"), 5, 700
            ).collect(),
            scores,
            5,
        )
        == 1
    )


def test_early_probes_have_highest_hit_rate_and_candidate_sets_stay_small():
    rng = np.random.default_rng(2)
    tables = HashTables(tables=8, projections=14, width=1.5, seed=0)
    queries = generate_unit_vectors(rng, 300)
    neighbours = generate_unit_vectors(rng, 300, around=2 * queries)
    probes = tables.probes(queries, 400)
    assert (
        set(probes[0][:8]) == set(tables.buckets(queries)[0])
        and len(set(probes[0])) == 400
    )
    hits = np.sum(
        [
            np.isin(query_probes, buckets)
            for query_probes, buckets in zip(probes, tables.buckets(neighbours))
        ],
        axis=0,
    )
    assert hits[:100].sum() > hits[100:200].sum() > hits[300:].sum() > 0
    index = tables.buckets(np.vstack([neighbours, generate_unit_vectors(rng, 5_000)]))
    candidates = [
        np.flatnonzero(np.isin(index, query_probes).any(axis=1))
        for query_probes in probes
    ]
    assert (
        np.mean(
            [i in query_candidates for i, query_candidates in enumerate(candidates)]
        )
        > 0.75
    )
    assert np.mean(list(map(len, candidates))) < 100


def test_routes_vectors_once_per_table_and_queries_only_to_probed_buckets(spark):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [
            generate_unit_vectors(
                rng, 1_000, around=1_000 * generate_unit_vectors(rng, 1)
            ),
            generate_unit_vectors(rng, 2_000),
        ]
    )
    vectors_df = create_local_dataframe(
        spark, enumerate(points.tolist()), VECTORS_SCHEMA
    )
    routed_pdf = (
        assign_cells(
            vectors_df, vectors_df, 100, ProbeConfig(HashTables(3, 14, 1.0, 0), 20)
        )
        .drop("embedding")
        .toPandas()
    )
    indexed_pdf = routed_pdf[~routed_pdf.asks]
    queries_pdf = routed_pdf[routed_pdf.asks]
    assert set(indexed_pdf.vec_id.value_counts()) == {3}
    cell_sizes = indexed_pdf.cell.value_counts()
    assert cell_sizes.max() < 150
    candidate_counts = (
        queries_pdf.cell.map(cell_sizes).groupby(queries_pdf.vec_id).sum()
    )
    assert (
        candidate_counts[:1_000].min() >= 1_000 and candidate_counts[1_000:].mean() < 10
    )


def test_distributes_hot_bucket_queries_across_tasks(spark):
    points = generate_unit_vectors(np.random.default_rng(8), 300)
    vectors_df = create_local_dataframe(
        spark, enumerate(points.tolist()), VECTORS_SCHEMA
    )
    queries_df = create_local_dataframe(
        spark, [(1_000 + i, points[7].tolist()) for i in range(1_600)], VECTORS_SCHEMA
    )
    routed_pdf = (
        assign_cells(
            vectors_df, queries_df, 100, ProbeConfig(HashTables(1, 14, 1.0, 0), 1)
        )
        .drop("embedding")
        .toPandas()
    )
    queries_per_cell = routed_pdf[routed_pdf.asks].cell.value_counts()
    assert queries_per_cell.max() < 300 and set(queries_per_cell.index) == set(
        routed_pdf[routed_pdf.vec_id == 7].cell
    )


def test_exact_search_handles_bucket_spanning_multiple_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    points = generate_unit_vectors(np.random.default_rng(5), 500)
    vectors_df = create_local_dataframe(
        spark, enumerate(points.tolist()), VECTORS_SCHEMA
    )
    results = exact_neighbours(vectors_df, vectors_df, 4, 200).collect()
    assert (
        len(results) == 2_000
        and recall(results, compute_cosine_similarities(points), 4) == 1
    )


def test_outlier_queries_fall_back_to_separate_hash_tables(spark):
    rng = np.random.default_rng(6)
    points = np.vstack(
        [
            generate_unit_vectors(
                rng, 900, around=500 * generate_unit_vectors(rng, 30).repeat(30, axis=0)
            ),
            generate_unit_vectors(rng, 60),
        ]
    )
    vectors_df = create_local_dataframe(
        spark, enumerate(points.tolist()), VECTORS_SCHEMA
    )
    results = nearest_neighbours(
        vectors_df, vectors_df, 3, SearchConfig(recall=0.8, shard_rows=50)
    ).collect()
    assert sorted(row[:2] for row in results) == [
        (query_id, rank) for query_id in range(960) for rank in (1, 2, 3)
    ]
    # A few outlier queries collide with a cluster in the initial hash tables and so miss their true neighbours.
    assert (
        recall(
            [row for row in results if row.query_id >= 900],
            compute_cosine_similarities(points),
            3,
        )
        > 0.7
    )


def test_logs_unreachable_target_recall(spark, caplog):
    vectors_df = create_local_dataframe(
        spark,
        enumerate(generate_unit_vectors(np.random.default_rng(7), 200).tolist()),
        VECTORS_SCHEMA,
    )
    nearest_neighbours(
        vectors_df, vectors_df, 5, SearchConfig(recall=1, tables=1, max_probes=1)
    )
    assert "reach a recall of only" in caplog.text


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (9, [2e200, 0.0]),
        (4, [1e-200, 0.0]),
        (5, [0.0, 3.0]),
        (6, [-1.0, 0.0]),
        (7, [1.0] * 3),
    ]
    rows += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0]],
        10,
    )
    vectors_df = untidy(create_local_dataframe(spark, rows, VECTORS_SCHEMA), "vec_id")
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id IN (0, 7) OR vec_id >= 10 OR vec_id IS NULL"),
        5,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 5, 0.0),
        (0, 4, 6, -1.0),
    ]


def test_returns_lowest_ids_among_many_identical_vectors(spark):
    embedding = np.random.default_rng(3).normal(size=67).tolist()
    vectors_df = create_local_dataframe(
        spark, [(vec_id, embedding) for vec_id in range(900)], VECTORS_SCHEMA
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1"), 3, SearchConfig(shard_rows=200)
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 2, 3]


def test_empty_table(spark):
    vectors_df = create_local_dataframe(spark, [], VECTORS_SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df, 5)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.isEmpty()
