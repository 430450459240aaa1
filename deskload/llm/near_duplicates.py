"""Near-duplicate detection: LSH forest candidates, verification on full shingle sets, and connected components.

Only the components are needed, so pairs that are already connected are never compared. The most likely pairs are
verified first, which leaves few others to check: a cluster of any size costs about one comparison per member.

Dense regions that remain unconnected fall into two cases. Variants with distinctive words are resolved exactly by
prefix filtering on their rarest shingles. Documents that share a small vocabulary have no rare shingles, so the forest
is searched at a greater depth instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from deskload.frames import with_columns, aggregate_by
from deskload.llm.components import connected_components
from deskload.llm.groups import salted_join, find_duplicate_keys
from deskload.llm.lsh_forest import LshForest
from deskload.llm.posting_lists import join_posting_lists
from deskload.llm.prefix_filter import (
    hub_pairs,
    build_prefix_entries,
    prefix_lists,
    find_candidate_pairs,
)
from deskload.llm.rows import among, filter_by_decisions, deduplicate_by_key, save
from deskload.llm.shingles import Similarity, parity_bits
from deskload.llm.workers import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    map_texts,
)


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each connected component is identified by its smallest id, and that document is kept. There are no false positives.
    An edge is missed only if no tree gives the two documents a long enough common prefix; ``forest.miss_rate`` bounds
    that probability regardless of region density. Documents with identical shingle sets are searched once. Null or
    blank texts have no shingles and match nothing. Null ids are dropped and duplicate ids count once. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text")
    sketches = save(_compute_sketches(texts, similarity, forest), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    canonical_ids = find_duplicate_keys(
        non_empty, ["digest"], "equal-sets", other="min(doc_id)"
    )
    digest_matches = salted_join(
        non_empty.select("doc_id", "digest"), canonical_ids, ["digest"], ["doc_id"]
    )
    duplicates = save(
        digest_matches.filter("doc_id != other").select("doc_id", "other"), "copies"
    )
    components = _cluster_documents(
        texts, non_empty.join(duplicates, "doc_id", "left_anti"), similarity, forest
    )

    canonical_components = components.withColumnRenamed("doc_id", "other")
    duplicate_components = salted_join(
        duplicates,
        canonical_components,
        ["other"],
        ["doc_id"],
        "left",
        sizes=canonical_ids,
    )
    components = components.union(
        duplicate_components.selectExpr("doc_id", "coalesce(component_id, other)")
    )
    return with_columns(
        _with_component_ids(sketches.select("doc_id", "n_shingles"), components),
        kept="doc_id = component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, with all its columns."""
    documents = deduplicate_by_key(documents, "doc_id")
    return filter_by_decisions(
        documents, find_near_duplicates(documents, similarity, forest)
    )


def crowd_pairs(
    sketches: DataFrame,
    sets: DataFrame,
    forest: LshForest,
    prefixes: DataFrame,
    percent: int,
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and estimated node degrees for ``prefixes``, which must have a ``component_id``.

    The cost of the join on rare shingles is estimated up front. The join handles pairs in which at least one document
    is cheap to join, and defers pairs of two expensive documents to additional LSH trees.
    """
    postings = prefix_lists(prefixes, percent)
    loads = save(
        aggregate_by(postings, ["doc_id", "component_id"], load="sum(partners)"),
        "loads",
    )
    degrees = loads.selectExpr("doc_id AS node", "load AS copies")
    hot_docs = loads.filter(f"load > {forest.exact_partners}")
    if (
        hot_docs.isEmpty()
        or (
            depths := forest.depths(sketches.join(hot_docs, "doc_id"), percent)
        ).isEmpty()
    ):
        return (
            find_candidate_pairs(
                with_columns(postings, deferred="false"), percent
            ).distinct(),
            degrees,
        )
    prefix_pairs = find_candidate_pairs(
        with_columns(
            postings.join(depths, "doc_id", "left"), deferred="depth IS NOT NULL"
        ),
        percent,
    )
    subtrees = forest.further_trees(
        sets.join(hot_docs.join(depths, "doc_id"), "doc_id"), percent
    )
    lsh_pairs = join_posting_lists(subtrees, "subtree").selectExpr(
        "doc_id", "partner.doc_id AS other"
    )
    return prefix_pairs.union(lsh_pairs.filter("other < doc_id")).distinct(), degrees


def _cluster_documents(
    texts: DataFrame, sketches: DataFrame, similarity: Similarity, forest: LshForest
) -> DataFrame:
    """Return the connected components of the documents in ``sketches`` that have at least one near duplicate."""
    neighbours = save(forest.neighbours(sketches), "neighbours")
    adjacent = neighbours.filter("other IS NOT NULL")
    dense_docs = neighbours.filter("region IS NOT NULL").select("doc_id", "region")
    degrees = find_duplicate_keys(
        adjacent.selectExpr("explode(array(doc_id, other)) AS node"),
        ["node"],
        "degrees",
    )
    pairs = _prefilter_pairs(
        aggregate_by(adjacent, ["doc_id", "other"], trees="count(*)"),
        degrees,
        sketches,
        similarity,
    )
    candidate_ids = pairs.selectExpr("explode(array(doc_id, other)) AS doc_id").union(
        dense_docs.select("doc_id")
    )
    sets = _compute_shingle_sets(
        among(texts, save(candidate_ids.distinct(), "involved")), similarity
    )

    def merge_components(
        components: DataFrame, candidates: DataFrame, degrees: DataFrame
    ) -> DataFrame:
        if (
            candidates.isEmpty()
            or (edges := _verify_pairs(candidates, degrees, sets, similarity)).isEmpty()
        ):
            return components
        return connected_components(edges.union(components))

    best_pairs = aggregate_by(
        pairs, ["doc_id"], other="max_by(other, struct(trees, ~other))"
    )
    components = connected_components(
        _verify_pairs(best_pairs, degrees, sets, similarity)
    )
    components = merge_components(
        components, _filter_unconnected_pairs(pairs, degrees, components), degrees
    )

    unresolved_ids = _find_multi_component_docs(
        _with_component_ids(dense_docs, components)
    )
    if unresolved_ids.isEmpty():
        return components
    entries = build_prefix_entries(among(sets, unresolved_ids), similarity.percent)
    for find_pairs in (hub_pairs, partial(crowd_pairs, sketches, sets, forest)):
        candidates, degrees = find_pairs(
            _with_component_ids(entries, components), similarity.percent
        )
        if not degrees.isEmpty():
            components = merge_components(
                components,
                _prefilter_pairs(candidates, degrees, sets, similarity),
                degrees,
            )
    return components


def _compute_sketches(
    texts: DataFrame, similarity: Similarity, forest: LshForest
) -> DataFrame:
    num_trees = forest.trees(similarity.percent)

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = similarity.shingle_sets(batch["text"])
        signatures = [
            to_list_array(part.ravel(), num_trees * np.arange(len(sets) + 1))
            for part in forest.signatures(sets, num_trees)
        ]
        summaries = (
            [summarize(shingles) for shingles in sets]
            for summarize in (len, xxhash.xxh3_128_digest, parity_bits)
        )
        return [batch["doc_id"], *summaries, *signatures]

    columns = "n_shingles BIGINT, digest BINARY, parity BINARY, regions ARRAY<BIGINT>, paths ARRAY<BIGINT>"
    return map_texts(texts, sketch_batch, f"doc_id BIGINT, {columns}")


def _compute_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute full shingle sets. They are larger than their texts, so pass only the documents that need them."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = similarity.shingle_sets(batch["text"])
        sizes = list(map(len, sets))
        return [
            batch["doc_id"],
            sizes,
            list(map(parity_bits, sets)),
            to_list_array(np.concatenate(sets), lengths_to_offsets(sizes)),
        ]

    schema = "doc_id BIGINT, n_shingles BIGINT, parity BINARY, shingles ARRAY<BIGINT>"
    return save(map_texts(texts, shingle_batch, schema), "shingle-sets")


def _prefilter_pairs(
    pairs: DataFrame, degrees: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune pairs by their parity bits, which are much smaller than the sets. Only passing pairs are materialized."""

    def check_parity(batch: pa.RecordBatch) -> list[bool]:
        (left_parity, left_size), (right_parity, right_size) = (
            batch[side].flatten() for side in ("of_doc_id", "of_other")
        )
        total_sizes = (left_size.to_numpy() + right_size.to_numpy()).tolist()
        return list(
            map(
                similarity.may_link,
                left_parity.to_pylist(),
                right_parity.to_pylist(),
                total_sizes,
            )
        )

    return _filter_pairs(
        pairs,
        _join_pair_values(pairs, degrees, sketches, "struct(parity, n_shingles)"),
        check_parity,
    )


def _verify_pairs(
    pairs: DataFrame, degrees: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    def check_similarity(batch: pa.RecordBatch) -> list[bool]:
        sides = (
            [row.values.to_numpy() for row in batch[side]]
            for side in ("of_doc_id", "of_other")
        )
        return list(map(similarity.links, *sides))

    pairs = pairs.select("doc_id", "other")
    return _filter_pairs(
        pairs, _join_pair_values(pairs, degrees, sets, "shingles"), check_similarity
    )


def _filter_pairs(
    pairs: DataFrame,
    enriched_pairs: DataFrame,
    predicate: Callable[[pa.RecordBatch], list[bool]],
) -> DataFrame:
    """Filter ``enriched_pairs`` by ``predicate`` and materialize the result with only the columns of ``pairs``."""
    columns = pairs.columns

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.select(columns).filter(predicate(batch)).columns

    return save(
        map_batches(enriched_pairs, filter_batch, pairs.schema.toDDL()), "passed"
    )


def _join_pair_values(
    pairs: DataFrame, degrees: DataFrame, lookup: DataFrame, value_expr: str
) -> DataFrame:
    """Join ``value_expr`` onto both sides of each pair. ``degrees`` (``node``, ``copies``) identifies skewed keys."""
    for join_key, salt_column in (("doc_id", "other"), ("other", "doc_id")):
        values = lookup.selectExpr(
            f"doc_id AS {join_key}", f"{value_expr} AS of_{join_key}"
        )
        pairs = salted_join(
            pairs,
            values,
            [join_key],
            [salt_column],
            "left",
            degrees.withColumnRenamed("node", join_key),
        )
    return pairs


def _filter_unconnected_pairs(
    pairs: DataFrame, degrees: DataFrame, components: DataFrame
) -> DataFrame:
    labelled = _join_pair_values(pairs, degrees, components, "component_id")
    return save(
        labelled.filter("nvl(of_doc_id, doc_id) != nvl(of_other, other)").select(
            "doc_id", "other"
        ),
        "apart",
    )


def _with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    return with_columns(
        df.join(components, "doc_id", "left"),
        component_id="coalesce(component_id, doc_id)",
    )


def _find_multi_component_docs(dense_docs: DataFrame) -> DataFrame:
    """Return the ids of documents in dense regions that still contain more than one component."""
    regions = aggregate_by(
        dense_docs,
        ["region"],
        copies="count(*)",
        mixed="min(component_id) != max(component_id)",
    )
    members = salted_join(
        dense_docs,
        save(regions.filter("mixed"), "mixed-regions"),
        ["region"],
        ["doc_id"],
    )
    return save(members.select("doc_id").distinct(), "doubtful")
