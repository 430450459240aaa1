"""Substring deduplication on the compacted de Bruijn graph of a corpus.

Each window of k words is an edge from its first k - 1 words to its last k - 1. Only repeated edges are considered. A
passage shared by many documents forms a path of such edges that occurrences enter and leave only at its endpoints.
Each path is compacted to its first edge and its length, located in the documents by joining on that edge, and verified
against the actual words at each match.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskload.config import require_positive
from deskload.frames import with_columns, aggregate_by
from deskload.llm.groups import salted_join, find_duplicate_keys
from deskload.llm.minimizers import find_candidate_windows
from deskload.llm.rows import deduplicate_by_key, save
from deskload.llm.words import WordBatch
from deskload.llm.workers import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_texts,
    concat_ranges,
)

SPAN_TYPE = "STRUCT<start: INT, length: INT>"


def remove_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated word spans, returning ``doc_id``, ``n_words``, ``n_removed``, ``removed`` spans and ``text``.

    A word is removed if it lies in a run of ``window`` words that also occurs elsewhere, in the same document or
    another, so every occurrence of a repeated passage is removed. Windows are matched exactly against the original
    input. The output has one row per document, with the remaining words joined by single spaces. Texts shorter than a
    window keep all their words, and null texts become empty. Null ids are dropped and ids are deduplicated first, so
    a duplicate row does not match itself. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    require_positive("window", window)
    texts = deduplicate_by_key(documents, "doc_id", "text")
    candidates = save(
        texts.join(find_candidate_windows(texts, window), "doc_id"), "suspects"
    )
    occurrences = map_texts(
        candidates,
        partial(_build_edges, window),
        "doc_id BIGINT, start INT, edge BIGINT",
    )
    paths = compact_paths(occurrences)
    path_matches = salted_join(occurrences, paths, ["edge"], ["doc_id", "start"])
    spans = aggregate_by(
        path_matches,
        ["doc_id"],
        spans=f"collect_list(struct(start, edges + {window - 1} AS length))",
    )
    verified = verified_spans(
        candidates.drop("stretches").join(save(spans, "spans"), "doc_id")
    )
    schema = f"doc_id BIGINT, n_words BIGINT, n_removed BIGINT, removed ARRAY<{SPAN_TYPE}>, text STRING"
    return map_texts(texts.join(verified, "doc_id", "left"), _remove_spans, schema)


def compact_paths(occurrences: DataFrame) -> DataFrame:
    """Return the first ``edge`` and the number of ``edges`` and ``copies`` of each maximal non-branching repeated path.

    A node is identified by the set of positions at which an edge enters or leaves it. Two edges share a node only if
    they always occur consecutively, so a self-join finds the first and last edge of each path. A path is contiguous in
    the document where it first occurs, so its endpoints are adjacent in sort order there, regardless of its length.
    """
    edges = find_duplicate_keys(
        occurrences,
        ["edge"],
        "repeated-edges",
        home="min(struct(doc_id, start))",
        source="bit_xor(xxhash64(doc_id, start))",
        target="bit_xor(xxhash64(doc_id, start + 1))",
    )
    outgoing = edges.selectExpr(
        "home.doc_id", "home.start AS place", "source AS node", "edge", "copies"
    )
    incoming = edges.selectExpr(
        "home.doc_id", "home.start + 1 AS place", "target AS node", "true AS reached"
    )
    endpoints = outgoing.join(incoming, ["doc_id", "place", "node"], "full").filter(
        "edge IS NULL OR reached IS NULL"
    )
    path_end_expr = (
        "lead(place) OVER (PARTITION BY doc_id ORDER BY place, reached NULLS LAST)"
    )
    paths = with_columns(endpoints, edges=f"{path_end_expr} - place")
    return save(
        paths.filter("edge IS NOT NULL").select("edge", "edges", "copies"), "paths"
    )


def verified_spans(candidates: DataFrame) -> DataFrame:
    """Return each document's ``spans`` whose words also occur elsewhere, guarding against 64-bit edge hash collisions."""
    span_hashes = save(
        map_texts(
            candidates,
            _hash_spans,
            "doc_id BIGINT, words BINARY, length INT, starts ARRAY<INT>",
        ),
        "spellings",
    )
    duplicate_hashes = aggregate_by(
        span_hashes, ["words"], copies="count(*)", places="sum(size(starts))"
    ).filter("places > 1")
    confirmed = salted_join(
        span_hashes, save(duplicate_hashes, "repeated-spellings"), ["words"], ["doc_id"]
    )
    spans_expr = "flatten(collect_list(transform(starts, start -> struct(start AS start, length AS length))))"
    return save(aggregate_by(confirmed, ["doc_id"], spans=spans_expr), "verified-spans")


def _build_edges(window: int, batch: pa.RecordBatch) -> Columns:
    words = WordBatch(batch["text"])
    row_indices, range_starts, window_counts = _flatten_structs(batch["stretches"])
    row_indices = np.repeat(row_indices, window_counts)
    starts = concat_ranges(range_starts, window_counts)
    return [
        batch["doc_id"].take(row_indices),
        starts,
        words.hashes(words.bounds[row_indices] + starts, window).view(np.int64),
    ]


def _hash_spans(batch: pa.RecordBatch) -> Columns:
    """Compute the SHA-256 of each span's words, grouping identical spans within a document into one row."""
    words = WordBatch(batch["text"])
    delimited_words = pc.binary_join_element_wise(words.flat.cast(pa.string()), "", " ")
    text_bytes = memoryview(delimited_words.buffers()[2])
    offsets = lengths_to_offsets(pc.binary_length(delimited_words).to_numpy())
    row_indices, starts, lengths = _flatten_structs(batch["spans"])
    flat_starts = words.bounds[row_indices] + starts
    columns = (
        batch["doc_id"].to_numpy()[row_indices],
        starts,
        lengths,
        offsets[flat_starts],
        offsets[flat_starts + lengths],
    )
    starts_by_span = defaultdict(list)
    for doc_id, start, length, byte_start, byte_end in zip(
        *(column.tolist() for column in columns)
    ):
        starts_by_span[
            doc_id, hashlib.sha256(text_bytes[byte_start:byte_end]).digest(), length
        ].append(start)
    return [*zip(*starts_by_span), list(starts_by_span.values())]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = WordBatch(batch["text"])
    row_indices, starts, lengths = _flatten_structs(batch["spans"])
    flat_starts = words.bounds[row_indices] + starts
    n_bins = len(words.flat) + 1
    is_removed = (
        np.cumsum(
            np.bincount(flat_starts, minlength=n_bins)
            - np.bincount(flat_starts + lengths, minlength=n_bins)
        )
        > 0
    )
    remaining_words = to_list_array(
        words.flat.cast(pa.string()).filter(~is_removed[:-1]),
        lengths_to_offsets(~is_removed)[words.bounds],
    )

    continues_span = is_removed & np.roll(is_removed, 1)
    continues_span[words.bounds] = False
    span_starts = np.flatnonzero(is_removed & ~continues_span)
    span_ends = np.flatnonzero(np.roll(is_removed, 1) & ~continues_span)
    row_offsets = np.searchsorted(span_starts, words.bounds)
    merged_spans = [
        span_starts - np.repeat(words.bounds[:-1], np.diff(row_offsets)),
        span_ends - span_starts,
    ]
    removed_spans = to_list_array(
        pa.StructArray.from_arrays(merged_spans, ["start", "length"]), row_offsets
    )
    n_removed = np.diff(lengths_to_offsets(is_removed)[words.bounds])
    return [
        batch["doc_id"],
        words.counts,
        n_removed,
        removed_spans,
        pc.binary_join(remaining_words, " "),
    ]


def _flatten_structs(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into an array of parent row indices and one array per field."""
    row_indices = np.repeat(
        np.arange(len(column)), pc.list_value_length(column).fill_null(0).to_numpy()
    )
    return row_indices, *(field.to_numpy() for field in column.flatten().flatten())
