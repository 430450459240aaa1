"""Test SimHash fingerprints against a Python reference and pigeonring search against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from deskload.config import InvalidParameters
from deskload.llm.components import connected_components
from deskload.llm.pigeonring import Pigeonring
from deskload.llm.simhash import find_simhash_duplicates, compute_simhashes
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    untidy,
    words_of,
)
from tests.llm.test_near_duplicates import apply_random_edits


def plain_fingerprint(text, width=3):
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    digests = [
        f"{xxhash.xxh64_intdigest(' '.join(words[i : i + width]).encode(), 42):064b}"
        for i in starts
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(digests)] for column in zip(*digests)
        ),
        2,
    )


def reference_groups(fingerprints, max_distance):
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    components = ids.copy()
    for value in values:
        merge_mask = np.isin(
            components, components[np.bitwise_count(values ^ value) <= max_distance]
        )
        components[merge_mask] = components[merge_mask].min()
    return dict(zip(ids.tolist(), components.tolist()))


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def test_fingerprints_match_reference_on_edge_cases_and_long_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a a a a b",
        generate_text("long", 130_000),
        "",
        generate_text("short", 9),
    ]
    assert compute_simhashes(pa.array(texts), 3).view(np.uint64).tolist() == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "ring",
    [Pigeonring(), Pigeonring(distance=3), Pigeonring(distance=1, segments=4)],
    ids=str,
)
def test_every_pair_within_hamming_distance_has_a_viable_chain(ring):
    bit_combinations = (
        bits
        for size in range(ring.distance + 1)
        for bits in combinations(range(64), size)
    )
    xor_masks = np.array([flip_bits(0, bits) for bits in bit_combinations], np.uint64)
    rotations = (
        xor_masks >> start | xor_masks << (64 - start) % 64
        for start in range(0, 64, ring.width)
    )
    assert len(
        set().union(*(ring.viable(rotated).tolist() for rotated in rotations))
    ) == len(xor_masks)


def test_chains_prune_pairs_that_share_a_bucket():
    ring = Pigeonring()
    random_xor_masks = np.random.default_rng(0).integers(
        1 << 64, size=100_000, dtype=np.uint64
    ) & ~np.uint64(ring.chain(0))
    assert ring.chain(0).bit_length() == 28
    assert len(ring.viable(random_xor_masks)) == 0


@pytest.mark.parametrize(
    "ring",
    [
        Pigeonring(),
        Pigeonring(leaf_size=3),
        Pigeonring(distance=3, leaf_size=3),
        Pigeonring(1, 8),
    ],
    ids=str,
)
def test_finds_all_matches_in_hot_buckets_and_across_batch_boundaries(
    spark, configure, ring
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    values = {0, 1 << 63, (1 << 64) - 1}
    values |= {
        flip_bits(centre, rng.sample(range(64), rng.randrange(7))) for _ in range(900)
    }
    values |= {centre >> 20 << 20 | rng.getrandbits(20) for _ in range(600)}
    for _ in range(300):
        value = rng.getrandbits(64)
        values |= {
            value := flip_bits(value, rng.sample(range(64), rng.randrange(1, 5)))
            for _ in range(3)
        }
    fingerprints = dict(zip(rng.sample(range(-9_000, 9_000), len(values)), values))
    signed_values = np.array(list(values), np.uint64).view(np.int64).tolist()
    edges_df = ring.links(
        create_local_dataframe(
            spark, zip(fingerprints, signed_values), "doc_id BIGINT, fingerprint BIGINT"
        )
    )
    actual = {doc_id: doc_id for doc_id in fingerprints} | collect_by_id(
        connected_components(edges_df), "component_id"
    )
    assert actual == reference_groups(fingerprints, ring.distance)


def test_matches_reference_on_edge_cases_duplicates_and_near_duplicates(spark):
    rng = random.Random(5)
    original = generate_text("original", 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a copied page"] * 1_500,
        *(apply_random_edits(original, rng.randrange(6), rng) for _ in range(60)),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    result_df = find_simhash_duplicates(untidy(documents(spark, texts)), words=3)
    assert {
        doc_id: value % (1 << 64)
        for doc_id, value in collect_by_id(result_df, "fingerprint").items()
    } == fingerprints
    components = reference_groups(fingerprints, 2)
    assert collect_by_id(result_df, "component_id", "kept") == {
        doc_id: (component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    }
    assert components[2] == 0 and len(set(components.values())) < len(
        set(fingerprints.values())
    )


def test_incremental_run_merges_and_splits_components_using_known_fingerprints(spark):
    texts = {1: generate_text("bridge", 50), 21: generate_text("rewritten", 50)}
    bridge_fingerprint = plain_fingerprint(texts[1])
    known_fingerprints = {
        10: flip_bits(bridge_fingerprint, [0, 9]),
        11: flip_bits(bridge_fingerprint, [30, 63]),
        20: 0,
        21: 0b11,
        22: 0b1111,
    }
    signed_values = [
        value or None
        for value in np.array(list(known_fingerprints.values()), np.uint64)
        .view(np.int64)
        .tolist()
    ]
    known_df = untidy(
        create_local_dataframe(
            spark,
            zip(known_fingerprints, signed_values),
            "doc_id BIGINT, fingerprint BIGINT",
        )
    )
    result_df = find_simhash_duplicates(
        documents(spark, texts), words=3, known=known_df
    )
    assert collect_by_id(result_df, "component_id") == {
        1: 1,
        10: 1,
        11: 1,
        20: 20,
        21: 21,
        22: 22,
    }


def test_empty_table(spark):
    result_df = find_simhash_duplicates(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "fingerprint", "component_id", "kept"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize(
    "settings", [{"distance": 0}, {"segments": 7}, {"segments": 2}, {"distance": 5}]
)
def test_rejects_pigeonring_settings_with_unbounded_buckets(settings):
    with pytest.raises(InvalidParameters):
        Pigeonring(**settings)
