"""Test near-duplicate detection against a brute-force, all-pairs Python reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deskload.llm.lsh_forest import LshForest
from deskload.llm.near_duplicates import (
    crowd_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from deskload.llm.prefix_filter import (
    build_prefix_entries,
    prefix_lists,
    find_candidate_pairs,
)
from deskload.llm.shingles import Similarity, parity_bits
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    untidy,
    words_of,
)

STRICT_SIMILARITY = Similarity(words=3, percent=85)


def reference_components(texts, similarity):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    components = {}
    for doc_id, text in texts.items():
        words = words_of((text or "").encode().lower().decode())
        starts = range(max(len(words) - similarity.words, 0) + 1) if words else ()
        shingle_sets[doc_id] = shingles = {
            tuple(words[i : i + similarity.words]) for i in starts
        }
        components[doc_id] = {doc_id}
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            is_match = 100 * overlap >= similarity.percent * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            )
            if is_match and other_id not in components[doc_id]:
                components.update(
                    dict.fromkeys(
                        merged := components[doc_id] | components[other_id], merged
                    )
                )
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (
            len(shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, shingles in shingle_sets.items()
    }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def filled_in(choices):
    """Render a template with one slot per choice: seven fixed words followed by one of two alternatives."""
    return " ".join(
        f"{word}{slot}"
        for slot, choice in enumerate(choices)
        for word in [*"abcdefg", "xy"[choice]]
    )


def generate_templated_texts(size):
    """Return texts with about 68% pairwise similarity, and their expected component IDs.

    Every tenth text is just over 85% similar to the preceding one.
    """
    choices = np.random.default_rng(size).integers(2, size=(size, 40))
    choices[1::10] = choices[::10]
    choices[1::10, :8] ^= 1
    # Each slot's variable word appears in three of the 318 shingles, except the last, which appears in one.
    differing_shingles = (choices[:, None] != choices) @ np.array(
        [3] * 39 + [1], np.int16
    )
    components = np.arange(size)
    for is_match in 100.0 * (318 - differing_shingles) >= 85.0 * (
        318 + differing_shingles
    ):
        merge_mask = np.isin(components, components[is_match])
        components[merge_mask] = components[merge_mask].min()
    return list(map(filled_in, choices)), dict(enumerate(components.tolist()))


def assert_matches_reference(
    spark, texts, similarity, forest=LshForest(), prepare=lambda df: df
):
    texts = dict(zip(random.Random(0).sample(range(-9_000, 9_000), len(texts)), texts))
    result_df = find_near_duplicates(
        prepare(documents(spark, texts)), similarity, forest
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == reference_components(texts, similarity)


def test_matches_reference_on_edge_cases_chains_long_texts_and_threshold_pairs(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two  WORDS",
        "école",
        "École",
        generate_text("long", 50_000),
    ]
    texts += [apply_random_edits(texts[-1], 500, rng), generate_text("chain", 200)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 4, rng))
    # 17 of 20 shingles is exactly the 85% threshold; 16 of 19 is just below it.
    for name, sizes in (("at", (22, 19)), ("below", (21, 18))):
        texts += [" ".join(f"{name}{i}" for i in range(size)) for size in sizes]
    texts += [
        apply_random_edits(generate_text(i // 3, 120), rng.randrange(5), rng)
        for i in range(150)
    ]
    assert_matches_reference(spark, texts, STRICT_SIMILARITY, prepare=untidy)


def test_finds_all_matches_among_many_variants_similar_only_to_their_original(spark):
    rng = random.Random(3)
    original = generate_text("original", 150)
    texts = [
        original,
        *(apply_random_edits(original, rng.randrange(3, 8), rng) for _ in range(400)),
    ]
    texts += [apply_random_edits(variant, 3, rng) for variant in texts[1:40]]
    texts += [
        f"{generate_text('template', 100)} {generate_text(i, rng.randrange(4, 30))}"
        for i in range(120)
    ]
    texts += ["a copied page"] * 1_500
    assert_matches_reference(spark, texts, STRICT_SIMILARITY, LshForest(leaf_size=2))


def test_candidate_count_grows_subquadratically_for_templated_texts(spark):
    candidate_counts = []

    def crowd_pairs_spy(*args):
        pairs_df, degrees = crowd_pairs(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df, degrees

    for size in (500, 2_000):
        texts, expected_components = generate_templated_texts(size)
        with patch("deskload.llm.near_duplicates.crowd_pairs", crowd_pairs_spy):
            assert (
                collect_by_id(
                    find_near_duplicates(documents(spark, texts), STRICT_SIMILARITY),
                    "component_id",
                )
                == expected_components
            )
    assert candidate_counts[1] < 3**2 * candidate_counts[0]
    assert candidate_counts[1] < 0.15 * 2_000 * 1_999 / 2


def test_finds_all_matches_across_search_strategies(spark):
    rng = random.Random(5)
    templated_texts, _ = generate_templated_texts(300)
    texts = [
        *templated_texts,
        *(
            apply_random_edits(text, rng.randrange(1, 10), rng)
            for text in templated_texts[:200]
        ),
    ]
    assert_matches_reference(
        spark, texts, STRICT_SIMILARITY, LshForest(leaf_size=1, exact_partners=0)
    )


def test_exact_search_skips_same_component_and_template_only_pairs(spark):
    similar_rows = [(doc_id, [*range(100), 1_000 + doc_id]) for doc_id in range(50)]
    templated_rows = [
        (doc_id, [*range(200, 290), *range(20 * doc_id, 20 * doc_id + 12)])
        for doc_id in range(100, 150)
    ]
    entries_df = build_prefix_entries(
        create_local_dataframe(
            spark,
            similar_rows + templated_rows,
            "doc_id BIGINT, shingles ARRAY<BIGINT>",
        ),
        85,
    )
    labelled_df = entries_df.selectExpr(
        "*", "IF(doc_id < 49, 0, doc_id) AS component_id", "false AS deferred"
    )
    pairs_df = find_candidate_pairs(prefix_lists(labelled_df, 85), 85)
    assert set(map(tuple, pairs_df.collect())) == {
        (49, other_id) for other_id in range(49)
    }


@given(
    st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=150),
    st.integers(0, 20),
    st.integers(0, 20),
)
def test_parity_filter_has_no_false_negatives(shingles, trim_start, trim_end):
    shingles = np.array(sorted(shingles))
    left = shingles[trim_start:]
    right = shingles[: max(len(shingles) - trim_end, 0)]
    if STRICT_SIMILARITY.links(left, right):
        assert STRICT_SIMILARITY.may_link(
            parity_bits(left), parity_bits(right), len(left) + len(right)
        )


def test_region_collision_rate_matches_theoretical_probability():
    texts = [" ".join(map(str, range(start, start + 902))) for start in (0, 100)]
    regions, _ = LshForest().signatures(
        STRICT_SIMILARITY.shingle_sets(pa.array(texts)), trees=2_000
    )
    assert (regions[0] == regions[1]).mean() == pytest.approx(0.8**4, abs=0.04)
    assert (1 - 0.8**4) ** LshForest().trees(80) <= LshForest().miss_rate


def test_drop_near_duplicates_keeps_lowest_id_per_component_and_preserves_schema(spark):
    corpus_df = untidy(
        documents(
            spark,
            [
                generate_text(1, 200) + " more",
                generate_text(2, 200),
                generate_text(1, 200),
                None,
                None,
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert set(collect_by_id(deduplicated_df, "text")) == {0, 1, 3, 4}


def test_empty_table(spark):
    result_df = find_near_duplicates(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )
