"""Test source mixing against hand-computed targets and check the invariants of pivotal rounding."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from deskload.llm import mixing
from deskload.llm.mixing import cyclic_weights, mix_sources, pivotal_sample, plan_mix
from deskload.llm.words import mix64
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, untidy, words_of

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def assert_near_targets(rows, max_copies=3):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert row.taken == row.n_copies * row.size and 0 <= row.n_copies <= max_copies
        assert (
            abs(row.n_copies - row.target / row.source_size) < 1
            if row.size
            else row.n_copies == 0
        )
    for group in rows_by_source.values():
        assert group[0].source_size == sum(row.size for row in group)
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2 + 1e-6
        )


def reference_targets(sizes, weights, total):
    """Allocate ``total`` by weight using exact fractions, capping sources at 3x their size and reallocating the rest."""
    shares = {
        name: Fraction(total * weights[name], sum(map(weights.get, sizes)))
        for name in sizes
    }
    capped = {name: 3 * size for name, size in sizes.items() if shares[name] > 3 * size}
    uncapped_sizes = {name: size for name, size in sizes.items() if name not in capped}
    return (
        capped
        | reference_targets(uncapped_sizes, weights, total - sum(capped.values()))
        if capped
        else shares
    )


def reference_pivotal_rounding(masses, sizes, leaves, bit=63):
    """Round ``masses`` in place with one pairwise pivot step per branching node in the trie of ``leaves``.

    Return a list holding the remaining unrounded leaf, if any.
    """
    if len(leaves) <= 1:
        return leaves
    subtrees = ([leaf for leaf in leaves if leaf >> bit & 1 == side] for side in (0, 1))
    candidates = [
        leaf
        for subtree in subtrees
        for leaf in reference_pivotal_rounding(masses, sizes, subtree, bit - 1)
    ]
    if len(candidates) == 1:
        return candidates
    left, right = sorted(candidates)
    gain = min(sizes[left] - masses[left], masses[right])
    loss = min(sizes[right] - masses[right], masses[left])
    uniform_draw = (
        mix64(mix64(np.array([left % 2**64], np.uint64)) + right % 2**64)[0] / 2**64
    )
    recipient, donor, transfer = (
        (left, right, gain)
        if uniform_draw * (gain + loss) < loss
        else (right, left, loss)
    )
    masses[recipient] += transfer
    masses[donor] -= transfer
    return [donor if masses[recipient] == sizes[recipient] else recipient]


def test_plan_matches_reference_targets_and_pivotal_rounding(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STAGE_LEVELS", 5)
    sources = ["big"] * 700 + ["middle"] * 240 + ["small"] * 53 + ["tiny"] * 7
    weights = {"big": 1, "middle": 2, "small": 1, "tiny": 3}
    corpus_df = documents(
        spark,
        ["w " * (1 + i * i % 89) for i in range(1_000)],
        source=sources.__getitem__,
    )
    sizes_by_source = defaultdict(dict)
    doc_id_by_leaf = {}
    for row in corpus_df.selectExpr("*", "xxhash64(0L, doc_id) AS leaf").collect():
        sizes_by_source[row.source][row.leaf], doc_id_by_leaf[row.leaf] = (
            len(words_of(row.text)),
            row.doc_id,
        )
    totals = {name: sum(sizes.values()) for name, sizes in sizes_by_source.items()}
    expected = {}
    for name, target in reference_targets(
        totals, weights, sum(totals.values())
    ).items():
        sizes, (base_copies, extra_copy_probability) = sizes_by_source[name], divmod(
            Fraction(target, totals[name]), 1
        )
        masses = {leaf: extra_copy_probability * size for leaf, size in sizes.items()}
        reference_pivotal_rounding(masses, sizes, list(sizes))
        for leaf, size in sizes.items():
            expected[doc_id_by_leaf[leaf]] = (
                pytest.approx(float(target)),
                size * (base_copies + (2 * masses[leaf] >= size)),
            )
    plan_df = plan_mix(
        corpus_df, create_local_dataframe(spark, weights.items(), WEIGHTS_SCHEMA)
    )
    assert collect_by_id(plan_df, "target", "taken") == expected


def test_pivotal_sample_preserves_total_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 500, 12)
    probabilities = rng.uniform(0.05, 0.95, 12)
    outcomes = []
    for _ in range(3_000):
        masses, unrounded = pivotal_sample(
            np.sort(rng.integers(2**64, size=12, dtype=np.uint64)),
            sizes,
            probabilities * sizes,
        )
        assert masses.sum() == pytest.approx((probabilities * sizes).sum())
        assert set(np.delete(masses / sizes, unrounded)) <= {0, 1}
        outcomes.append(masses / sizes)
    assert np.mean(outcomes, axis=0) == pytest.approx(probabilities, abs=0.035)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = [None, "b", "", "😀", "B", "ａ", "a10", "a2"]
    weights_df = cyclic_weights(
        documents(spark, ["x"] * 16, source=lambda doc_id: sources[doc_id % 8]),
        (1, 2, 3),
    )
    assert dict(weights_df.collect()) == {
        "": 1,
        "B": 2,
        "a10": 3,
        "a2": 1,
        "b": 2,
        "ａ": 3,
        "😀": 1,
        None: 2,
    }


def test_redistributes_excess_from_capped_sources_until_all_targets_fit(spark):
    # Splitting 1,000 words 1:1:2:1 gives 200, 200, 400, 200. "blank" and "tiny" hit their caps in the first round.
    # Redistributing the remaining 970 would allocate 323 to "small", which is capped at 300.
    sizes = {"tiny": 10, "small": 100, None: 840, "blank": 0, "unlisted": 50}
    sources = list(sizes)
    corpus_df = documents(
        spark,
        ["w " * (sizes[name] // 10) for name in sources * 10],
        source=lambda i: sources[i % 5],
    )
    weights = [("tiny", 1.0), ("small", 1.0), (None, 1.5), (None, 0.5), ("blank", 1.0)]
    weights += [("absent", 9.0), ("small", None)]
    rows = plan_mix(
        corpus_df, create_local_dataframe(spark, weights, WEIGHTS_SCHEMA)
    ).collect()
    targets = {"tiny": 30, "small": 300, None: 670, "blank": 0, "unlisted": 0}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert_near_targets(rows)
    capped_rows = plan_mix(
        corpus_df,
        create_local_dataframe(spark, weights, WEIGHTS_SCHEMA),
        budget=50,
        max_copies=2,
    ).collect()
    assert {row.source: row.n_copies for row in capped_rows} == {
        "tiny": 2,
        "small": 2,
        None: 2,
        "blank": 0,
        "unlisted": 0,
    }


def test_plan_is_independent_of_partitioning_and_stage_levels(spark, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 50_000,
        *("w " * (1 + i * i % 97) for i in range(3_000)),
    ]
    corpus_df = documents(
        spark,
        texts,
        source=lambda doc_id: "hot" if doc_id % 3 == 0 else f"s{doc_id % 7}",
    )
    weights_df = cyclic_weights(corpus_df, (1, 2, 3))
    plan_df = plan_mix(corpus_df, weights_df)
    assert_near_targets(plan_df.collect())
    assert collect_by_id(plan_df, "size") == {
        doc_id: len(words_of(text)) for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(
        plan_mix(corpus_df, weights_df, seed=1), "taken"
    ) != collect_by_id(plan_df, "taken")
    monkeypatch.setattr(mixing, "STAGE_LEVELS", 4)
    assert collect_by_id(
        plan_mix(untidy(corpus_df).repartition(5), weights_df), "taken"
    ) == collect_by_id(plan_df, "taken")


def test_mix_sources_upsamples_by_repeating_entire_rows(spark):
    corpus_df = untidy(
        documents(
            spark, ["a b"] * 8, source=lambda doc_id: "rare" if doc_id < 2 else "common"
        )
    )
    mixed_df = mix_sources(
        corpus_df,
        create_local_dataframe(spark, [("rare", 3.0), ("common", 1.0)], WEIGHTS_SCHEMA),
    )
    assert mixed_df.dtypes == corpus_df.dtypes
    ids = sorted(row.doc_id for row in mixed_df.collect())
    assert ids[:6] == [0, 0, 0, 1, 1, 1] and len(set(ids[6:])) == len(ids[6:]) == 2


def test_empty_table(spark):
    corpus_df = documents(spark, [])
    assert mix_sources(corpus_df, cyclic_weights(corpus_df, (1, 2))).isEmpty()
