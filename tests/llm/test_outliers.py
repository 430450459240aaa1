"""Test text statistics against a Python reference and robust estimates against a NumPy reference."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from deskload.config import InvalidParameters
from deskload.llm import chi_square
from deskload.llm.outliers import OutlierRules, detect_outliers
from deskload.llm.robust_covariance import RobustCovariance
from deskload.llm.text_statistics import text_statistics
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    untidy,
    words_of,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_distances(points, std_floors, support=0.75):
    """Compute robust squared Mahalanobis distances using concentration steps on exact subsets from random starts."""
    num_features = points.shape[1]

    def fit(subset, fraction):
        covariance = np.cov(subset.T, bias=True) * chi_square.trimming_correction(
            fraction, num_features
        )
        covariance += np.square(std_floors) * np.eye(num_features)
        offsets = points - subset.mean(axis=0)
        return np.linalg.det(covariance), (
            offsets @ np.linalg.inv(covariance) * offsets
        ).sum(axis=1)

    candidate_fits = []
    for seed in range(10):
        determinant, distances = fit(
            np.random.default_rng(seed).choice(points, 2 * num_features), support
        )
        for _ in range(12):
            determinant, distances = fit(
                points[distances.argsort()[: int(support * len(points))]], support
            )
        candidate_fits.append((determinant, seed, distances))
    return fit(
        points[min(candidate_fits)[2] <= chi_square.quantile(0.975, num_features)],
        0.975,
    )[1]


def reference_features(text):
    num_words, num_chars, num_symbols, num_duplicate_lines, num_repeated_words = (
        plain_statistics(text)
    )
    num_lines = sum(1 for line in text.split("\n") if words_of(line))
    ratios = [
        num_symbols / num_chars,
        num_duplicate_lines / num_lines,
        num_repeated_words / num_words,
    ]
    return [*np.log([num_words, num_chars / num_words]), *np.sqrt(ratios)]


def test_statistics_match_reference_on_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c d a b c d e",
        "# x\n# x\n \n \n<b>|&\n# x ",
    ]
    texts += [
        generate_text(1, 60_000) + " " + generate_text(1, 30_000),
        "same " * 50_000,
        "line\n" * 20_000,
    ]
    stats_df = text_statistics(documents(spark, texts), "doc_id")
    assert collect_by_id(stats_df, *COUNT_COLUMNS) == dict(
        enumerate(map(plain_statistics, texts))
    )
    assert "Python" not in get_executed_plan(stats_df)


def test_chi_square_constants_match_known_values():
    assert chi_square.quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square.quantile(0.5, 2) == pytest.approx(2 * np.log(2))
    assert chi_square.trimming_correction(1.0, 5) == pytest.approx(1)


def test_estimates_are_robust_to_20_percent_clustered_outliers_per_cohort(spark):
    rng = np.random.default_rng(3)
    cohorts = {}
    for name, centre, correlation in (("rising", 0, 0.9), ("falling", 50, -0.9)):
        inliers = rng.multivariate_normal(
            [centre, centre], [[1, correlation], [correlation, 1]], 480
        )
        # Add multivariate outliers: each coordinate is in the normal range, but the combination is not.
        cohorts[name] = np.vstack(
            [
                inliers,
                rng.normal(
                    [centre + 2, centre - 2 * np.sign(correlation)], 0.2, (120, 2)
                ),
            ]
        )
    rows = [
        (name, i, *point)
        for name, points in cohorts.items()
        for i, point in enumerate(points.tolist())
    ]
    vectors_df = create_local_dataframe(
        spark, rows, "cohort STRING, at INT, x DOUBLE, y DOUBLE"
    )
    results = (
        RobustCovariance(vectors_df, {"x": 0.01, "y": 0.01}, 0.75)
        .distances()
        .orderBy("at")
        .collect()
    )
    for name, points in cohorts.items():
        distances = np.array([row.distance for row in results if row.cohort == name])
        assert distances == pytest.approx(
            reference_distances(points, 0.01), rel=0.03, abs=0.03
        )
        assert distances[:480].max() < distances[480:].min()


def test_feature_distances_match_numpy_in_every_large_cohort(spark, large_sample_dir):
    corpus_df = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    cohorts = defaultdict(list)
    for row in (
        detect_outliers(corpus_df)
        .filter("NOT base_failed")
        .join(corpus_df, "doc_id")
        .collect()
    ):
        cohorts[row.lang, row.source].append(row)
    large_cohorts = [rows for rows in cohorts.values() if len(rows) >= 200]
    assert large_cohorts
    for rows in large_cohorts:
        points = np.array([reference_features(row.text) for row in rows])
        expected = reference_distances(points, [0.5, 0.02, 0.03, 0.15, 0.1])
        assert [row.distance for row in rows] == pytest.approx(
            expected, rel=0.1, abs=0.1
        )


def test_detects_outliers_per_language_and_source(spark):
    texts = {
        doc_id: generate_text(doc_id, 80 + 7 * (doc_id % 40)) for doc_id in range(200)
    }
    tabular_texts = {
        doc_id: texts[doc_id].replace(" ", " | ") for doc_id in [3, *range(60, 120)]
    }
    # Synthetic spam: excessive punctuation and a repeated line.
    spam_texts = {
        4: texts[4].replace(" ", "!!!! "),
        130: texts[130].replace(" ", "### "),
        5: "buy it now\n" * 40,
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 200)) | {
        300: tabular_texts[3],
        6: texts[7],
    }
    corpus_df = documents(
        spark,
        texts | tabular_texts | spam_texts | edge_cases,
        lang=lambda doc_id: "rare" if doc_id == 300 else "en" if doc_id < 120 else None,
        source=lambda doc_id: (
            None if doc_id < 60 else "tables" if doc_id < 120 else f"small{doc_id % 9}"
        ),
    )
    results = collect_by_id(
        detect_outliers(untidy(corpus_df)), "base_failed", "kept", "distance"
    )
    assert len(results) == corpus_df.count()
    assert {doc_id for doc_id, (failed, _, _) in results.items() if failed} == {
        5,
        *range(200, 200 + len(EDGE_CASE_TEXTS)),
    }
    assert {
        doc_id
        for doc_id, (failed, kept, _) in results.items()
        if not failed and not kept
    } == {3, 4, 130}
    assert results[5] == (True, False, None)
    assert results[300][:2] == (False, True)
    assert all((distance is None) == failed for failed, _, distance in results.values())
    assert results[6] == results[7]


def test_small_cohorts_fall_back_to_language_then_corpus(spark):
    cohort_keys = (
        [("en", "web")] * 40
        + [("en", "thin")] * 29
        + [(None, "web")] * 30
        + [("rare", "web")] * 3
    )
    texts = [
        generate_text(doc_id, 80 + 7 * (doc_id % 40))
        for doc_id in range(len(cohort_keys))
    ]
    # Synthetic spam: symbols after every word.
    for doc_id in (40, 99):
        texts[doc_id] = texts[doc_id].replace(" ", "### ")
    corpus_df = documents(
        spark,
        texts,
        lambda doc_id: cohort_keys[doc_id][0],
        lambda doc_id: cohort_keys[doc_id][1],
    )
    results = collect_by_id(detect_outliers(corpus_df), "kept", "distance")
    assert {doc_id for doc_id, (kept, _) in results.items() if not kept} == {40, 99}
    for start, end in ((0, 40), (40, 69), (99, 102)):
        pooled_distances = collect_by_id(
            detect_outliers(documents(spark, texts[:end])), "distance"
        )
        for doc_id in range(start, end):
            assert results[doc_id][1] == pytest.approx(pooled_distances[doc_id])


def test_corpus_below_min_cohort_size_is_scored_as_one_cohort(spark):
    texts = [generate_text(doc_id, 80 + 20 * doc_id) for doc_id in range(12)]
    # Synthetic spam: symbols after every word.
    texts[5] = texts[5].replace(" ", "### ")
    assert collect_by_id(detect_outliers(documents(spark, texts)), "kept") == {
        doc_id: doc_id != 5 for doc_id in range(12)
    }
    assert collect_by_id(
        detect_outliers(documents(spark, texts[:1])), "kept", "distance"
    ) == {0: (True, pytest.approx(0))}


def test_keeps_cohort_of_identical_documents(spark):
    results = collect_by_id(
        detect_outliers(documents(spark, [generate_text(0, 60)] * 40)),
        "kept",
        "distance",
    )
    assert list(results.values()) == [(True, pytest.approx(0))] * 40


def test_empty_table_and_invalid_rules(spark):
    assert (
        detect_outliers(documents(spark, []))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
        .isEmpty()
    )
    with pytest.raises(InvalidParameters):
        OutlierRules(support=0.3)
