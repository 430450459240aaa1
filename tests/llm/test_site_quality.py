"""Test the quality classifier on held-out documents and its site priors on simulated hosts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from deskload.frames import aggregate_by
from deskload.llm.site_quality import (
    SOURCE_SITE,
    classify_quality,
    drop_low_quality,
    estimate_priors,
    with_site_priors,
)
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    untidy,
    words_of,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
SCORES_SCHEMA = "doc_id BIGINT, host STRING, path STRING, text_probability DOUBLE"


def generate_spam(text, variant):
    """Convert the text to one of three synthetic spam variants."""
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 90,
    ][variant % 3]


def test_classifies_held_out_documents_from_a_bounded_label_sample(spark):
    is_high_quality = {doc_id: doc_id % 5 > 0 for doc_id in range(400)}
    texts = {
        doc_id: generate_text(doc_id, 20 + doc_id % 150) for doc_id in is_high_quality
    }
    texts = {
        doc_id: text if is_high_quality[doc_id] else generate_spam(text, doc_id)
        for doc_id, text in texts.items()
    }
    texts |= dict(
        enumerate([generate_text("long", 100_000), texts[399], *EDGE_CASE_TEXTS], 400)
    )
    labels = [(doc_id, int(is_high_quality[doc_id])) for doc_id in range(200)] + [
        (200, None),
        (201, 7),
        (402, 1),
        (9_999, 0),
    ]
    corpus_df = untidy(
        documents(spark, texts, None, lambda doc_id: [None, "a"][doc_id % 2])
    )
    labels = create_local_dataframe(spark, labels, LABELS_SCHEMA)
    results = collect_by_id(
        classify_quality(corpus_df, untidy(labels), SOURCE_SITE, max_labels=150),
        "kept",
        "quality",
    )
    assert set(results) == set(texts) and all(
        0 <= quality <= 1 for _, quality in results.values()
    )
    assert {doc_id: results[doc_id][0] for doc_id in is_high_quality} == is_high_quality
    assert results[400][0] and results[401] == results[399]
    assert all(
        results[doc_id] == (False, 0)
        for doc_id, text in texts.items()
        if not words_of(text)
    )
    filtered_df = drop_low_quality(corpus_df, labels, SOURCE_SITE)
    assert filtered_df.dtypes == corpus_df.dtypes
    assert set(collect_by_id(filtered_df, "text")) & set(is_high_quality) == {
        doc_id for doc_id in is_high_quality if is_high_quality[doc_id]
    }


def test_separates_classes_that_differ_only_in_vocabulary(spark):
    # Synthetic spam: substitute letters in the same prose, leaving length, ratio and repetition features unchanged.
    translation_table = str.maketrans("aeioulmnrst", "eiouamnrstl")
    texts = [
        generate_text(doc_id, 60 + doc_id % 90).translate(
            {} if doc_id % 3 else translation_table
        )
        for doc_id in range(600)
    ]
    labels_df = create_local_dataframe(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)], LABELS_SCHEMA
    )
    predictions = collect_by_id(
        classify_quality(documents(spark, texts), labels_df, SOURCE_SITE), "kept"
    )
    assert predictions == {doc_id: doc_id % 3 > 0 for doc_id in range(600)}


def test_does_not_overfit_random_labels(spark):
    rng = random.Random(3)
    labels = [(doc_id, rng.randrange(2)) for doc_id in range(600)]
    corpus_df = documents(spark, [generate_text(doc_id, 100) for doc_id in range(600)])
    predictions = collect_by_id(
        classify_quality(
            corpus_df, create_local_dataframe(spark, labels, LABELS_SCHEMA), SOURCE_SITE
        ),
        "kept",
    )
    assert np.mean([predictions[doc_id] == label for doc_id, label in labels]) < 0.62


def test_site_priors_reduce_error_on_ambiguous_texts(spark):
    rng = random.Random(1)
    rows = []
    is_high_quality = {}
    for doc_id in range(1_600):
        host = doc_id % 20
        path = "shop" if doc_id // 20 % 2 else "news"
        is_high_quality[doc_id] = rng.random() < (
            0.05 if host < 6 or (host < 12 and path == "shop") else 0.95
        )
        # The only spam signal in the text, an exclamation mark, is wrong 25% of the time.
        text = "plain words" + (
            "." if is_high_quality[doc_id] == (rng.random() < 0.75) else "!"
        )
        rows.append((doc_id, text, f"https://host{host}.example.org/{path}/{doc_id}"))
    rows += [(-1, "x", None), (-2, "x", "not a url")]
    corpus_df = create_local_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, url STRING"
    )
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, int(is_high_quality[doc_id])) for doc_id in range(400)],
        LABELS_SCHEMA,
    )
    results = collect_by_id(
        classify_quality(corpus_df, labels_df), "text_probability", "quality"
    )
    text_error, posterior_error = np.mean(
        [(np.array(results[i]) - is_high_quality[i]) ** 2 for i in range(400, 1_600)],
        axis=0,
    )
    assert posterior_error < 0.75 * text_error
    assert len(results) == 1_602


def test_recovers_host_and_path_prior_strengths_from_simulated_sites(spark):
    rng, rows = np.random.default_rng(2), []
    for host, host_mean in enumerate(rng.normal(0.5, 0.04, 400)):
        for path, path_mean in enumerate(
            rng.normal(host_mean, 0.03, rng.integers(1, 8))
        ):
            rows += [
                (0, str(host), str(path), p)
                for p in rng.normal(path_mean, 0.1, rng.integers(1, 30))
            ]
    aggregations = {
        "size": "count(*)",
        "total": "sum(text_probability)",
        "squares": "sum(pow(text_probability, 2))",
    }
    priors = estimate_priors(
        aggregate_by(
            create_local_dataframe(spark, rows, SCORES_SCHEMA),
            ["host", "path"],
            **aggregations,
        )
    )
    assert priors[:3] == pytest.approx(
        (0.5, (0.1 / 0.04) ** 2, (0.1 / 0.03) ** 2), rel=0.2
    )


def test_host_and_path_posteriors_match_leave_one_out_gaussian_conditioning(spark):
    rng, rows = np.random.default_rng(4), []
    for host, host_mean in enumerate(rng.normal(0.5, 0.06, 12)):
        for path, path_mean in enumerate(
            rng.normal(host_mean, 0.05, rng.integers(1, 5))
        ):
            for probability in rng.normal(path_mean, 0.1, rng.integers(1, 12)):
                rows.append((len(rows), str(host), str(path), probability))
    scores_df = create_local_dataframe(spark, rows, SCORES_SCHEMA)
    aggregations = {
        "size": "count(*)",
        "total": "sum(text_probability)",
        "squares": "sum(pow(text_probability, 2))",
    }
    mean, host_strength, path_strength, _ = estimate_priors(
        aggregate_by(scores_df, ["host", "path"], **aggregations)
    )
    _, hosts, paths, values = map(np.array, zip(*rows))
    same_host = hosts[:, None] == hosts
    same_path = same_host & (paths[:, None] == paths)
    site_covariance = same_host / host_strength + same_path / path_strength

    def conditional_mean(doc_id, observed_mask):
        covariance = site_covariance[np.ix_(observed_mask, observed_mask)] + np.eye(
            observed_mask.sum()
        )
        return mean + site_covariance[doc_id, observed_mask] @ np.linalg.solve(
            covariance, values[observed_mask] - mean
        )

    assert max(host_strength, path_strength) < 100
    for doc_id, actual in collect_by_id(
        with_site_priors(scores_df), "host_mean", "path_mean"
    ).items():
        assert actual == pytest.approx(
            (
                conditional_mean(doc_id, ~same_path[doc_id]),
                conditional_mean(doc_id, np.arange(len(rows)) != doc_id),
            )
        )


def test_sparse_sites_shrink_toward_parent_mean(spark):
    sites = [
        ("good", "a", 200, 0.8),
        ("good", "b", 200, 0.7),
        ("bad", "a", 200, 0.2),
        ("bad", "b", 200, 0.3),
    ]
    sites += [("bad", "new", 1, 0.8), ("sparse", "a", 3, 0.2), ("single", "a", 1, 0.2)]
    rows = [
        (i, host, path, mean + 0.2 * (-1) ** i)
        for host, path, size, mean in sites
        for i in range(size)
    ]
    results = (
        with_site_priors(create_local_dataframe(spark, rows, SCORES_SCHEMA))
        .filter("doc_id = 0")
        .collect()
    )
    priors = {(row.host, row.path): row.path_mean for row in results}
    assert priors["single", "a"] == pytest.approx(np.mean([row[3] for row in rows]))
    assert priors["bad", "a"] == pytest.approx(0.2, abs=0.01)
    assert (
        priors["bad", "a"]
        < priors["bad", "new"]
        < priors["sparse", "a"]
        < priors["single", "a"]
    )


@pytest.mark.parametrize(
    ("labels", "kept"), [([], True), ([(0, 1)], True), ([(0, 0)], False)]
)
def test_falls_back_to_class_prior_when_a_class_has_no_labels(spark, labels, kept):
    corpus_df = documents(spark, ["some text", "other text"])
    result_df = classify_quality(
        corpus_df, create_local_dataframe(spark, labels, LABELS_SCHEMA), SOURCE_SITE
    )
    assert collect_by_id(result_df, "kept") == {0: kept, 1: kept}


def test_empty_table(spark):
    assert classify_quality(
        documents(spark, []),
        create_local_dataframe(spark, [(1, 1)], LABELS_SCHEMA),
        SOURCE_SITE,
    ).isEmpty()
