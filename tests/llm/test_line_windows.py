"""Test line deduplication against a single-pass Python reference implementation."""

from __future__ import annotations

import random

from deskload.llm.line_windows import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    untidy,
    words_of,
)


def reference_line_dedup(texts, window=3):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words_of(line)]
        for start in range(len(nonblank_indices) - window + 1):
            window_indices = nonblank_indices[start : start + window]
            window_lines = tuple(lines[i] for i in window_indices)
            if window_lines in seen:
                duplicate_indices.update(
                    range(window_indices[0], window_indices[-1] + 1)
                )
            seen.add(window_lines)
        result[doc_id] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return result


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny",
        "a\nb\nz\nc\nd",
        "\nb\n\nc\nd\n",
        "a\nb\nc\nd",
    ]
    texts += ["r\nr\nr\nr\nr", "A\nb\nc"]
    assert collect_by_id(
        remove_repeated_lines(documents(spark, texts)), "text", "n_chars"
    ) == {
        0: ("a\nb\nc\nd", 7),
        1: ("x\ny", 3),
        2: ("a\nb\nz\nc\nd", 9),
        3: ("\n", 1),
        4: ("", 0),
        5: ("r", 1),
        6: ("A\nb\nc", 5),
    }


def test_matches_reference_with_edge_cases_skew_and_long_text(spark):
    rng = random.Random(5)
    texts = [
        "\n".join(
            rng.choices(["a", "b", "c c", "d\r", "e", "", " "], k=rng.randrange(12))
        )
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000, per_line=2),
        generate_text(1, 80_000, per_line=2),
    ]
    texts += [f"own {i}\nhome\nabout\ncontact" for i in range(2_500)]
    texts = dict(zip(rng.sample(range(-9_000, 9_000), len(texts)), texts))
    corpus_df = untidy(documents(spark, texts))
    result_df = remove_repeated_lines(corpus_df)
    assert result_df.dtypes == corpus_df.dtypes
    assert collect_by_id(result_df, "text") == reference_line_dedup(texts)
    assert result_df.filter("covered['covered'] = 1").count() == len(texts)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_custom_window_size_and_empty_table(spark):
    assert collect_by_id(
        remove_repeated_lines(documents(spark, ["a\nb\na", "b\nc"]), window=1), "text"
    ) == {0: "a\nb", 1: "c"}
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
