"""Test periodic run detection against a brute-force search over every period and position."""

from __future__ import annotations

import random
from itertools import chain, count, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskload.llm.periodic_runs import collapse_periodic_runs
from deskload.llm.square_catchers import detect_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    untidy,
    words_of,
)


def reference_runs(words, min_length=2):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, 2 * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            min_periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def reference_collapse_runs(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def assert_finds_all_runs(words):
    assert sorted(detect_runs(words)) == sorted(reference_runs(words))


def expand_rewrite_rules(rules, size):
    words = [0]
    while len(words) < size:
        words = [replacement for word in words for replacement in rules[word]]
    return words[:size]


def test_matches_reference_on_all_short_sequences():
    for alphabet_size, max_length in ((2, 12), (3, 7)):
        for words in chain.from_iterable(
            product(range(alphabet_size), repeat=size) for size in range(max_length + 1)
        ):
            assert_finds_all_runs(words)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), max_size=4),
            st.integers(1, 90),
            st.integers(0, 200),
        )
    )
)
def test_nested_and_overlapping_repeats(steps):
    words = [0]
    for new_words, period, repeat_length in steps:
        words += new_words
        period = min(period, len(words))
        for _ in range(repeat_length):
            words.append(words[-period])
    assert_finds_all_runs(words)


@pytest.mark.parametrize(
    "rules",
    [([0, 1], [0]), ([0, 1], [1, 0]), ([0, 0, 1], [1]), ([0, 1, 2], [0, 2], [1])],
)
def test_matches_reference_on_square_rich_and_square_free_sequences(rules):
    assert_finds_all_runs(expand_rewrite_rules(rules, 4_200))


def test_detects_square_at_every_period_and_offset():
    for period, start in product(range(1, 70), range(35)):
        words = [*range(100, 100 + start), *range(period), *range(period)]
        assert list(detect_runs(words)) == [(start, 2 * period, period)]
        assert not list(detect_runs(words[:-1]))


def test_yields_run_as_soon_as_it_ends():
    infinite_stream = chain([7, 1, 2, 1, 2, 1], count(10))
    assert next(detect_runs(infinite_stream)) == (1, 5, 2)
    assert next(infinite_stream) == 11


def test_long_runs_split_by_one_word_do_not_take_quadratic_time():
    assert list(detect_runs([0] * 60_000 + [1] + [0] * 60_000)) == [
        (0, 60_000, 1),
        (60_001, 60_000, 1),
    ]


def test_collapses_edge_cases_and_long_texts_without_a_shuffle(spark):
    rng = random.Random(6)
    passage = generate_text("verse", 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "no " * 11,
        "no " * 12,
        "a b c d e f\n" * 2,
        f"{'la ' * 13} {passage} " * 3 + "la end",
    ]
    texts += [
        f"{generate_text('long', 3_000)} {(generate_text('loop', 2_500) + ' ') * 3}",
        " ".join(rng.choices("ab", k=900)),
    ]
    collapsed_df = collapse_periodic_runs(untidy(documents(spark, texts)))
    assert "Exchange" not in get_executed_plan(collapsed_df)
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        retained_words = reference_collapse_runs(
            words, runs := reference_runs(words, 12)
        )
        expected += [
            (
                key,
                len(words),
                len(words) - len(retained_words),
                runs,
                " ".join(retained_words),
            )
            for key in (doc_id, doc_id, None)
        ]
    actual = [
        (*row[:3], list(map(tuple, row.runs)), row.text)
        for row in collapsed_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_keep_spacing_preserves_whitespace(spark):
    repetition_cases = {
        "\tTitle\r\n\r\n"
        + "and so on\n" * 9
        + "\n  The end. ": "\tTitle\r\n\r\nand so on\n\n  The end. ",
        "né  " * 11 + "né": "né",
    }
    expected = repetition_cases | {
        text: text or "" for text in [*EDGE_CASE_TEXTS, generate_text("clean", 3_000)]
    }
    collapsed_df = collapse_periodic_runs(
        documents(spark, list(expected)), keep_spacing=True
    )
    assert collect_by_id(collapsed_df, "text") == dict(enumerate(expected.values()))


def test_empty_table(spark):
    collapsed_df = collapse_periodic_runs(documents(spark, []))
    assert (
        collapsed_df.columns == ["doc_id", "n_words", "n_dropped", "runs", "text"]
        and collapsed_df.isEmpty()
    )
