"""Test the tree-based BPE encoder against tiktoken and check that decoding restores the original bytes."""

from __future__ import annotations

import random
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from deskload.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    decode_ids,
    encode_texts,
    parse_ranks,
)
from deskload.llm.queries import BYTE_RANKS, get_vocabulary_path
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    untidy,
)

# Surrogate code points cannot be encoded as UTF-8.
SURROGATES = ("Cs",)


def make_tiktoken_encoder(ranks=None, pattern=SPLIT_PATTERN):
    ranks = ranks or dict(
        parse_ranks(Path(get_vocabulary_path(BYTE_RANKS)).read_bytes())
    )
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_token_ids(codec, text):
    return np.frombuffer(codec.encode(text), "<u4").tolist()


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(
        dict(parse_ranks(Path(get_vocabulary_path(BYTE_RANKS)).read_bytes()))
    )


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoder()


@settings(max_examples=300, deadline=None)
@given(
    st.text(st.characters(exclude_categories=SURROGATES))
    | st.text("ab 'st\n\t \x1c1é漢")
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, text):
    assert encode_token_ids(codec, text) == expected(text)
    assert codec.decode(np.array(expected(text), int)) == text.encode()


@pytest.mark.parametrize(
    "character", ["\U000323b0", "\U00011de0", "\u1c89", "\U00010d40", "\U0002ebf0"]
)
def test_recent_unicode_letters_and_digits_match_tiktoken(codec, expected, character):
    text = f"{character}'s a{character}1 {character * 2}!"
    assert encode_token_ids(codec, text) == expected(text)


def test_pretokenization_matches_tiktoken_for_every_character():
    # With these ranks, the marker merges with the next byte if and only if both are in the same pre-token.
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {
        bytes([marker, byte]): 256 * (1 + i) + byte
        for i, marker in enumerate(b"a1!")
        for byte in range(256)
    }
    codec = BpeCodec(ranks)
    expected = make_tiktoken_encoder(ranks)
    chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in SURROGATES
    ]
    for marker in "a1!":
        text = "\n".join(marker + char for char in chars)
        assert np.array_equal(encode_token_ids(codec, text), expected(text))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", max_size=90),
)
def test_join_retokenizes_boundaries_for_any_merge_order(tokens, text):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        t.encode(): 256 + i for i, t in enumerate(tokens)
    }
    codec = BpeCodec(ranks, ".+")
    assert encode_token_ids(codec, text) == make_tiktoken_encoder(ranks, ".+")(text)
    left, middle, right = (
        codec.reduce(part.encode()) for part in (text[:7], text[7:20], text[20:])
    )
    assert codec.join(codec.join(left, middle), right) == codec.join(
        left, codec.join(middle, right)
    )


def test_boundary_merge_can_cascade_through_entire_segment():
    codec = BpeCodec({b"a": 0, b"aa": 1})
    assert codec.join((b"a",), (b"aa",) * 50) == (b"aa",) * 50 + (b"a",)


@pytest.mark.parametrize("bad", [-1, 50_256])
def test_decode_rejects_out_of_vocabulary_ids(codec, bad):
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(np.array([5, bad]))


def test_dataframe_round_trip_with_edge_cases_and_long_pretokens(spark, expected):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        long_word,
        "a" * 30_001,
        " " * 5_000 + "x",
    ]
    encoded_df = encode_texts(documents(spark, texts), get_vocabulary_path(BYTE_RANKS))
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert collect_by_id(encoded_df, "ids") == {
        doc_id: expected(text or "") for doc_id, text in enumerate(texts)
    }
    decoded = collect_by_id(
        decode_ids(encoded_df, get_vocabulary_path(BYTE_RANKS)), "decoded"
    )
    assert decoded == {
        doc_id: (text or "").encode() for doc_id, text in enumerate(texts)
    }


def test_encode_preserves_all_rows_and_requested_columns(spark, expected):
    corpus_df = untidy(documents(spark, ["some text"]))
    rows = encode_texts(
        corpus_df, get_vocabulary_path(BYTE_RANKS), keep=corpus_df.columns
    ).collect()
    assert [(row.doc_id, row.text, row.carried, row.ids) for row in rows] == [
        (doc_id, "some text", {"carried": 1}, expected("some text"))
        for doc_id in (0, 0, None)
    ]
    assert (
        encode_texts(corpus_df, get_vocabulary_path(BYTE_RANKS), keep=()).collect()
        == [(expected("some text"),)] * 3
    )


def test_null_token_ids_and_empty_table(spark):
    df = create_local_dataframe(
        spark, [(1, None), (2, [64, None, 65])], "doc_id BIGINT, ids ARRAY<INT>"
    )
    assert collect_by_id(
        decode_ids(df, get_vocabulary_path(BYTE_RANKS)), "decoded"
    ) == {1: b"", 2: b"ab"}
    assert encode_texts(documents(spark, []), get_vocabulary_path(BYTE_RANKS)).isEmpty()
