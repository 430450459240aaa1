"""Tests for token records, checked against the tokenizers library and an independent file reader."""

from __future__ import annotations

import random
import struct
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from deskload.llm.crc32c import crc32c
from deskload.llm.framing import CorruptRecord, frame_records, unframe_records
from deskload.llm.queries import WORD_TOKENIZER, get_vocabulary_path
from deskload.llm.token_records import (
    read_index,
    read_token_records,
    shuffle_index,
    write_token_records,
)
from deskload.llm.tokenizing import BatchTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    untidy,
)


def plain_crc32c(data):
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = (register >> 1) ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def reference_token_ids(texts, end_id, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [texts[doc_id] or "" for doc_id in sorted(texts)], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, end_id]
        for doc_id, encoding in zip(sorted(texts), encodings)
    }


def read_stored_sequences(output_dir):
    for shard in sorted((output_dir / "shards").iterdir()):
        data, offset = shard.read_bytes(), 0
        while offset < len(data):
            length, _, doc_id = struct.unpack_from("<QIq", data, offset)
            yield doc_id, list(
                struct.unpack_from(f"<{(length - 8) // 2}H", data, offset + 20)
            )
            offset += length + 16


@pytest.fixture(scope="module")
def tokenizers():
    definition = Path(get_vocabulary_path(WORD_TOKENIZER)).read_text()
    return BatchTokenizer(definition), Tokenizer.from_str(definition)


def test_crc32c_matches_standard_check_value_and_bitwise_reference():
    messages = [
        random.Random(size).randbytes(size)
        for size in (0, 1, 3, 4, 123, 124, 125, 128, 380, 381, 9_000)
    ]
    assert crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(plain_crc32c, messages),
    ]


def test_framing_uses_masked_checksums_and_detects_corruption():
    def masked_crc(data):
        crc = plain_crc32c(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    (record,) = frame_records([b"abc"])
    assert record == struct.pack("<Q", 3) + masked_crc(
        struct.pack("<Q", 3)
    ) + b"abc" + masked_crc(b"abc")
    assert unframe_records(frame_records([b"", record])) == [b"", record]
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(CorruptRecord):
                unframe_records([corrupted])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text()
        | st.text("aΣİ's \t\ŕ  \x1c\x011.")
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    assert batch_tokenizer.is_wordwise
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_shards_are_sorted_by_doc_id_and_support_shuffled_reads(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 150_000),
        *(generate_text(i % 50, 40) for i in range(100)),
    ]
    texts = dict(
        zip(random.Random(1).sample(range(-(2**40), 2**40), len(texts)), texts)
    )
    expected = reference_token_ids(texts, end_id=2)
    path = str(tmp_path / "a b")
    write_token_records(
        untidy(documents(spark, texts)),
        get_vocabulary_path(WORD_TOKENIZER),
        path,
        2,
        shard_bytes=1_000,
    )

    assert list(read_stored_sequences(Path(path))) == list(expected.items())
    index_df = read_index(spark, path)
    assert index_df.select("shard").distinct().count() > 20
    starts = accumulate(map(len, expected.values()), initial=0)
    assert collect_by_id(read_token_records(index_df, path), "start", "ids") == dict(
        zip(expected, zip(starts, expected.values()))
    )
    shuffled, same_seed, other_seed = (
        read_token_records(shuffle_index(index_df, seed), path).collect()
        for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed
    assert {row.doc_id: row.ids for row in other_seed} == expected
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(spark, ["more"]), get_vocabulary_path(WORD_TOKENIZER), path, 2
        )


def test_byte_bpe_round_trips_large_token_ids_and_corrupt_shard_raises(spark, tmp_path):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "two  spaces"]))
    tokenizer_name = "byte_bpe_50k.json"
    write_token_records(
        documents(spark, texts),
        get_vocabulary_path(tokenizer_name),
        str(tmp_path),
        end_id=70_000,
    )
    records_df = read_token_records(read_index(spark, str(tmp_path)), str(tmp_path))
    assert collect_by_id(records_df, "ids") == reference_token_ids(
        texts, 70_000, tokenizer_name
    )
    # Flip one bit to simulate corruption.
    shard = next((tmp_path / "shards").iterdir())
    data = bytearray(shard.read_bytes())
    data[21] ^= 1
    shard.write_bytes(data)
    with pytest.raises(PythonException, match="CorruptRecord"):
        records_df.collect()


def test_empty_table(spark, tmp_path):
    write_token_records(
        documents(spark, []), get_vocabulary_path(WORD_TOKENIZER), str(tmp_path), 2
    )
    assert read_token_records(read_index(spark, str(tmp_path)), str(tmp_path)).isEmpty()
