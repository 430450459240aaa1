"""Test the pipeline end to end on a corpus with injected data quality issues."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from deskload.llm.rows import save
from deskload.sources.buckets import BucketSpec
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import documents, generate_text, untidy
from tests.llm.test_byte_bpe import make_tiktoken_encoder
from tests.support import find_shuffled_scan_paths

FOOTER = "\n" + generate_text("footer", 36)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 240, per_line=120 if doc_id % 2 else 12)
    for doc_id in range(40)
}
# Synthetic spam; only a subset is labelled.
SPAM_DOCS = {
    doc_id: generate_text(doc_id, 200).upper().replace(" ", "!! ")
    for doc_id in range(100, 110)
}
INJECTED_DOCS = {
    0: CLEAN_DOCS[0] + FOOTER,
    2: CLEAN_DOCS[2] + FOOTER,
    200: CLEAN_DOCS[4],
    201: CLEAN_DOCS[5] + " and more",
    202: generate_text("long", 40_000),
    203: None,
    204: " ",
}


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in [*range(20), *range(100, 106)]
    ] + [(None, 1), (30, None)]
    create_local_dataframe(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    corpus_df = documents(
        spark,
        CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS,
        None,
        lambda doc_id: None if doc_id < 6 else "common",
    )
    docs_df, stage_outputs = untidy(corpus_df), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == untidy(corpus_df).dtypes
        docs_df = save(stage(spark, docs_df, folder), name)
        stage_outputs.append(docs_df.collect())
    filtered, line_deduplicated, deduplicated, mixed = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:4]
    )

    assert set(filtered) == {*CLEAN_DOCS, 200, 201, 202}
    assert line_deduplicated == {
        doc_id: text for doc_id, text in filtered.items() if doc_id != 200
    } | {2: CLEAN_DOCS[2]}
    assert set(deduplicated) == set(line_deduplicated) - {201}
    copy_counts = Counter(row.doc_id for row in stage_outputs[3])
    assert all(
        count == (3 if doc_id < 6 else 1) for doc_id, count in copy_counts.items()
    )
    assert set(range(6)) < set(mixed) < set(deduplicated)
    assert Counter(row.doc_id for row in stage_outputs[4]) == copy_counts
    encode = make_tiktoken_encoder()
    for row in stage_outputs[4]:
        text = mixed[row.doc_id]
        assert (row.ids, row.n_tokens) == (encode(text), len(row.ids))
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()


def test_bucketed_corpus_is_not_reshuffled_when_broadcast_is_disabled(
    spark, folder, configure, monkeypatch
):
    docs_df = corpus_df = untidy(
        documents(
            spark,
            CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS,
            source=lambda doc_id: f"source{doc_id % 2}",
        )
    )
    corpus_df.write.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs_df = save(stage(spark, docs_df, folder), name)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("deskload.llm.rows.MAX_BROADCAST_ROWS", -1)
    original_deal = BucketSpec.deal
    shuffled_paths = []

    def deal_spy(bucket_spec, df):
        bucketed_df = original_deal(bucket_spec, df)
        shuffled_paths.extend(find_shuffled_scan_paths(bucketed_df))
        return bucketed_df

    monkeypatch.setattr(BucketSpec, "deal", deal_spy)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        docs_df.collect()
    )
    assert [path for path in shuffled_paths if "/rejected-" in path] and not [
        path for path in shuffled_paths if "/corpus-" in path
    ]


def test_empty_corpus_passes_through_all_stages(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns
        == ["doc_id", "lang", "source", "n_tokens", "ids", "decoded_sha256"]
        and result_df.isEmpty()
    )
