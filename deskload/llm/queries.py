"""Corpus operators configured with production settings, run against a directory of ``<table>.parquet`` files."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from deskload.config import InvalidParameters
from deskload.llm.byte_bpe import encode_texts
from deskload.llm.line_windows import remove_repeated_lines
from deskload.llm.mixing import cyclic_weights, plan_mix
from deskload.llm.near_duplicates import find_near_duplicates
from deskload.llm.neighbours import nearest_neighbours
from deskload.llm.outliers import detect_outliers
from deskload.llm.pigeonring import Pigeonring
from deskload.llm.repeated_spans import remove_repeated_spans
from deskload.llm.shingles import Similarity
from deskload.llm.simhash import find_simhash_duplicates
from deskload.llm.site_quality import SOURCE_SITE, classify_quality
from deskload.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from deskload.llm.warc import read_archives, resolve_revisits, write_archives
from deskload.sources.storage import work_folder

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1, 2, 3)
# Pages have no capture timestamp. Use a fixed one so that the archives are reproducible.
CAPTURED_AT = datetime(2024, 1, 1, tzinfo=UTC)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidParameters(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers within each language and source."""
    scored = detect_outliers(read_corpus_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    archive_dir = work_folder(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT
    )
    records = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        documents, get_vocabulary_path(BYTE_RANKS), outputs=("packed_ids", "decoded")
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def multiprobe_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ``vec_id`` is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard similarity threshold on three-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), Similarity(words=3, percent=85)
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 35 words, returning word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality from its text, source and language."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(documents, labels, SOURCE_SITE)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as framed token records, then read them back to report offsets, token counts and checksums."""
    token_dir = work_folder(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_records(
        documents, get_vocabulary_path(WORD_TOKENIZER), token_dir, END_OF_DOCUMENT
    )
    records = read_token_records(read_index(spark, token_dir), token_dir, packed=True)
    return records.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def line_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that already occurred earlier in the corpus."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def pivotal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document for a corpus-sized mix, cycling source weights through 1, 2, 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking fingerprints within Hamming distance 2."""
    clusters = find_simhash_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        words=3,
        ring=Pigeonring(distance=2),
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )
