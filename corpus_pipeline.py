"""Pipeline from raw documents to token ids: quality filter, line and near-duplicate removal, source mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. The first four preserve
their input columns, drop rows with a null ``doc_id`` and deduplicate by ``doc_id``. Empty input produces empty output.
Ties are broken by the smallest ``doc_id``, and texts are never truncated.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from deskload.llm.byte_bpe import encode_texts
from deskload.llm.line_windows import remove_repeated_lines
from deskload.llm.mixing import cyclic_weights, mix_sources
from deskload.llm.near_duplicates import drop_near_duplicates
from deskload.llm.queries import (
    BYTE_RANKS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    get_vocabulary_path,
)
from deskload.llm.rows import CorpusVersions, deduplicate_by_key, save
from deskload.llm.site_quality import SOURCE_SITE, drop_low_quality
from deskload.llm.words import WORD_PATTERN
from deskload.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those rejected by a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), SOURCE_SITE
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each three-line window, then drop documents with no words left."""
    return remove_repeated_lines(docs).filter(f"text RLIKE {WORD_PATTERN}")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster (80% five-word shingle overlap). Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match cyclic source weights 1, 2, 3. Drop texts without words."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and the decoded text's SHA-256 for every row, including duplicates. Null text yields no ids."""
    passthrough_cols = ("doc_id", "lang", "source")
    encoded_df = encode_texts(
        docs,
        get_vocabulary_path(BYTE_RANKS),
        passthrough_cols,
        outputs=("ids", "decoded"),
    )
    return encoded_df.selectExpr(
        *passthrough_cols,
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Texts are bucketed by ``doc_id`` once, before the first stage, and are not shuffled again regardless of data size.
    """
    versions = CorpusVersions(spark)
    docs = versions.save(
        deduplicate_by_key(read_corpus_table(spark, sf_dir, "documents"), "doc_id"),
        "documents",
    )
    for name, stage in STAGES[:-1]:
        docs = versions.save(stage(spark, docs, sf_dir), name)
    name, stage = STAGES[-1]
    return save(stage(spark, docs, sf_dir), name)


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a folder's documents into token ids.")
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
