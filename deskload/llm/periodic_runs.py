"""Detect and collapse periodic runs of words, such as repetition loops in generated text."""

from __future__ import annotations

import re
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskload.config import require_positive
from deskload.frames import require_columns
from deskload.llm.square_catchers import detect_runs
from deskload.llm.words import WordBatch
from deskload.llm.workers import Columns, lengths_to_offsets, to_list_array, map_texts

RUNS_TYPE = "ARRAY<STRUCT<start BIGINT, length BIGINT, period BIGINT>>"
WORD_END = re.compile(rb"(?<=[^\x20\x09-\x0D])(?![^\x20\x09-\x0D])")


def collapse_periodic_runs(
    documents: DataFrame, min_length: int = 12, keep_spacing: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the collapsed ``text`` per row, without a shuffle.

    A run is a maximal periodic span of at least ``min_length`` words that contains its smallest ``period`` at least
    twice. Runs may overlap and nest; all are listed, sorted by zero-based ``start`` and then by period. Words after the
    first period of any run are dropped, and the rest are joined by single spaces. With ``keep_spacing``, each word keeps
    its leading whitespace instead, so line breaks are preserved and a text without runs is returned unchanged.

    Null text is treated as empty and has no runs. Rows are processed independently and all are returned, including
    duplicates and those with a null id. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    require_positive("min_length", min_length)
    require_columns(documents, ["doc_id", "text"])

    def collapse_batch(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"])
        runs_per_doc = []
        drop_mask = np.zeros(len(words.flat), bool)
        for doc_start, doc_end in pairwise(words.bounds):
            runs = [
                run
                for run in detect_runs(words.coded[1][doc_start:doc_end].tolist())
                if run.length >= min_length
            ]
            runs_per_doc.append(sorted(runs, key=lambda run: (run.start, run.period)))
            for start, length, period in runs:
                drop_mask[doc_start + start + period : doc_start + start + length] = (
                    True
                )
        kept_offsets = lengths_to_offsets(~drop_mask)[words.bounds]
        if keep_spacing:
            texts = _remove_words(batch["text"], words.bounds, drop_mask)
        else:
            texts = pc.binary_join(
                to_list_array(words.flat.filter(~drop_mask), kept_offsets), " "
            )
        return [
            batch["doc_id"],
            words.counts,
            words.counts - np.diff(kept_offsets),
            runs_per_doc,
            texts,
        ]

    schema = f"doc_id BIGINT, n_words BIGINT, n_dropped BIGINT, runs {RUNS_TYPE}, text STRING"
    return map_texts(documents.select("doc_id", "text"), collapse_batch, schema)


def _remove_words(
    texts: pa.Array, offsets: np.ndarray, drop_mask: np.ndarray
) -> pa.Array:
    """Remove the words flagged in ``drop_mask``, along with their leading whitespace."""
    text_bytes = texts.fill_null("").cast(pa.binary()).to_pylist()
    for row, (doc_start, doc_end) in enumerate(pairwise(offsets)):
        if drop_mask[doc_start:doc_end].any():
            *words, trailing_whitespace = WORD_END.split(text_bytes[row])
            text_bytes[row] = (
                b"".join(compress(words, ~drop_mask[doc_start:doc_end]))
                + trailing_whitespace
            )
    return pa.array(text_bytes, pa.binary()).view(pa.string())
