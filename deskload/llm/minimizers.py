"""A minimizer prefilter that finds the text spans that may contain duplicate word windows (Roberts et al., 2004).

A window's minimizer is the smallest hash among its n-grams. Identical windows have the same minimizer, and adjacent
windows usually do too. Counting about one hash per dozen words therefore eliminates nearly all unique windows, with no
false negatives.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskload.frames import aggregate_by
from deskload.llm.groups import salted_join
from deskload.llm.rows import save
from deskload.llm.words import WordBatch
from deskload.llm.workers import Columns, map_texts


def find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return ``stretches`` (start index, window count) for each document that may contain a duplicate window."""
    schema = "doc_id BIGINT, start INT, windows INT, minimizer BIGINT, recurs BOOLEAN"
    runs = save(
        map_texts(texts, partial(_find_minimizer_runs, window), schema), "minimizers"
    )
    counts = aggregate_by(runs, ["minimizer"], copies="count(*)", recurs="any(recurs)")
    repeated = save(
        counts.filter("copies > 1 OR recurs").drop("recurs"), "repeated-minimizers"
    )
    candidates = salted_join(runs, repeated, ["minimizer"], ["doc_id", "start"])
    return save(
        aggregate_by(
            candidates, ["doc_id"], stretches="collect_list(struct(start, windows))"
        ),
        "stretches",
    )


def _find_minimizer_runs(window: int, batch: pa.RecordBatch) -> Columns:
    """Find runs of consecutive windows that share a minimizer, and flag runs in which it occurs again."""
    words = WordBatch(batch["text"])
    doc_indices, window_starts = words.windows(window)
    ngram_size = math.ceil(window / 3)
    ngram_hashes = words.hashes(np.arange(len(words.flat) - ngram_size + 1), ngram_size)
    minimizers = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[window_starts]
    is_run_start = np.ones(len(window_starts), bool)
    is_run_start[1:] = (minimizers[1:] != minimizers[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    repeats_in_run = ~is_run_start & (
        ngram_hashes[window_starts + window - ngram_size] == minimizers
    )
    run_starts = np.flatnonzero(is_run_start)
    return [
        batch["doc_id"].take(doc_indices[run_starts]),
        window_starts[run_starts] - words.bounds[doc_indices[run_starts]],
        np.diff(run_starts, append=len(window_starts)),
        minimizers[run_starts].view(np.int64),
        np.logical_or.reduceat(repeats_in_run, run_starts),
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
