"""Line deduplication: remove runs of lines that occurred earlier in the corpus, in SQL functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskload.config import require_positive
from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.literals import quoted
from deskload.llm.groups import salted_join, find_duplicate_keys
from deskload.llm.rows import join_decision_column, deduplicate_by_key, save
from deskload.llm.words import WORD_PATTERN

LINES = r"split(text, '\n')"
# Two independent 64-bit hashes: one alone would collide among the windows of a web-sized corpus.
WINDOW_KEY = ("hash_a", "hash_b")


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """The documents with all their columns, without the lines that a later occurrence of a window covers.

    A window is ``window`` consecutive lines that hold a word, compared exactly. Blank lines do not count and do not
    interrupt it; those inside a removed window go with it. A window stays where it occurs first, by ``doc_id`` and then
    by position, and is removed everywhere else, the same document included. All windows are judged on the input.

    A text with fewer lines, or a null one, is unchanged. One that loses all its lines becomes empty and keeps its row.
    ``n_chars``, if present, follows the new text. Null ids are left out and repeated ids count once. Texts of any
    length are read whole, other columns pass through whatever their names, and an empty table gives no rows.
    """
    require_positive("window", window)
    require_columns(documents, ["text"])
    documents = deduplicate_by_key(documents, "doc_id")
    edited, covered = join_decision_column(
        documents, _find_duplicate_lines(documents, window), "covered"
    )
    # Binding the lines to a lambda variable splits the text once rather than once per line.
    survivors = f"lines -> transform(array_except(sequence(0, size(lines) - 1), {covered}), at -> lines[at])"
    shortened = rf"array_join(transform(array({LINES}), {survivors})[0], '\n')"
    edited = with_columns(edited, text=f"IF({covered} IS NULL, text, {shortened})")
    if kind := dict(documents.dtypes).get("n_chars"):
        edited = with_columns(
            edited,
            n_chars=f"IF({covered} IS NULL, n_chars, CAST(length(text) AS {kind}))",
        )
    return edited.select(*map(quoted, documents.columns))


def _find_duplicate_lines(documents: DataFrame, window: int) -> DataFrame:
    """For each document that loses lines, the set of their positions."""
    windows = save(_build_line_windows(documents, window), "line-windows")
    repeated = find_duplicate_keys(
        windows,
        WINDOW_KEY,
        "repeated-windows",
        earliest="min(struct(doc_id, first_line))",
    )
    occurrences = salted_join(windows, repeated, WINDOW_KEY, ["doc_id", "first_line"])
    later = occurrences.filter("struct(doc_id, first_line) != earliest")
    merged = "array_distinct(flatten(collect_list(sequence(first_line, last_line))))"
    return save(aggregate_by(later, ["doc_id"], covered=merged), "covered-lines")


def _build_line_windows(documents: DataFrame, window: int) -> DataFrame:
    numbered = f"transform({LINES}, (line, at) -> struct(line AS line, at AS at))"
    content = ", ".join(f"lines[start + {offset}].line" for offset in range(window))
    described = f"""struct(
        xxhash64({content}) AS hash_a, xxhash64(1, {content}) AS hash_b,
        lines[start].at AS first_line, lines[start + {window - 1}].at AS last_line)"""
    windows = f"IF(size(lines) >= {window}, transform(sequence(0, size(lines) - {window}), start -> {described}), NULL)"
    filled = f"filter({numbered}, entry -> entry.line RLIKE {WORD_PATTERN})"
    return documents.select("doc_id", "text").selectExpr(
        "doc_id", f"inline(transform(array({filled}), lines -> {windows})[0])"
    )
