"""Text statistics for quality filtering, computed with built-in SQL functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskload.frames import with_columns
from deskload.llm.words import WORD_PATTERN

# SQL regex literal matching the characters counted as symbols.
SYMBOL_PATTERN = "'[#*$%&|<>]'"
PHRASE_WORDS = 3


def text_statistics(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and statistics over each full ``text``. All are 0 for null or blank text.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines containing
    a word), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words covered by a word
    trigram that occurs more than once in the text). Repeats are found by sorting, so the cost is O(n log n) per text.
    """
    ngram_expr = ", ".join(f"words[at + {offset}]" for offset in range(PHRASE_WORDS))
    is_duplicate_expr = " OR ".join(
        f"this.phrase = get(phrases, at {offset}).phrase" for offset in ("- 1", "+ 1")
    )
    tokenized_documents = with_columns(
        documents.selectExpr(*passthrough_columns, "coalesce(text, '') AS text"),
        words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
        phrases=f"""IF(size(words) < {PHRASE_WORDS}, array(), sort_array(transform(
            sequence(0, size(words) - {PHRASE_WORDS}), at -> struct(concat_ws(' ', {ngram_expr}) AS phrase, at AS at))))""",
        repeats=f"sort_array(filter(phrases, (this, at) -> {is_duplicate_expr}).at)",
    )
    newly_covered_expr = f"transform(repeats, (start, at) -> least({PHRASE_WORDS}, start - get(repeats, at - 1)))"
    return tokenized_documents.selectExpr(
        *passthrough_columns,
        "CAST(size(words) AS BIGINT) AS n_words",
        "CAST(length(concat_ws('', words)) AS BIGINT) AS word_chars",
        f"CAST(regexp_count(text, {SYMBOL_PATTERN}) AS BIGINT) AS n_symbols",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        f"aggregate({newly_covered_expr}, 0L, (total, more) -> total + more) AS n_repeat_words",
        "CAST(size(lines) AS BIGINT) AS n_lines",
    )
