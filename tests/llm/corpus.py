"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from deskload.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two words\n",
    "no break em\u0085next\x1cfile \x00nul",
    "ÉCOLE École İstanbul ΟΔΟΣ straße é ́alone",
    "漢字かな交じり文 🙂👩‍👩‍👧 'll'S <|endoftext|>x",
    "a\r\nb\r\n\r\na\r\nb\r\n",
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """kept covered covered_ n_copies size copies words lines at start other component_id distance quality
    host path origin slice ids decoded carried chosen payload original spans stretches features rank""".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, per_line=12):
    """Generate lines of random synthetic words mixed with a few stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa bel on ith ar ve do pra un sel go".split()
    words = [
        (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) + "." for i in range(0, num_words, per_line)
    )


def documents(spark, texts, lang="en", source="web"):
    """Build a documents DataFrame from ``texts``, either a list or a dict keyed by document ID.

    ``lang`` and ``source`` may be constants or callables that take the document ID.
    """
    texts_by_id = texts if isinstance(texts, dict) else dict(enumerate(texts))
    rows = [
        (
            doc_id,
            text,
            *(value(doc_id) if callable(value) else value for value in (lang, source)),
            len(text or ""),
        )
        for doc_id, text in texts_by_id.items()
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def untidy(rows, key="doc_id"):
    """Add a duplicate and a null-key copy of every row, plus extra columns with conflicting or dotted names."""
    null_key_df = rows.selectExpr(
        *(
            f"CAST(NULL AS BIGINT) AS {key}" if name == key else name
            for name in rows.columns
        )
    )
    extra_columns = [
        f"map('{name}', 1) AS `{name}`"
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in rows.columns
    ]
    return rows.union(rows).union(null_key_df).selectExpr("*", *extra_columns)


def collect_by_id(rows, *columns, key="doc_id"):
    """Collect ``columns`` into a dict keyed by ``key``, asserting that the keys are unique."""
    collected_rows = rows.select(key, *columns).collect()
    result = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:])
        for row in collected_rows
    }
    assert len(result) == len(collected_rows)
    return result


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
