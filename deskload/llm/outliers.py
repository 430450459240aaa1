"""Quality rules that reject documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from deskload.config import InvalidParameters, require_positive
from deskload.frames import with_columns, aggregate_by
from deskload.functions.literals import literal
from deskload.llm import chi_square
from deskload.llm.groups import salted_join
from deskload.llm.robust_covariance import RobustCovariance
from deskload.llm.rows import deduplicate_by_key, save
from deskload.llm.text_statistics import text_statistics
from deskload.operators.joins import left_join_lookup

# Each feature's SQL expression and minimum spread. Log-transformed sizes and square-rooted ratios are much closer to
# normal than the raw counts. Most good documents have no symbols or repeated lines at all.
FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.02),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.1),
}


@dataclass(frozen=True)
class OutlierRules:
    """Fixed quality thresholds and outlier detection settings.

    ``support`` is the fraction of a cohort used for the robust estimate, which tolerates up to ``1 - support``
    contamination. ``false_alarms`` is the false positive rate for normally distributed feature vectors. ``min_cohort``
    is the minimum number of documents a cohort needs to get its own estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    false_alarms: float = 1e-6
    min_cohort: int = 30

    def __post_init__(self) -> None:
        require_positive("min_words", self.min_words)
        require_positive("min_cohort", self.min_cohort)
        if not (0.5 <= self.support <= 1 and 0 < self.false_alarms < 1):
            raise InvalidParameters(
                "support must be from 0.5 to 1, and false_alarms between 0 and 1"
            )


def detect_outliers(
    documents: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Return one row per document: ``doc_id``, its ``text_statistics``, ``base_failed``, ``kept`` and ``distance``.

    Documents that are too short (including null or empty ones) or too repetitive are flagged ``base_failed`` and
    excluded from the estimates. The rest are kept if their squared Mahalanobis ``distance`` from the robust estimate
    for their ``lang`` and ``source`` is within the chi-square cutoff. A null language or source forms its own group.

    Sources too small for an estimate are pooled within their language. An undersized pool falls back to the estimate
    for its whole language, and an undersized language to that for the whole corpus, whatever its size, so the distance
    is null only when ``base_failed`` is set. Identical texts in one cohort get the same result. Null ids are dropped
    and duplicate ids count once. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text", "lang", "source")
    failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    stats = save(
        with_columns(
            text_statistics(documents, "doc_id", "lang", "source"),
            base_failed=failed_expr,
        ),
        "statistics",
    )
    vectors = save(
        _build_cohort_vectors(stats.filter("NOT base_failed"), rules.min_cohort),
        "vectors",
    )
    min_spreads = {name: min_spread for name, (_, min_spread) in FEATURES.items()}
    distances = (
        RobustCovariance(vectors, min_spreads, rules.support)
        .distances()
        .filter("own")
        .select("doc_id", "distance")
    )
    cutoff = chi_square.quantile(1 - rules.false_alarms, len(FEATURES))
    scored = stats.drop("lang", "source").join(distances, "doc_id", "left")
    return with_columns(
        scored, kept=f"NOT base_failed AND distance <= {literal(cutoff)}"
    )


def _build_cohort_vectors(stats: DataFrame, min_cohort: int) -> DataFrame:
    """Emit each document's feature vector once per ``cohort`` it contributes to. ``own`` marks its scoring cohort."""
    vectors = stats.selectExpr(
        "doc_id",
        "to_json(array(lang)) AS language",
        "to_json(array(lang, source)) AS origin",
        *(f"{expr} AS {name}" for name, (expr, _) in FEATURES.items()),
    )
    origin_counts = save(
        aggregate_by(vectors, ["language", "origin"], copies="count(*)"), "origins"
    )
    assigned = salted_join(
        vectors,
        _assign_cohorts(origin_counts, min_cohort),
        ["origin"],
        ["doc_id"],
        sizes=origin_counts,
    )
    exploded = with_columns(
        assigned, cohort="explode(cohorts)", own="cohort = own_cohort"
    )
    return exploded.select("doc_id", "cohort", "own", *FEATURES)


def _assign_cohorts(origin_counts: DataFrame, min_cohort: int) -> DataFrame:
    """Map each origin to its most specific cohort of sufficient size, and to all ``cohorts`` it belongs to.

    ``origin_counts`` must be materialized. A whole language, or the whole corpus, is a cohort only if some origin falls
    back to it.
    """
    pooled_expr = f"sum(IF(copies < {min_cohort}, copies, 0))"
    language_counts = save(
        aggregate_by(
            origin_counts, ["language"], documents="sum(copies)", pooled=pooled_expr
        ),
        "languages",
    )
    num_languages, num_rare_languages = language_counts.selectExpr(
        "count(*)", f"count_if(documents < {min_cohort})"
    ).first()
    own_cohort_expr = f"""CASE
        WHEN copies >= {min_cohort} THEN origin
        WHEN pooled >= {min_cohort} THEN concat('pool', language)
        WHEN documents >= {min_cohort} THEN language
        ELSE 'corpus' END"""
    language_expr = f"IF(pooled > 0 AND pooled < {min_cohort} AND documents >= {min_cohort}, language, own_cohort)"
    corpus_expr = "'corpus'" if num_rare_languages else "own_cohort"
    joined = left_join_lookup(origin_counts, language_counts, "language", num_languages)
    assigned = with_columns(
        joined,
        own_cohort=own_cohort_expr,
        cohorts=f"array_distinct(array(own_cohort, {language_expr}, {corpus_expr}))",
    )
    return assigned.select("origin", "own_cohort", "cohorts")
