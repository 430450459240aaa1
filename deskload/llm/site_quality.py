"""Empirical Bayes quality classifier that combines a document's text score with a site-level prior.

The model is hierarchical: documents are nested in paths, paths in hosts, and hosts in the corpus. The variance at each
level is estimated by a nested ANOVA over the classifier's scores for all documents. Each site's mean is then shrunk
toward its parent level, with more shrinkage for smaller sites (Jewell's hierarchical credibility model, 1975), and is
used as the prior for its documents. If there is no between-site variance, the prior reduces to the corpus mean.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from deskload.config import InvalidParameters, require_positive
from deskload.frames import with_columns, aggregate_by
from deskload.functions.literals import literal
from deskload.llm.groups import salted_join
from deskload.llm.rows import filter_by_decisions, deduplicate_by_key, save
from deskload.llm.text_classifier import TextClassifier

# Bounds on prior strength, as a pseudo-count of documents. Prior probabilities are clipped to [margin, 1 - margin].
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e9
PROBABILITY_MARGIN = 0.01


class Site(NamedTuple):
    """SQL expressions for a document's host and its path within that host, and the ``columns`` they reference."""

    host: str
    path: str
    columns: tuple[str, ...]


URL_SITE = Site(
    "lower(try_parse_url(url, 'HOST'))",
    "split_part(try_parse_url(url, 'PATH'), '/', 2)",
    ("url",),
)
# For corpora without URLs: use the source as the host and the language as the path.
SOURCE_SITE = Site("source", "lang", ("source", "lang"))


class Priors(NamedTuple):
    """The corpus mean and the prior strengths (pseudo-counts of documents) used to shrink host and path means.

    ``resolution`` is the gap between the classifier's mean scores for good and bad documents, from 0 to 1.
    """

    mean: float
    host_strength: float
    path_strength: float
    resolution: float


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    site: Site = URL_SITE,
    threshold: float = 0.5,
    max_labels: int = 50_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_probability``, the ``with_site_priors`` columns, ``quality`` and ``kept`` per document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are ignored). The text classifier is trained on at
    most ``max_labels`` labels, while site statistics use all documents. Priors are leave-one-out to avoid counting a
    document's own score twice. A document is kept if its posterior ``quality`` is at least ``threshold``. If there are
    no labels, every quality is 0.5.

    Null or blank texts are rejected with a quality of 0 and excluded from site statistics. A null host or path forms
    its own group. Both inputs are deduplicated by id, and null ids are dropped. Identical texts on the same site get
    identical results. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    require_positive("max_labels", max_labels)
    if not 0 < threshold < 1:
        raise InvalidParameters(f"threshold must be between 0 and 1, got {threshold!r}")
    site_documents = deduplicate_by_key(
        documents, "doc_id", "text", *site.columns
    ).selectExpr(
        "doc_id",
        f"to_json(array({site.host})) AS host",
        f"to_json(array({site.path})) AS path",
        "make_valid_utf8(text) AS text",
    )
    valid_labels = deduplicate_by_key(
        labels.filter("quality IN (0, 1)"), "doc_id", "quality"
    )
    model = TextClassifier.fit(
        site_documents,
        valid_labels.selectExpr("doc_id", "quality = 1 AS good"),
        max_labels,
    )
    scores = save(
        with_columns(
            model.score(site_documents), text_probability="1 / (1 + exp(-log_odds))"
        ),
        "scores",
    )
    decisions = with_columns(
        with_site_priors(scores.filter("log_odds IS NOT NULL")),
        quality=f"1 / (1 + (1 - prior) / prior * exp({literal(model.base_log_odds)} - log_odds))",
        kept=f"quality >= {literal(threshold)}",
    ).select(
        "doc_id",
        "text_probability",
        "host_mean",
        "path_mean",
        "prior",
        "quality",
        "kept",
    )
    blank_decisions = scores.filter("log_odds IS NULL").selectExpr(
        "doc_id", "0D AS quality", "false AS kept"
    )
    return decisions.unionByName(blank_decisions, allowMissingColumns=True)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    site: Site = URL_SITE,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that pass ``classify_quality``, preserving all columns."""
    documents = deduplicate_by_key(documents, "doc_id")
    return filter_by_decisions(
        documents, classify_quality(documents, labels, site, threshold)
    )


def with_site_priors(scores: DataFrame) -> DataFrame:
    """Add site-level prior columns to rows of ``doc_id``, ``host``, ``path`` and ``text_probability``.

    The posterior ``host_mean`` is estimated from the host's other paths. ``path_mean`` updates it with the path's other
    documents, which get more weight when the host has little data. A path's weight in the host mean saturates, so one
    very large directory cannot dominate. A low-resolution classifier pulls all site means toward the average;
    ``prior``, the site's estimated fraction of good documents, corrects for this.
    """
    aggregations = {
        "total": "sum(text_probability)",
        "squares": "sum(text_probability * text_probability)",
    }
    path_stats = save(
        aggregate_by(scores, ["host", "path"], size="count(*)", **aggregations), "paths"
    )
    mean, host_strength, path_strength, resolution = map(
        literal, estimate_priors(path_stats)
    )
    path_stats = with_columns(
        path_stats,
        weight=f"size * {path_strength} / (size + {path_strength})",
        vote="weight * total / size",
    )
    host_stats = save(
        aggregate_by(
            path_stats,
            ["host"],
            copies="count(*)",
            weights="sum(weight)",
            votes="sum(vote)",
        ),
        "hosts",
    )
    site_stats = salted_join(path_stats, host_stats, ["host"], ["path"]).selectExpr(
        "host",
        "path",
        "size AS copies",
        "total",
        f"({host_strength} * {mean} + (votes - vote)) / ({host_strength} + (weights - weight)) AS host_mean",
        f"1 / (1 / {path_strength} + 1 / ({host_strength} + (weights - weight))) AS strength",
    )
    good_fraction_expr = f"{mean} + (path_mean - {mean}) / {resolution}"
    return with_columns(
        salted_join(scores, save(site_stats, "sites"), ["host", "path"], ["doc_id"]),
        path_mean="(strength * host_mean + (total - text_probability)) / (strength + (copies - 1))",
        prior=f"least(greatest({good_fraction_expr}, {PROBABILITY_MARGIN}), 1 - {PROBABILITY_MARGIN})",
    ).drop("copies", "total", "strength")


def estimate_priors(path_stats: DataFrame) -> Priors:
    """Estimate priors by the method of moments from each path's ``size``, ``total`` and ``squares``.

    Only one row of aggregates is collected to the driver.
    """
    host_stats = aggregate_by(
        path_stats,
        ["host"],
        paths="count(*)",
        documents="double(sum(size))",
        host_total="sum(total)",
        squares="sum(squares)",
        explained="sum(total * total / size)",
        pairs="sum(pow(size, 2))",
    )
    corpus = aggregate_by(
        host_stats,
        [],
        hosts="count(*)",
        paths="sum(paths)",
        size="sum(documents)",
        total="sum(host_total)",
        squares="sum(squares)",
        by_paths="sum(explained)",
        by_hosts="sum(host_total * host_total / documents)",
        path_pairs="sum(pairs)",
        path_pairs_per_host="sum(pairs / documents)",
        host_pairs="sum(pow(documents, 2))",
    ).first()
    if not corpus.hosts:
        return Priors(0.5, STRONGEST_PRIOR, STRONGEST_PRIOR, 1.0)
    within_var = _variance(corpus.squares - corpus.by_paths, corpus.size - corpus.paths)
    path_var = _variance(
        corpus.by_paths - corpus.by_hosts - (corpus.paths - corpus.hosts) * within_var,
        corpus.size - corpus.path_pairs_per_host,
    )
    sampling_noise = (corpus.hosts - 1) * within_var + (
        corpus.path_pairs_per_host - corpus.path_pairs / corpus.size
    ) * path_var
    host_var = _variance(
        corpus.by_hosts - corpus.total**2 / corpus.size - sampling_noise,
        corpus.size - corpus.host_pairs / corpus.size,
    )
    # For calibrated probabilities, score variance equals resolution times label variance.
    mean = corpus.total / corpus.size
    score_var = corpus.squares / corpus.size - mean**2
    resolution = score_var / (mean * (1 - mean)) if score_var > 1e-9 else 1.0
    return Priors(
        mean,
        _prior_strength(within_var, host_var),
        _prior_strength(within_var, path_var),
        resolution,
    )


def _variance(sum_of_squares: float, degrees_of_freedom: float) -> float:
    return (
        max(sum_of_squares, 0.0) / degrees_of_freedom
        if degrees_of_freedom >= 0.5
        else 0.0
    )


def _prior_strength(within_var: float, between_var: float) -> float:
    return (
        min(max(within_var / between_var, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if between_var
        else STRONGEST_PRIOR
    )
