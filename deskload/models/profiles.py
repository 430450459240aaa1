"""Cluster agents into peer groups by channel mix."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from deskload.config import require_positive
from deskload.frames import with_columns, aggregate_by
from deskload.functions.labels import classify_load
from deskload.functions.literals import all_not_null, literal, quoted
from deskload.operators.counting import (
    Calendar,
    count_tickets,
    credit_tickets,
    filter_by_calendars,
)
from deskload.operators.extract import require_extract
from deskload.operators.joins import left_join_lookup
from deskload.sources.storage import materialize

MAIN_CHANNELS = ("email", "chat", "other")
# k-means can converge to a poor local optimum, so keep the best fit across several seeds.
SEEDS = (1, 2, 3)


def compute_channel_shares(
    extract: DataFrame, calendar: Calendar, channels: Sequence[str] = MAIN_CHANNELS
) -> DataFrame:
    """Compute each active agent's share of distinct tickets in each of ``channels`` and in all others combined."""
    require_extract(extract, ["assignee_id", "channel"])
    tickets = filter_by_calendars(extract, calendar).filter(
        all_not_null(["id", "assignee_id"])
    )
    when_clauses = " ".join(
        f"WHEN {literal(channel)} THEN {i}" for i, channel in enumerate(channels)
    )
    indexed = with_columns(
        tickets, class_no=f"CASE channel {when_clauses} ELSE {len(channels)} END"
    )
    shares = {
        f"{name}_share": f"count_if(class_no = {i}) / count(*)"
        for i, name in enumerate([*channels, "rest"])
    }
    return aggregate_by(
        credit_tickets(indexed, ["assignee_id", "class_no"]), ["assignee_id"], **shares
    )


def assign_profiles(shares: DataFrame, profiles: int = 4) -> DataFrame:
    """Add a ``profile`` column with the index of the k-means centroid nearest to each agent's shares."""
    require_positive("profiles", profiles)
    agents = materialize(shares, "profiles")
    columns = [name for name in agents.columns if name.endswith("_share")]
    distances = (
        " + ".join(
            f"pow({quoted(name)} - {literal(value)}, 2)"
            for name, value in zip(columns, centroid)
        )
        for centroid in _fit_centres(agents, columns, profiles)
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {i} AS profile)"
        for i, distance in enumerate(distances)
    )
    return with_columns(agents, profile=f"array_min(array({candidates})).profile")


def compare_with_peers(
    extract: DataFrame, calendar: Calendar, profiles: int = 4
) -> DataFrame:
    """Classify each agent's latest count against the interquartile range of agents with the same profile."""
    latest_interval = replace(calendar, oldest_age=calendar.width - 1)
    counts = count_tickets(
        filter_by_calendars(extract, latest_interval), ["assignee_id"]
    )
    peers = assign_profiles(compute_channel_shares(extract, calendar), profiles).join(
        counts, "assignee_id", "left"
    )
    agents = peers.selectExpr(
        "assignee_id", "profile", "coalesce(ticket_count, 0L) AS count_last_period"
    )
    # The exact percentile buffers one entry per distinct count, not per agent.
    bands = aggregate_by(
        agents,
        ["profile"],
        left_border="percentile(count_last_period, 0.25)",
        right_border="percentile(count_last_period, 0.75)",
    )
    scored = with_columns(
        left_join_lookup(agents, bands, "profile", table_rows=profiles),
        score_value=classify_load("count_last_period", "left_border", "right_border"),
    )
    return scored.select(*agents.columns, "left_border", "right_border", "score_value")


def _fit_centres(
    agents: DataFrame, columns: list[str], profiles: int
) -> list[list[float]]:
    """Fit k-means centroids to the agents' shares, collapsing duplicate vectors into one weighted point."""
    distinct = aggregate_by(agents, columns, weight="count(*)").orderBy(*columns)
    points = VectorAssembler(inputCols=columns, outputCol="features").transform(
        materialize(distinct, "shares")
    )
    first_points = points.select(*columns).take(profiles + 1)
    if len(first_points) <= profiles or profiles == 1:
        return sorted(map(list, first_points[:profiles]), reverse=True) or [
            [0.0] * len(columns)
        ]
    points.persist()
    try:
        models = [
            KMeans(
                k=profiles, seed=seed, weightCol="weight", maxIter=100, tol=1e-9
            ).fit(points)
            for seed in SEEDS
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    finally:
        points.unpersist()
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), reverse=True
    )
