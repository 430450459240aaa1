"""Tests that compare sketches with exact counts and evaluate models on held-out weeks."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from deskload import extract_tickets
from deskload.models.effort import predict_effort
from deskload.models.forecast import forecast_counts
from deskload.models.profiles import assign_profiles, compare_with_peers
from deskload.models.risk import predict_overload
from deskload.operators.counting import Calendar
from deskload.operators.sketches import (
    build_daily_sketches,
    estimate_series,
    estimate_window_counts,
)
from deskload.plans.summaries import DailySummaries
from deskload.queries import desk, estimates, scores_sql
from deskload.queries.desk import ANCHOR, CHANNEL_SCORER
from deskload.queries.desk_sql import GROUP, finished, all_not_null, sparse
from deskload.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    create_dataframe,
    run_sql,
    ticket,
    to_sorted_tuples,
    write_dataset,
)

FIRST_FORECAST = date(2018, 3, 5)
LAST_MONDAY = date(2018, 3, 26)


def load_tickets_with_future_surge(spark, data_dir, cutoff):
    """Return the original tickets and a copy with all rows on or after ``cutoff`` replaced by a synthetic surge."""
    rows = pq.read_table(desk.table_path(data_dir, "tickets")).to_pylist()
    past_rows = [
        row
        for row in rows
        if row["updated_at"] is None or row["updated_at"].date() < cutoff
    ]
    return create_dataframe(spark, rows), create_dataframe(
        spark, past_rows + [ticket(i, cutoff) for i in range(1000, 1500)]
    )


def test_approx_scores_are_exact_for_small_groups(spark, awkward_dir):
    expected = run_sql(awkward_dir, scores_sql.SCORE_BY_STATUS_CHANNEL)
    assert_same_rows(estimates.approx_channel_scores(spark, awkward_dir), expected)


def test_approx_window_counts_are_exact_for_small_groups(spark, awkward_dir):
    reference_sql = f"""
    SELECT assignee_id, days, count(DISTINCT id) FROM (SELECT *, unnest([7, 28, 63]) AS days FROM {finished()})
    WHERE {all_not_null("id, assignee_id")} AND DATE '{ANCHOR}' - updated BETWEEN 0 AND days - 1 GROUP BY ALL"""
    assert_same_rows(
        estimates.approx_window_counts(spark, awkward_dir),
        run_sql(awkward_dir, reference_sql),
    )


def test_large_group_sketches_have_bounded_size_and_error(spark):
    # Every ticket is finished twice, a week apart.
    updated_expr = (
        f"date_sub(DATE'{ANCHOR}', INT(id DIV 2 % 7 + id % 2 * 7)) AS updated"
    )
    extract_df = spark.range(400_000).selectExpr(
        "1L AS assignee_id", updated_expr, "id DIV 2 AS id"
    )
    sketches_df = build_daily_sketches(extract_df, ["assignee_id"])
    assert max(len(row.sketch) for row in sketches_df.collect()) < 10_000
    window_counts = to_sorted_tuples(
        estimate_window_counts(sketches_df, ["assignee_id"], ANCHOR, [7, 14])
    )
    assert [estimate for *_, estimate in window_counts] == pytest.approx(
        [200_000, 200_000], rel=0.04
    )
    series = (
        estimate_series(extract_df, ["assignee_id"], Calendar.weeks(ANCHOR, 3))
        .first()
        .counts
    )
    assert series[:2] == pytest.approx([200_000, 200_000], rel=0.04)
    assert series[2:] == [None]


def test_daily_summaries_deduplicate_tickets_across_batches(spark, tmp_path):
    for ids in ([1, 2], [2, 3]):
        DailySummaries(spark, str(tmp_path)).add(
            extract_tickets(create_dataframe(spark, [ticket(i, ANCHOR) for i in ids]))
        )
    assert to_sorted_tuples(
        DailySummaries(spark, str(tmp_path)).estimate(ANCHOR, [1])
    ) == [(1, 1, 3)]


@pytest.mark.parametrize("folder", ["awkward_dir", "large_sample_dir"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference_sql = f"""
    SELECT status, channel, list(hours ORDER BY hours)
    FROM (SELECT status, channel, min(epoch_us(updated_at) - epoch_us(created_at)) / 3.6e9 AS hours FROM {finished()}
          WHERE {all_not_null("id, channel")} AND updated_at >= created_at GROUP BY id, status, channel)
    GROUP BY ALL"""
    actual = to_sorted_tuples(estimates.approx_resolution_quantiles(spark, data_dir))
    for row, (*group, hours) in zip(
        actual, to_sorted_tuples(run_sql(data_dir, reference_sql)), strict=True
    ):
        n = len(hours)
        assert row[:3] == (*group, n)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert hours[min_rank - 1] - 1e-6 <= estimate <= hours[max_rank - 1] + 1e-6


def test_forecast_outperforms_mean_baseline(spark, large_sample_dir):
    forecast = forecast_counts(
        desk.load_status_extract(spark, large_sample_dir), FIRST_FORECAST, 4
    )
    weeks = forecast.weeks.toArrow().to_pandas()
    assert len(weeks) > 1000
    assert forecast.forecast_error == pytest.approx(
        (weeks.forecast_count - weeks.actual_count).abs().mean()
    )
    assert forecast.forecast_error < forecast.baseline_error


def test_forecast_rows_match_reference_with_finite_non_negative_predictions(
    spark, awkward_dir
):
    reference_sql = f"""
    WITH counts AS (
        SELECT assignee_id, date_trunc('week', updated)::DATE AS week, count(DISTINCT id) AS n
        FROM {finished()} WHERE {all_not_null("assignee_id, updated")} GROUP BY ALL)
    SELECT assignee_id, target, coalesce(sum(n) FILTER (WHERE week = target), 0)::BIGINT,
           coalesce(sum(n) FILTER (WHERE week BETWEEN target - 56 AND target - 7), 0) / 8
    FROM (SELECT *, DATE '{FIRST_FORECAST}' + unnest([0, 7, 14, 21]) AS target FROM counts)
    GROUP BY assignee_id, target HAVING min(week) < DATE '{FIRST_FORECAST}'"""
    rows = to_sorted_tuples(estimates.forecast_week_counts(spark, awkward_dir))
    assert_same_rows([row[:-1] for row in rows], run_sql(awkward_dir, reference_sql))
    assert all(0 <= row[-1] < math.inf for row in rows)


def test_forecast_has_no_leakage_from_target_week(spark, awkward_dir):
    cutoff = FIRST_FORECAST + timedelta(weeks=1)
    original_df, surge_df = (
        forecast_counts(extract_tickets(tickets_df), FIRST_FORECAST, 4).weeks.where(
            f"week_start <= '{cutoff}'"
        )
        for tickets_df in load_tickets_with_future_surge(spark, awkward_dir, cutoff)
    )
    assert_same_rows(original_df.drop("actual_count"), surge_df.drop("actual_count"))


def test_forecast_trains_on_full_history(spark):
    recent_rows = [
        ticket(i, FIRST_FORECAST - timedelta(weeks=1 + i * i % 23)) for i in range(90)
    ]
    recent_rows += [
        ticket(100 + i, FIRST_FORECAST - timedelta(weeks=1 + i % 23)) for i in range(90)
    ]
    recent_only, with_old_week = (
        to_sorted_tuples(
            forecast_counts(
                extract_tickets(create_dataframe(spark, rows)), FIRST_FORECAST, 1
            ).weeks
        )[0]
        for rows in (
            recent_rows,
            recent_rows + [ticket(i, date(1970, 1, 1)) for i in range(20)],
        )
    )
    assert recent_only[:-1] == with_old_week[:-1]
    assert recent_only[-1] != pytest.approx(with_old_week[-1])


def test_risk_ranks_overloaded_groups_higher(spark, large_sample_dir):
    risk = predict_overload(
        desk.load_channel_extract(spark, large_sample_dir), CHANNEL_SCORER
    )
    groups = risk.groups.toArrow().to_pandas()
    positives = groups.overloaded.sum()
    negatives = (~groups.overloaded).sum()
    auc = (
        groups.risk.rank()[groups.overloaded].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert groups.risk.between(0, 1).all()
    assert risk.area_under_curve == pytest.approx(auc, abs=1e-12)
    assert auc > 0.7


def test_risk_labels_match_reference_and_predictions_have_no_leakage(
    spark, awkward_dir
):
    reference_sql = f"""{sparse()}
    SELECT {GROUP}, coalesce(score_value = 2, false) FROM baselines LEFT JOIN scores USING ({GROUP})"""
    original_df, surge_df = (
        predict_overload(
            extract_tickets(tickets_df, CHANNEL_SCORER.keys), CHANNEL_SCORER
        ).groups
        for tickets_df in load_tickets_with_future_surge(
            spark, awkward_dir, LAST_MONDAY
        )
    )
    assert_same_rows(original_df.drop("risk"), run_sql(awkward_dir, reference_sql))
    assert_same_rows(original_df.drop("overloaded"), surge_df.drop("overloaded"))


def test_profiles_are_tight_clusters(spark, large_sample_dir):
    agents = (
        estimates.agent_load_profiles(spark, large_sample_dir).toArrow().to_pandas()
    )
    shares = agents.filter(like="_share")
    centroids = shares.groupby(agents.profile).mean()
    squared_distances = (
        (shares.to_numpy()[:, None, :] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == agents.profile).mean() >= 0.97
    total_sum_of_squares = ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[np.arange(len(agents)), agents.profile].sum()
        <= total_sum_of_squares / 3
    )


@pytest.mark.parametrize("sizes", [[99], [99, 100, 101]])
def test_profiles_separate_clusters_with_similar_shares(spark, sizes):
    counts = [
        [sizes[i % len(sizes)] + 4 * (i % 4 == channel_idx) for channel_idx in range(4)]
        for i in range(120)
    ]
    rows = [
        (i, *(count / sum(agent_counts) for count in agent_counts))
        for i, agent_counts in enumerate(counts)
    ]
    shares_df = create_local_dataframe(
        spark,
        rows,
        "assignee_id BIGINT, " + ", ".join(f"{name}_share DOUBLE" for name in "abcd"),
    )
    pairs = {
        (row.assignee_id % 4, row.profile)
        for row in assign_profiles(shares_df).collect()
    }
    assert len(pairs) == len({profile for _, profile in pairs}) == 4


def test_profile_shares_match_reference(spark, awkward_dir):
    conditions = ["channel = 'email'", "channel = 'chat'", "channel = 'other'"]
    conditions.append(f"({' OR '.join(conditions)}) IS NOT TRUE")
    count_exprs = [
        f"count(DISTINCT id) FILTER (WHERE {condition})" for condition in conditions
    ]
    reference_sql = f"""
    SELECT assignee_id, {", ".join(f"{expr} / ({' + '.join(count_exprs)})" for expr in count_exprs)} FROM {finished()}
    WHERE {all_not_null("id, assignee_id")} AND DATE '{ANCHOR}' - updated BETWEEN 0 AND 62 GROUP BY assignee_id"""
    assert_same_rows(
        estimates.agent_load_profiles(spark, awkward_dir).drop("profile"),
        run_sql(awkward_dir, reference_sql),
    )


def test_agents_are_compared_within_their_own_profile(spark):
    counts = {"email": [1, 2, 3, 4, 5], "chat": [10, 20, 30, 40, 50]}
    rows = [
        ticket(i, ANCHOR, n, channel=channel)
        for channel, sizes in counts.items()
        for n in sizes
        for i in range(n)
    ]
    edge_case_rows = [
        rows[0],
        ticket(None, ANCHOR, 1),
        ticket(99, ANCHOR, None),
        ticket(98, None, 1),
    ]
    extract_df = extract_tickets(
        create_dataframe(spark, rows + edge_case_rows), CHANNEL_SCORER.keys
    )
    labelled_df = compare_with_peers(
        extract_df, CHANNEL_SCORER.calendar(), profiles=2
    ).drop("profile")
    labels = [0, 1, 1, 1, 2]
    expected = [
        (n, n, sizes[1], sizes[3], label)
        for sizes in counts.values()
        for n, label in zip(sizes, labels)
    ]
    assert to_sorted_tuples(labelled_df) == expected


def test_slower_ticket_types_get_higher_effort_weights(spark, tmp_path):
    def make_finished_ticket(hours, ticket_id, finished_at, assignee_id, channel):
        return ticket(
            ticket_id,
            finished_at,
            assignee_id,
            channel=channel,
            created_at=finished_at - timedelta(hours=hours),
        )

    train_time = datetime(2018, 3, 1)
    holdout_time = datetime(2018, 3, 28)
    rows = [make_finished_ticket(30, i, train_time, 9, "email") for i in range(50)]
    rows += [make_finished_ticket(10, i, train_time, 9, "chat") for i in range(50, 100)]
    rows += [make_finished_ticket(1, 100, holdout_time, 1, "email")] * 2
    rows += [
        make_finished_ticket(99, 101, holdout_time, 2, "chat"),
        make_finished_ticket(1, 102, holdout_time, None, "email"),
    ]
    actual = to_sorted_tuples(
        estimates.effort_weighted_load(spark, write_dataset(tmp_path, tickets=rows))
    )
    assert actual == [
        pytest.approx((1, 1, 30, 1.5), rel=0.02),
        pytest.approx((2, 1, 10, 0.5), rel=0.02),
    ]


def test_effort_model_outperforms_median_baseline(spark, sample_dir):
    effort = predict_effort(desk.tickets(spark, sample_dir), LAST_MONDAY, ANCHOR)
    log_hours = np.log1p(effort.tickets.toArrow().to_pandas())
    assert effort.model_error == pytest.approx(
        (log_hours.predicted_hours - log_hours.actual_hours).abs().mean()
    )
    assert effort.model_error < 0.7 * effort.median_error


def test_effort_rows_match_reference_with_finite_non_negative_predictions(
    spark, awkward_dir
):
    reference_sql = f"""
    SELECT id, (epoch_us(min(updated_at)) - epoch_us(min(created_at))) / 3.6e9 AS hours FROM {finished()}
    WHERE id IS NOT NULL GROUP BY id HAVING hours >= 0 AND min(updated) BETWEEN '{LAST_MONDAY}' AND '{ANCHOR}'"""
    rows = to_sorted_tuples(estimates.ticket_effort_model(spark, awkward_dir))
    assert_same_rows([row[:2] for row in rows], run_sql(awkward_dir, reference_sql))
    assert all(0 <= row[2] < math.inf for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        estimates.forecast_week_counts,
        estimates.overload_risk,
        estimates.agent_load_profiles,
        estimates.ticket_effort_model,
    ],
)
def test_models_handle_zero_variance_data(spark, tmp_path, query):
    days = [
        datetime(2018, 3, 28) - timedelta(weeks=weeks_ago) for weeks_ago in range(25)
    ]
    rows = [
        ticket(100 * assignee_id + i, day, assignee_id)
        for assignee_id in (1, 2)
        for i, day in enumerate(days)
    ]
    predictions = {
        row[-1]
        for row in to_sorted_tuples(query(spark, write_dataset(tmp_path, tickets=rows)))
    }
    assert len(predictions) == 1
    assert 0 <= predictions.pop() <= 1
