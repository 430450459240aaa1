"""Test the scorers on non-ticket tables against independently computed label counts."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from deskload import DenseScorer, Period, SparseScorer, extract_tickets
from deskload.config import ALL_ESTIMATORS

PERIODS = {
    "events": Period(date(2024, 1, 30), 27, 3),
    "lineitem": Period(date(1998, 4, 1), 63, 7),
}
TICKET_PROJECTIONS = {
    "events": (
        "event_id AS id",
        "user_id AS assignee_id",
        "ts AS created_at",
        "ts AS updated_at",
        "IF(event_type IN ('click', 'view'), 'closed', IF(event_type = 'error', 'open', 'solved')) AS status",
        "array('email', 'chat', 'other')[INT(event_id % 3)] AS channel",
    ),
    "lineitem": (
        "l_orderkey AS id",
        "l_suppkey AS assignee_id",
        "l_shipdate AS created_at",
        "l_shipdate AS updated_at",
        "CASE l_returnflag WHEN 'A' THEN 'closed' WHEN 'R' THEN 'solved' END AS status",
        "l_linestatus AS channel",
    ),
}


# Expected number of groups labelled (low, normal, high) for each of the four estimators.
@pytest.mark.parametrize(
    ("table", "kind", "expected"),
    [
        (
            "events",
            DenseScorer,
            [(66, 122, 112), (59, 122, 119), (33, 193, 74), (33, 187, 80)],
        ),
        (
            "events",
            SparseScorer,
            [(328, 60, 166), (147, 256, 151), (78, 361, 115), (73, 350, 131)],
        ),
        (
            "lineitem",
            DenseScorer,
            [(70, 53, 77), (72, 52, 76), (28, 121, 51), (43, 91, 66)],
        ),
        (
            "lineitem",
            SparseScorer,
            [(16, 51, 26), (12, 55, 26), (0, 45, 48), (0, 45, 48)],
        ),
    ],
)
def test_label_counts(spark, sample_dir, table, kind, expected):
    scorer = kind(PERIODS[table])
    tickets = spark.read.parquet(f"{sample_dir}/{table}.parquet").selectExpr(
        *TICKET_PROJECTIONS[table]
    )
    scores = scorer.evaluate(
        scorer.series(extract_tickets(tickets, scorer.keys)), ALL_ESTIMATORS
    )
    label_counts = Counter(
        map(tuple, scores.select("estimator", "score_value").collect())
    )
    assert [
        tuple(label_counts[estimator.name, label] for label in range(3))
        for estimator in ALL_ESTIMATORS
    ] == expected
