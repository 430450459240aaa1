"""Tests that invalid parameters are rejected before any processing starts."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from deskload import (
    STUDENT,
    DenseScorer,
    Estimator,
    InvalidParameters,
    Period,
    Run,
    SparseScorer,
)
from deskload.config import ALL_ESTIMATORS

ANCHOR = date(2018, 4, 1)


@pytest.mark.parametrize(
    "arguments",
    [
        (None, 63, 7),
        ("2018-04-01", 63, 7),
        (datetime(2018, 4, 1), 63, 7),
        (ANCHOR, None, 7),
        (ANCHOR, 63, 0),
        (ANCHOR, -63, -7),
        (ANCHOR, 63.0, 7),
        (ANCHOR, 63, True),
        (ANCHOR, 13, 7),
    ],
)
def test_rejects_invalid_period(arguments):
    with pytest.raises(InvalidParameters):
        Period(*arguments)


@pytest.mark.parametrize(
    "arguments",
    [("mode", None), ("mean", 1), ("mean", 95), ("mean", -0.1), ("mean", math.nan)],
)
def test_rejects_invalid_estimator(arguments):
    with pytest.raises(InvalidParameters):
        Estimator(*arguments)


def test_estimator_names():
    assert [estimator.name for estimator in ALL_ESTIMATORS] == [
        "mean",
        "median",
        "student",
        "median_student",
    ]
    assert Estimator("mean", 0).name == "mean"


def test_only_dense_student_band_requires_three_intervals():
    short_period = Period(ANCHOR, 14, 7)
    Run(short_period)
    Run(short_period, STUDENT, by_channel=True, research=True)
    with pytest.raises(InvalidParameters):
        Run(short_period, STUDENT)
    with pytest.raises(InvalidParameters):
        Run(short_period, research=True)


@pytest.mark.parametrize(
    "dimensions", ["status", ("status", "status"), ("assignee_id",), ("centre",)]
)
def test_dimensions_must_be_unique_non_reserved_names(dimensions):
    with pytest.raises(InvalidParameters):
        DenseScorer(Period(ANCHOR), dimensions)


def test_partial_interval_is_dropped_by_dense_scorer_and_kept_by_sparse_scorer():
    period = Period(ANCHOR, 60, 7)
    dense = DenseScorer(period).calendar()
    sparse = SparseScorer(period).calendar()
    assert (dense.first_day, dense.last_day, dense.size) == (
        date(2018, 1, 31),
        date(2018, 3, 28),
        8,
    )
    assert (sparse.first_day, sparse.last_day, sparse.size) == (
        date(2018, 2, 1),
        ANCHOR,
        9,
    )
    with pytest.raises(InvalidParameters):
        SparseScorer(period).calendar(anchors=2)
