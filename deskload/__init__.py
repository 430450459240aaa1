"""Classify each support agent's latest ticket volume as low, normal or high relative to their own history."""

from deskload.config import (
    MEAN,
    MEDIAN,
    MEDIAN_STUDENT,
    STUDENT,
    Estimator,
    InvalidParameters,
    Period,
)
from deskload.frames import SchemaMismatch
from deskload.operators.dense import DenseScorer
from deskload.operators.extract import extract_tickets
from deskload.operators.scorer import total_scores
from deskload.operators.sparse import SparseScorer
from deskload.plans.runs import Locations, Run, execute, score_and_publish
from deskload.sources.connectors import Connector
from deskload.sources.results import append_result, read_result
from deskload.sources.tables import read_tickets

__all__ = [
    "MEAN",
    "MEDIAN",
    "MEDIAN_STUDENT",
    "STUDENT",
    "Connector",
    "DenseScorer",
    "Estimator",
    "InvalidParameters",
    "Locations",
    "Period",
    "Run",
    "SchemaMismatch",
    "SparseScorer",
    "append_result",
    "execute",
    "extract_tickets",
    "read_result",
    "read_tickets",
    "score_and_publish",
    "total_scores",
]
