"""Registry of the standard queries available from the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskload.queries import (
    analysis,
    estimates,
    extracts,
    runs,
    scores,
    stages,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def standard_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (runs, scores, extracts, stages, analysis, updates, estimates)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
