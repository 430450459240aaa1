"""Compare each standard query with its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from deskload.queries.catalog import standard_queries
from tests.support import assert_same_rows, get_formatted_plan, run_sql

QUERIES = standard_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected test cases concurrently, since one query on such small tables leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return get_formatted_plan(result_df), result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_has_scalable_plan_and_matches_reference_sql(
    request, outcomes, name, folder
):
    plan, actual = outcomes[name, folder].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert (actual.num_rows == 0) == (folder == "empty_dir")
    if reference_sql := get_reference_sql(QUERIES[name]):
        expected = run_sql(request.getfixturevalue(folder), reference_sql)
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual, expected)
