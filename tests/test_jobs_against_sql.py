"""Check every job that has a reference SQL query against it, using typical, edge-case and empty tables.

The physical plan must contain no cross join, Python UDF, or broadcast that bypasses the size check.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallystar.plans.catalog import JOBS
from tests.comparison import assert_matches_sql, get_physical_plan


def _get_reference_sql(job_name: str) -> str | None:
    """Return the constant named after the job from its sibling ``sql`` module, or None if undefined."""
    return getattr(
        import_module(JOBS[job_name].__module__.replace(".queries", ".sql")),
        job_name.upper(),
        None,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, spread):
    """Run the selected comparisons in a thread pool, since one job on small tables leaves most cores idle."""

    def run_comparison(name: str, tables: str) -> None:
        session = spread if tables == "awkward" else spark
        result_df = JOBS[name](session, data_dirs[tables])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        assert session is spark or "BroadcastExchange" not in get_physical_plan(
            result_df
        )
        assert_matches_sql(result_df, data_dirs[tables], _get_reference_sql(name))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    required_datasets = {item.callspec.params["tables"] for item in selected_tests}
    data_dirs = {
        dataset: request.getfixturevalue(dataset) for dataset in required_datasets
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            item.name: pool.submit(run_comparison, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if _get_reference_sql(name)])
def test_job_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
