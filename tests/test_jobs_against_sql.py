"""Test that every job with a reference SQL file returns exactly the same result as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from feedlake.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    executed_plan,
    sql_file,
    write_tables,
    written_plans,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_file(job).exists()]
EMPTY_INPUT_ROW_COUNTS = {
    "run_sql_models": 3,
    "raw_column_profile": 7,
    "country_founding_rollup": 1,
    "approx_distinct_teams": 1,
}
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir("sf0.01"),
        "messy": messy_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def written():
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def runs(request, spark, folders, written):
    """Run the jobs for the selected tests concurrently, since each uses only one core on small tables."""

    def run_job(name: str, tables: str) -> SimpleNamespace:
        result_df = JOBS[name](spark, folders[tables])
        return SimpleNamespace(rows=result_df.toArrow(), plan=executed_plan(result_df))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql(runs, folders, name, tables):
    rows = runs[name, tables].result().rows
    assert rows.num_rows > 0
    assert_matches_sql(rows, JOBS[name], folders[tables])


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_expected_row_count(runs, name, tables):
    assert runs[name, tables].result().rows.num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("tables", ["sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(
    runs, written, name, tables
):
    """Also check all write plans captured so far, since a job that publishes its output returns only a table scan."""
    result_plan = runs[name, tables].result().plan
    for plan in [result_plan, *(written.pop() for _ in range(len(written)))]:
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        ), plan
    assert ("MapInArrow" in result_plan) == (name == "flat_map_records")
