"""Test each job against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starplay.catalog import jobs
from tests.support import (
    create_large_data_session,
    assert_matches_reference_sql,
    has_reference_sql,
)

JOBS = jobs()
JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if has_reference_sql(job)]

# Query planning dominates runtime on tables this small, so check several jobs concurrently.
MAX_CONCURRENT_JOBS = 5


def check(spark, name: str, tables: str, data_dir: str) -> None:
    session = (
        create_large_data_session(spark) if tables == "awkward" else spark.newSession()
    )
    result = JOBS[name](session, data_dir)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(result, JOBS[name], data_dir)
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def checks(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Submit checks for all selected tests to a thread pool; each test waits on its own future."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        case: pool.submit(check, spark, *case, data_dirs[case[1]])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_result_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_REFERENCE_SQL]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_empty_result(checks, name, tables):
    checks[name, tables].result()
