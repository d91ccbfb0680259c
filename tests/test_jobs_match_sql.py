"""Tests that jobs match their reference SQL on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkmill.cli import get_jobs
from tests.comparison import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since one small job leaves most cores idle."""

    def compare(job_name, data_dir):
        job = JOBS_WITH_SQL[job_name]
        assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
