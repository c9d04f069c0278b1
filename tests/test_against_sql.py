"""Test that every job with a reference SQL query matches it on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from loanscope import jobs
from loanscope.expected_sql import has_expected_sql
from tests.comparing import assert_same_table, expected_table
from tests.scaling_down import in_tiny_slices

JOBS = [name for name in jobs.__all__ if has_expected_sql(name)]


@pytest.fixture(
    scope="module", params=["medium_dir", "awkward_dir", "one_class_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward_dir):
    """Return a future per selected job. Jobs this small mostly wait, so they run concurrently."""
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_jobs = dict.fromkeys(item.callspec.params["job"] for item in test_items)

    def run_job(job):
        return getattr(jobs, job)(spark, data_dir).toArrow()

    slicing_context = (
        in_tiny_slices(spark) if data_dir == awkward_dir else nullcontext()
    )
    with slicing_context, ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in selected_jobs}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_expected_sql(results, data_dir, job):
    assert_same_table(results[job].result(), expected_table(job, data_dir))
