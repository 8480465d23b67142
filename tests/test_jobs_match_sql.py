"""Check that each job with a plain SQL equivalent returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from taskloom import plans
from taskloom.cli import JOBS
from taskloom.operators.ordering import MIN_SLICE_ROWS_SETTING
from taskloom.plain_sql import has_plain_sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def started_jobs(request, spark, sample_dir, awkward_dir):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(test: pytest.Function) -> pa.Table:
        job = JOBS[test.callspec.params["name"]]
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        if test.function is test_on_sample_data:
            return job(session, sample_dir).toArrow()
        session.conf.set(MIN_SLICE_ROWS_SETTING, "5")
        return job(session, awkward_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    yield {test: pool.submit(run_job, test) for test in selected_tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_jobs) -> pa.Table:
    return started_jobs[request.node].result()


@pytest.mark.parametrize("name", [name for name in JOBS if has_plain_sql(name)])
def test_on_sample_data(result, sample_dir, name):
    assert_matches_sql(result, name, sample_dir)


@pytest.mark.parametrize(
    "name", [name for name in plans.__all__ if has_plain_sql(name)]
)
def test_on_edge_case_data_with_skewed_groups_split(result, awkward_dir, name):
    assert result.num_rows > 0
    assert_matches_sql(result, name, awkward_dir)
