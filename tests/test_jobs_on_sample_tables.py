"""Tests that every job expressible in SQL matches its reference SQL on the sample tables."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.running import REFERENCE_SQL, started_jobs


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    with started_jobs(request, spark, sample_dir) as futures:
        yield futures


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(job, results, sample_dir):
    expected = run_sql(REFERENCE_SQL[job], sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[job].result(), expected)
