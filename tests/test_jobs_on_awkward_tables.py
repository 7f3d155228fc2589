"""Tests that jobs match their reference SQL on edge-case tables, using the code paths for large and skewed data."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.running import REFERENCE_SQL, started_jobs


@pytest.fixture(scope="module")
def results(request, strained, awkward_dir):
    with started_jobs(request, strained, awkward_dir) as futures:
        yield futures


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(job, results, awkward_dir):
    expected = run_sql(REFERENCE_SQL[job], awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[job].result(), expected)
