"""Tests that every job handles empty input tables."""

import pytest

from tests.building import write_tables
from tests.running import JOBS, started_jobs

EMPTY_INPUT_ROW_COUNTS = {"scan_tables": 8, "region_float_statistics": 6}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    with started_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_input(job, results):
    assert results[job].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
