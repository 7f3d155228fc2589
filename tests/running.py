"""Helpers for running jobs concurrently, since a single job on small tables leaves cores idle."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from floatframe.catalogue import discover_jobs

JOBS = discover_jobs()


def _find_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: statement for name in JOBS if (statement := _find_reference_sql(name))
}


@contextmanager
def started_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit jobs to a thread pool and yield their futures, keyed by job name.

    Only jobs named in the ``job`` parameter of the requesting module's selected tests are submitted.
    """

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            name: pool.submit(run_job, name)
            for name in dict.fromkeys(
                item.callspec.params["job"] for item in selected_tests
            )
        }
    finally:
        pool.shutdown(cancel_futures=True)
