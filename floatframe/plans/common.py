"""Shared defaults and helpers for jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from floatframe.sources.store import Store
from floatframe.workspace import new_temp_path

# Jobs never read the system clock, so reruns are deterministic. Pass ``run_date`` or ``now`` to override.
RUN_DATE = dt.date(2023, 4, 30)
NOW = dt.datetime(2023, 4, 30, 12)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_temp_path(spark, "output")


def get_or_clone_store(spark: SparkSession, data_dir: str, output: str | None) -> Store:
    """Return the job's target store in ``output``, cloning it from ``data_dir`` if it does not exist."""
    return Store(spark, data_dir).clone(resolve_output_folder(spark, output))
