"""Backfills for the streaming jobs.

Each backfill replays stored tables through its job in several batches, restarting the query between batches, and
returns the job's output table. The job can then resume from the same ``output`` and its ``inbox`` folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from floatframe.operators.history import aggregate_recent_surface_readings
from floatframe.plans.common import NOW, resolve_output_folder
from floatframe.schemas import IMPORT_LOG, PARAMETERS, POSITIONS
from floatframe.sources.store import Store
from floatframe.streaming import fleet, intake, readings
from floatframe.streaming.runner import Inbox, replay

_READING_TABLES = [parameter.table for parameter in PARAMETERS.values()]


def _backfill(
    source: Store,
    output: str | None,
    tables: Sequence[str],
    job: Callable[..., StreamingQuery],
    *job_args: object,
) -> Store:
    store = source.clone(resolve_output_folder(source.spark, output))
    inbox = Inbox(source.spark, f"{store.root}/inbox")
    replay(source, tables, inbox, lambda: job(inbox, store, *job_args))
    return store


def stream_latest_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each float's latest position and reading timestamps as reports and readings arrive."""
    store = _backfill(
        Store(spark, data_dir),
        output,
        [POSITIONS, *_READING_TABLES],
        fleet.keep_latest_activity,
    )
    return fleet.LATEST_ACTIVITY.read(store)


def stream_regional_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain report and distinct float counts per region over ten-day sliding windows."""
    store = _backfill(
        Store(spark, data_dir), output, [POSITIONS], fleet.keep_regional_activity
    )
    return store.table(fleet.REGIONAL_ACTIVITY)


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each float's reports into sessions to reveal reporting gaps and lost floats."""
    store = _backfill(
        Store(spark, data_dir), output, [POSITIONS], fleet.keep_reporting_sessions
    )
    return fleet.REPORTING_SESSIONS.read(store)


def stream_daily_surface(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily surface means per region, ignoring duplicate readings."""
    source = Store(spark, data_dir)
    store = _backfill(
        source, output, _READING_TABLES, readings.keep_daily_surface, source.positions()
    )
    return store.table(readings.DAILY_SURFACE).drop("total")


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming reading deviates from its float's running baseline at that depth."""
    return _backfill(
        Store(spark, data_dir), output, _READING_TABLES, readings.keep_alerts
    ).table(readings.ALERTS)


def stream_import_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV files exactly once as file notifications arrive and return per-file import statistics."""
    source = Store(spark, data_dir)
    store = _backfill(
        source,
        output,
        ["import_files"],
        intake.keep_importing,
        lambda: source.table("import_lines"),
    )
    imported_files = store.table(IMPORT_LOG).filter(col("rows_imported") > 0)
    return imported_files.select(
        "file_id", "data_type", "rows_imported", "floats", "first_date", "last_date"
    )


def ingest_and_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest NetCDF files as they arrive and update each float's summary and profile vector for retrieval."""
    return intake.FLOAT_INDEX.read(
        _backfill(
            Store(spark, data_dir), output, ["netcdf_files"], intake.keep_ingesting
        )
    )


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: dt.datetime = NOW,
) -> DataFrame:
    """Serve incoming prediction requests from the cache, computing and caching results on a cache miss."""
    source = Store(spark, data_dir)
    surface_aggregates = aggregate_recent_surface_readings(
        source.readings(), source.positions(), now.date()
    )
    store = _backfill(
        source,
        output,
        ["prediction_requests"],
        intake.keep_answering,
        lambda day: surface_aggregates,
        lambda: now,
    )
    return store.table(intake.ANSWERS)
