"""Lookup and search jobs for position reports and readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from floatframe.archive import Archive
from floatframe.functions.times import DateTimeLike
from floatframe.operators.locate import LOCATION_COLUMNS, locate_readings
from floatframe.operators.lookups import (
    DEFAULT_LIMIT,
    run_batch_lookups,
    filter_readings,
    filter_reports,
    page,
)
from floatframe.operators.readings import (
    get_latest_profiles,
    filter_by_float_region,
    filter_by_parameter,
    find_orphan_readings,
    filter_by_quality,
)
from floatframe.operators.search import find_readings_in_box, compute_search_stats
from floatframe.operators.unions import union_all
from floatframe.schemas import LEVEL_KEY, PARAMETERS, get_parameter
from floatframe.sources.store import Store

_READING_COLUMNS = ["parameter", "id", *LEVEL_KEY, "value"]


def float_page(
    spark: SparkSession,
    data_dir: str,
    region: str | None = "Pacific Ocean",
    status: str | None = "active",
    limit: int = DEFAULT_LIMIT,
    offset: int = 20,
) -> DataFrame:
    """Return a page of position reports, newest first, filtered by region and status."""
    return Archive(Store(spark, data_dir)).reports(region, status, limit, offset)


def filter_floats(
    spark: SparkSession,
    data_dir: str,
    region: str | None = "Indian Ocean",
    status: str | None = "active",
) -> DataFrame:
    """Filter position reports by region and status, for bulk use where order does not matter."""
    return filter_reports(Store(spark, data_dir).positions(), region, status)


def filter_measurements(
    spark: SparkSession,
    data_dir: str,
    parameter: str = "temperature",
    float_id: str | None = None,
    start: DateTimeLike | None = "2023-01-01",
    end: DateTimeLike | None = "2023-03-31",
) -> DataFrame:
    """Return a parameter's readings in an inclusive date range, numbered newest first, with no row limit."""
    return Archive(Store(spark, data_dir)).readings(
        parameter, float_id, start, end, limit=-1
    )


def recent_measurements(
    spark: SparkSession,
    data_dir: str,
    parameters: Sequence[str] = tuple(PARAMETERS),
    float_id: str | None = None,
    start: DateTimeLike | None = "2023-01-01",
    end: DateTimeLike | None = "2023-03-31",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest readings for each parameter in an inclusive date range."""
    filtered_readings = filter_readings(
        Store(spark, data_dir).readings(start, end), float_id, start, end
    )
    pages = union_all(
        page(filter_by_parameter(filtered_readings, name), limit) for name in parameters
    )
    return pages.select(
        "parameter", "row_no", *_READING_COLUMNS[1:], "quality_flag", "extra"
    )


def recent_measurements_in_region(
    spark: SparkSession,
    data_dir: str,
    parameter: str = "temperature",
    region: str = "Pacific Ocean",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest readings of floats that have reported from a region, repeated per matching report."""
    return Archive(Store(spark, data_dir)).readings(
        parameter, region=region, limit=limit
    )


def measurement_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all single-float lookups in one batch, each with its own parameter, date range and row limit."""
    store = Store(spark, data_dir)
    return run_batch_lookups(store.table("search_requests"), store.readings())


def all_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three reading tables into one long-format table."""
    return Store(spark, data_dir).readings()


def filter_quality(
    spark: SparkSession, data_dir: str, flags: Sequence[int] = (1,)
) -> DataFrame:
    """Return readings whose quality flag is in ``flags``."""
    return filter_by_quality(Store(spark, data_dir).readings(), flags).select(
        *_READING_COLUMNS, "quality_flag"
    )


def measurements_in_region(
    spark: SparkSession, data_dir: str, region: str = "Indian Ocean"
) -> DataFrame:
    """Return one row per reading for floats that have ever reported from a region."""
    store = Store(spark, data_dir)
    matched_readings = filter_by_float_region(
        store.readings(), store.positions(), region
    )
    return matched_readings.select(
        *_READING_COLUMNS, "quality_flag", "ocean_region", "matching_reports"
    )


def orphan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with no matching float in the position table."""
    store = Store(spark, data_dir)
    return find_orphan_readings(store.readings(), store.positions()).select(
        *_READING_COLUMNS
    )


def latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in the latest profile for each float and parameter."""
    return get_latest_profiles(Store(spark, data_dir).readings()).select(
        *_READING_COLUMNS, "quality_flag"
    )


def locate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its float's last reported position and region as of the reading time."""
    store = Store(spark, data_dir)
    return locate_readings(store.readings(), store.positions()).select(
        *_READING_COLUMNS, "report_id", "report_date", *LOCATION_COLUMNS
    )


def search_profiles(
    spark: SparkSession,
    data_dir: str,
    parameter: str = "salinity",
    start: DateTimeLike = "2023-03-01",
    end: DateTimeLike = "2023-04-01",
    latitudes: tuple[float, float] = (-5.0, 5.0),
    longitudes: tuple[float, float] = (-180.0, 180.0),
) -> DataFrame:
    """Readings by area and period; by default, salinity near the equator in March 2023."""
    store = Store(spark, data_dir)
    parameter_spec = get_parameter(parameter)
    readings = store.table(parameter_spec.table, start, end)
    matched_readings = find_readings_in_box(
        readings, store.positions(), start, end, latitudes, longitudes
    )
    return matched_readings.select(
        "id", *LEVEL_KEY, parameter_spec.value_column, "quality_flag", *LOCATION_COLUMNS
    )


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per search request, filtering by parameter, area, date range, depth and float."""
    store = Store(spark, data_dir)
    return compute_search_stats(
        store.table("search_requests"), store.readings(), store.positions()
    )
