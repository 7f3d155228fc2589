"""Daily surface means for a region, optionally limited to a radius around a point."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from floatframe.functions.times import (
    truncate_to_day,
    end_of_day_exclusive,
    timestamp_literal,
)
from floatframe.operators.fleet import get_reports_as_of
from floatframe.operators.locate import locate_readings
from floatframe.operators.proximity import POINT, sum_within_radius
from floatframe.operators.readings import is_at_surface
from floatframe.operators.requests import REGION_LABELS
from floatframe.workspace import materialize

HISTORY_DAYS = 31
RADIUS_KM = 500.0
REGIONAL_SERIES_KEYS = ("parameter", "region_label")
SERIES_KEYS = [*REGIONAL_SERIES_KEYS, *POINT]


def history_start(run_date: dt.date) -> dt.date:
    return run_date - dt.timedelta(days=HISTORY_DAYS - 1)


def filter_date_range(
    df: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return the rows measured between ``start_date`` and ``end_date``, inclusive."""
    return df.filter(
        (col("measurement_date") >= timestamp_literal(start_date))
        & (col("measurement_date") < end_of_day_exclusive(end_date))
    )


def aggregate_surface_readings(
    readings: DataFrame, positions: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Count and sum the surface readings in the five oceans by parameter, day and location, and materialize the result."""
    surface_readings = filter_date_range(readings, start_date, end_date).filter(
        is_at_surface()
    )
    located = locate_readings(
        surface_readings,
        get_reports_as_of(positions, end_date),
        since=timestamp_literal(start_date),
    )
    grouped = located.filter(col("ocean_region").isin(*REGION_LABELS.values())).groupBy(
        "parameter",
        col("ocean_region").alias("region_label"),
        truncate_to_day().alias("date"),
        "latitude",
        "longitude",
    )
    return materialize(
        grouped.agg(count("*").alias("readings"), F.sum("value").alias("total"))
    )


def aggregate_recent_surface_readings(
    readings: DataFrame, positions: DataFrame, run_date: dt.date
) -> DataFrame:
    """Aggregate surface readings over the lookback window used by forecasts made on ``run_date``."""
    return aggregate_surface_readings(
        readings, positions, history_start(run_date), run_date
    )


def compute_daily_means(
    requested_series: DataFrame,
    surface_totals: DataFrame,
    keys: Sequence[str] = REGIONAL_SERIES_KEYS,
) -> DataFrame:
    """Compute the ``readings`` count and ``mean`` per ``date`` for each distinct series (``keys`` and point) in ``requested_series``."""
    series = requested_series.select(*keys, *POINT).distinct()
    sums = sum_within_radius(
        series, surface_totals, keys, RADIUS_KM, "date", ["readings", "total"]
    )
    return sums.withColumn("mean", col("total") / col("readings")).drop("total")
