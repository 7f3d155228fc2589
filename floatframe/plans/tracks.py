"""Jobs for float trajectories, proximity searches and drift forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from floatframe.operators import tracks
from floatframe.operators.maps import forecast_fleet_distribution
from floatframe.operators.matchups import find_closest_matches
from floatframe.operators.predictions import (
    find_floats_near_requests,
    trajectory_answers,
)
from floatframe.operators.thinning import thin_tracks
from floatframe.plans.common import RUN_DATE
from floatframe.sources.store import Store


def float_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each float's track with leg distance, speed and cumulative distance."""
    return tracks.build_trajectories(Store(spark, data_dir).positions())


def region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each float's track into visits, grouping consecutive reports from the same region."""
    return tracks.compute_region_visits(Store(spark, data_dir).positions())


def simplify_tracks(
    spark: SparkSession, data_dir: str, tolerance_km: float = 25.0
) -> DataFrame:
    """Simplify each track for map display, staying within ``tolerance_km`` of its reported positions."""
    return thin_tracks(Store(spark, data_dir).positions(), tolerance_km)


def forecast_trajectory(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Forecast each float's daily position by extrapolating its recent drift."""
    return tracks.extrapolate_tracks(Store(spark, data_dir).positions(), run_date, days)


def answer_trajectory_requests(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Find the floats in each requested area and forecast their positions at the end of the time range."""
    store = Store(spark, data_dir)
    return trajectory_answers(
        store.table("prediction_requests"), store.positions(), run_date
    )


def drift_spread(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Forecast the fleet's distribution in 90 days from historical transitions between grid cells."""
    return forecast_fleet_distribution(Store(spark, data_dir).positions(), run_date)


def nearest_floats(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE, k: int = 5
) -> DataFrame:
    """Find the ``k`` floats nearest to each requested point."""
    store = Store(spark, data_dir)
    return find_floats_near_requests(
        store.table("prediction_requests"), store.positions(), run_date, k
    )


def float_matchups(
    spark: SparkSession, data_dir: str, radius_km: float = 200.0, hours: float = 120.0
) -> DataFrame:
    """Match each report to the closest report from another float within ``radius_km`` and ``hours``."""
    return find_closest_matches(Store(spark, data_dir).positions(), radius_km, hours)
