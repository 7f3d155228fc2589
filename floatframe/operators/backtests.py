"""Backtests that evaluate forecasts against subsequent float observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    regr_slope,
    struct,
    unix_date,
)

from floatframe.functions.times import EPOCH, truncate_to_day, truncate_to_month
from floatframe.operators.cache import with_payload
from floatframe.operators.history import (
    HISTORY_DAYS,
    REGIONAL_SERIES_KEYS,
    SERIES_KEYS,
    compute_daily_means,
    aggregate_surface_readings,
)
from floatframe.operators.locate import locate_readings
from floatframe.operators.readings import is_at_surface
from floatframe.operators.requests import REGION_LABELS, get_valid_requests
from floatframe.operators.skew import LookupTable
from floatframe.schemas import PARAMETERS
from floatframe.workspace import materialize


def backtest_by_lead_time(
    readings: DataFrame, positions: DataFrame, max_lead_days: int = 30
) -> DataFrame:
    """Run a rolling-origin backtest of the regional forecast against a persistence baseline, by lead time.

    All steps after the daily aggregation operate on one row per series and day, regardless of the number of readings.
    """
    series_keys = ["parameter", "ocean_region"]
    located = locate_readings(
        readings.filter(is_at_surface()), positions, ["ocean_region"]
    )
    daily_means = (
        located.filter(col("ocean_region").isin(*REGION_LABELS.values()))
        .groupBy(*series_keys, unix_date(truncate_to_day()).alias("day"))
        .agg(avg("value").alias("mean"))
    )
    series_window = Window.partitionBy(*series_keys).orderBy("day")
    slope = regr_slope("mean", "day").over(
        series_window.rangeBetween(1 - HISTORY_DAYS, 0)
    )
    targets = collect_list(struct("day", "mean")).over(
        series_window.rangeBetween(1, max_lead_days)
    )
    origins = daily_means.withColumns(
        {"slope": coalesce(slope, lit(0.0)), "targets": targets}
    )
    lead_days = col("target.day") - col("day")
    observed_change = col("target.mean") - col("mean")
    return (
        origins.withColumn("target", explode("targets"))
        .groupBy(*series_keys, lead_days.alias("lead_days"))
        .agg(
            count("*").alias("cases"),
            avg(F.abs(lead_days * col("slope") - observed_change)).alias("trend_mae"),
            avg(F.abs(observed_change)).alias("persistence_mae"),
        )
    )


def cached_forecast_errors(
    cache: DataFrame, readings: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute the bias and mean absolute error of each parseable cached forecast over the days with observations.

    Observed means are computed once for each series and month covered by a cached forecast.
    """
    forecasts = with_payload(get_valid_requests(cache, *PARAMETERS)).select(
        "id", *SERIES_KEYS, inline("payload.forecastData")
    )
    points = materialize(
        forecasts.dropna(subset=["date", "value"]).withColumn(
            "month", truncate_to_month("date")
        )
    )
    start_date, end_date = (
        day or EPOCH for day in points.agg(F.min("date"), F.max("date")).first()
    )
    surface_totals = aggregate_surface_readings(
        readings, positions, start_date, end_date
    ).withColumn("month", truncate_to_month("date"))
    observed = compute_daily_means(
        points, surface_totals, [*REGIONAL_SERIES_KEYS, "month"]
    ).drop("month")
    error = col("value") - col("mean")
    return (
        LookupTable(observed, [*SERIES_KEYS, "date"])
        .join(points)
        .groupBy("id", col("parameter").alias("prediction_type"))
        .agg(
            count("*").alias("points"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
        )
    )
