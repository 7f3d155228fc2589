"""Linear trend forecasts of daily series, and their backtest metrics.

Each series is fitted once, regardless of how many requests reference it. Its 31-day history is joined to the requests
as one array column, so history, forecast and metrics are all row-level expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    lag,
    lit,
    posexplode,
    regr_slope,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from floatframe.functions.numbers import round_half_up
from floatframe.operators.history import SERIES_KEYS, compute_daily_means
from floatframe.operators.skew import LookupTable

HOLDOUT_DAYS = 7
MIN_TRAINING_DAYS = 3
# Half-width of a 95% prediction interval, in standard deviations.
INTERVAL_Z_SCORE = 1.96
VALUE_DECIMALS = 2


def with_fitted_series(
    valid_requests: DataFrame,
    surface_totals: DataFrame,
    run_date: dt.date,
    slope: float | None = None,
) -> DataFrame:
    """Add each series' ``history``, ``slope`` and backtest metrics to the output of ``get_valid_requests``.

    ``surface_totals`` is the result of ``aggregate_recent_surface_readings``. ``slope``, in units per day,
    overrides the fitted trend.
    """
    daily_means = compute_daily_means(
        valid_requests.filter(col("parameter").isNotNull()), surface_totals
    )
    fitted = LookupTable(_fit_series(daily_means, run_date), SERIES_KEYS).join(
        valid_requests, "left", ["request_id"], weight=100
    )
    if slope is not None:
        fitted = fitted.withColumn("slope", lit(float(slope)))
    return fitted.withColumn("history", coalesce("history", array())).fillna(
        0, ["training_days", "test_days"]
    )


def _fit_series(daily_means: DataFrame, run_date: dt.date) -> DataFrame:
    """Fit a linear trend, returning one row per series. The backtest holds out the last week and trains on earlier days."""
    day_offset = datediff("date", lit(run_date))
    mean = col("mean")
    is_training = day_offset <= -HOLDOUT_DAYS
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_errors = daily_means.withColumns(
        {
            "change": when(is_training, mean - lag(mean).over(series_window)),
            "ahead": day_offset
            - F.max(when(is_training, day_offset)).over(unbounded_window),
            "start": F.last(when(is_training, mean), ignorenulls=True).over(
                unbounded_window
            ),
            "trend": regr_slope(when(is_training, mean), day_offset).over(
                unbounded_window
            ),
        }
    ).withColumns(
        {
            "error": when(
                ~is_training, F.abs(col("start") + col("ahead") * col("trend") - mean)
            ),
            "band": INTERVAL_Z_SCORE
            * stddev_samp("change").over(unbounded_window)
            * sqrt("ahead"),
        }
    )
    training_days = count_if(is_training)
    test_days = count_if(~is_training)
    has_enough_data = (training_days >= MIN_TRAINING_DAYS) & (test_days > 0)
    relative_error = try_divide(F.sum("error"), F.sum(when(~is_training, F.abs(mean))))
    accuracy = floor(100 * when(relative_error > 1, 0.0).otherwise(1 - relative_error))
    confidence = floor(
        try_divide(100 * count_if(col("error") <= col("band")), test_days)
    )
    return daily_errors.groupBy(*SERIES_KEYS).agg(
        sort_array(collect_list(struct("date", "readings", "mean"))).alias("history"),
        coalesce(regr_slope(mean, day_offset), lit(0.0)).alias("slope"),
        training_days.cast("int").alias("training_days"),
        test_days.cast("int").alias("test_days"),
        when(has_enough_data, accuracy).cast("int").alias("accuracy"),
        when(has_enough_data, confidence).cast("int").alias("confidence"),
    )


def _round_for_display(value: Column) -> Column:
    return round_half_up(value, VALUE_DECIMALS)


def _last_observation() -> Column:
    return try_element_at("history", lit(-1))


def last_history_value() -> Column:
    return _round_for_display(_last_observation()["mean"])


def forecast_value(date: Column) -> Column:
    """Extrapolate linearly from the last observed mean to ``date``. The result is null if there is no history."""
    last = _last_observation()
    return _round_for_display(
        last["mean"] + col("slope") * datediff(date, last["date"])
    )


def history_points() -> Column:
    """Return a fitted request's history as an array of ``date`` and rounded ``value`` structs."""
    return transform(
        "history",
        lambda point: struct(
            point["date"].alias("date"),
            _round_for_display(point["mean"]).alias("value"),
        ),
    )


def _forecast_dates(run_date: dt.date) -> Column:
    dates = sequence(
        date_add(lit(run_date), 1), date_add(lit(run_date), "horizon_days")
    )
    return when(size("history") > 0, dates).otherwise(array())


def forecast_points(run_date: dt.date) -> Column:
    """Return a fitted request's forecast as an array of ``date`` and ``value`` structs, empty if there is no history."""
    return transform(
        _forecast_dates(run_date),
        lambda date: struct(date.alias("date"), forecast_value(date).alias("value")),
    )


def explode_history(fitted: DataFrame) -> DataFrame:
    exploded = fitted.select("request_id", inline("history"))
    return exploded.select(
        "request_id", "date", "readings", _round_for_display(col("mean")).alias("value")
    )


def explode_forecast(fitted: DataFrame, run_date: dt.date) -> DataFrame:
    exploded = fitted.withColumn("date", explode(_forecast_dates(run_date)))
    day_no = datediff("date", lit(run_date))
    return exploded.select(
        "request_id",
        "date",
        day_no.alias("day_no"),
        forecast_value(col("date")).alias("value"),
    )


def build_chart_rows(fitted: DataFrame, run_date: dt.date) -> DataFrame:
    """Return one row per request and date, with historical and forecast values in separate columns."""
    points = posexplode(concat(history_points(), forecast_points(run_date))).alias(
        "place", "point"
    )
    is_historical = col("point.date") <= lit(run_date)
    return fitted.select("request_id", points).select(
        "request_id",
        "point.date",
        (col("place") + 1).alias("point_no"),
        when(is_historical, col("point.value")).alias("historical_value"),
        when(~is_historical, col("point.value")).alias("forecast_value"),
    )
