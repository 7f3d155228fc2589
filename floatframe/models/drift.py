"""Predict where a float will surface next, using a regression on its recent velocities."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    explode,
    greatest,
    hypot,
    inline,
    lit,
    percentile_approx,
    radians,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from floatframe.functions.columns import alias_columns
from floatframe.functions.geo import EARTH_RADIUS_KM, clamp, distance_km, wrap_longitude
from floatframe.functions.times import MICROS_PER_DAY, epoch_micros
from floatframe.models.common import (
    fit_ridge,
    linear_prediction,
    load_model,
    save_model,
)
from floatframe.operators.sequences import Sequences
from floatframe.operators.skew import greatest_per_key
from floatframe.operators.tracks import FIX_COLUMNS
from floatframe.schemas import DIVE_KEY

# A speed above this (1.7 m/s) indicates an outlier position fix rather than a real current.
MAX_KM_PER_DAY = 150.0
_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
_DIRECTIONS = ("north", "east")


def build_dive_examples(positions: DataFrame) -> DataFrame:
    """Build one example per dive after a float's first, with lag features and the observed velocity in ``came``.

    Predictions start from the ``origin_*`` columns: the previous fix or, if that looks like an outlier, the one before.
    """
    fixes = _with_lagged_positions(positions, count=3).dropna(subset="lat1")
    velocity, velocity_lag1, velocity_lag2 = (
        _velocity(lag + 1, lag) for lag in range(3)
    )
    is_outlier = col("last").isNull() & col("older").isNotNull()
    origin_columns = {
        f"origin_{name}": when(is_outlier, col(f"{name}2")).otherwise(col(f"{name}1"))
        for name in ("lat", "lon", "day")
    }
    examples = fixes.withColumns(
        {"came": velocity, "last": velocity_lag1, "older": velocity_lag2}
    ).withColumns(origin_columns)
    derived_columns = {
        "latitude": col("lat0"),
        "longitude": col("lon0"),
        "moved_km": distance_km(*map(col, ("lat1", "lon1", "lat0", "lon0"))),
        "days": col("day0") - col("origin_day"),
        "last": coalesce("last", "older"),
        "older": coalesce("older", "last"),
    }
    return examples.select(
        "id",
        *DIVE_KEY,
        "came",
        "origin_lat",
        "origin_lon",
        *alias_columns(derived_columns),
    )


def _with_lagged_positions(positions: DataFrame, count: int) -> DataFrame:
    """Return one row per dive with ``lat0``, ``lon0``, ``day0`` and their values at lags 1 to ``count``."""
    dives = greatest_per_key(
        positions.select("id", "float_id", *FIX_COLUMNS), DIVE_KEY, ["id"]
    )
    numbered = (
        Sequences.of(dives, ["float_id"], ["measurement_date"])
        .with_running_sum(seq=lit(1))
        .rows()
    )
    fields = {
        "lat": col("latitude"),
        "lon": col("longitude"),
        "day": epoch_micros() / MICROS_PER_DAY,
    }
    exploded = numbered.withColumns(fields).withColumn(
        "age", explode(lit(list(range(count + 1))))
    )

    def value_at_lag(lag: int, name: str) -> Column:
        return F.max(when(col("age") == lag, col(name)))

    columns = {name: value_at_lag(0, name) for name in ("id", "measurement_date")}
    columns |= {
        f"{name}{lag}": value_at_lag(lag, name)
        for lag in range(count + 1)
        for name in fields
    }
    return (
        exploded.groupBy("float_id", col("seq") + col("age"))
        .agg(*alias_columns(columns))
        .dropna(subset="id")
    )


def _velocity(start_lag: int, end_lag: int) -> Column:
    """Return the ``north`` and ``east`` velocity in km/day between two fixes, or null if undefined or implausible."""
    delta_lat, delta_lon, days = (
        col(f"{name}{end_lag}") - col(f"{name}{start_lag}")
        for name in ("lat", "lon", "day")
    )
    north = try_divide(delta_lat * _KM_PER_DEGREE, days)
    east = try_divide(
        wrap_longitude(delta_lon)
        * _KM_PER_DEGREE
        * _longitude_scale(f"lat{start_lag}"),
        days,
    )
    return when(
        hypot(north, east) <= MAX_KM_PER_DAY,
        struct(north.alias("north"), east.alias("east")),
    )


def _longitude_scale(latitude_column: str) -> Column:
    return greatest(cos(radians(latitude_column)), lit(0.01))


def _features(velocity_lag1: Column, velocity_lag2: Column) -> list[Column]:
    """Return one direction's lagged velocities, both raw and decayed by the forecast horizon."""
    velocities = [
        coalesce(velocity, lit(0.0)) for velocity in (velocity_lag1, velocity_lag2)
    ]
    return [
        *velocities,
        *(velocity / (1 + col("days") / 30) for velocity in velocities),
    ]


def train(train_df: DataFrame, model_dir: str) -> None:
    """Fit and save the drift model. Both directions share coefficients, so each dive yields two examples."""
    components = [
        struct(
            *[col(name)[direction].alias(name) for name in ("came", "last", "older")]
        )
        for direction in _DIRECTIONS
    ]
    examples = train_df.dropna(subset=["came", "last"]).select(
        "days", inline(array(*components))
    )
    save_model(
        train_df.sparkSession,
        model_dir,
        fit_ridge(examples, _features(col("last"), col("older")), col("came")),
    )


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted_latitude`` and ``predicted_longitude``. Without a model, assume no drift."""
    model, _ = load_model(df.sparkSession, model_dir, LinearRegressionModel)
    north, east = (
        zeroifnull(
            linear_prediction(
                model, _features(col("last")[direction], col("older")[direction])
            )
        )
        * (col("days") / _KM_PER_DEGREE)
        for direction in _DIRECTIONS
    )
    return df.withColumns(
        {
            "predicted_latitude": clamp(col("origin_lat") + north, -90, 90),
            "predicted_longitude": wrap_longitude(
                col("origin_lon") + east / _longitude_scale("origin_lat")
            ),
        }
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the median position error of the model and of a last-known-position baseline."""
    error_km = distance_km(
        *map(
            col, ("latitude", "longitude", "predicted_latitude", "predicted_longitude")
        )
    )
    return predictions.agg(
        F.count("*").alias("reports"),
        percentile_approx(error_km, 0.5).alias("median_miss_km"),
        percentile_approx("moved_km", 0.5).alias("baseline_median_miss_km"),
    )
