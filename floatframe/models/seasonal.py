"""Predict a parameter's surface values from location and season, with a 90% prediction interval."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    lit,
    percentile,
    radians,
    rint,
    sin,
    unix_date,
)

from floatframe.functions.geo import clamp
from floatframe.functions.times import truncate_to_day
from floatframe.models.common import (
    fit_ridge,
    linear_prediction,
    load_model,
    clamp_to_physical_range,
    root_mean_square,
    save_model,
)
from floatframe.operators.locate import locate_readings
from floatframe.operators.readings import (
    SURFACE_METERS,
    is_at_surface,
    filter_by_parameter,
    filter_by_quality,
)

BAND_QUANTILES = [0.05, 0.95]


def select_surface_observations(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the quality-filtered surface readings that have a position."""
    located = locate_readings(
        filter_by_quality(readings).filter(is_at_surface()),
        positions,
        ["latitude", "longitude"],
    )
    return located.dropna(subset="latitude").select(
        "parameter",
        "id",
        "measurement_date",
        "depth_meters",
        "latitude",
        "longitude",
        "value",
    )


def _features() -> list[Column]:
    """Build latitude and longitude harmonics, an annual cycle that flips sign between hemispheres, and a depth term."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    phase = unix_date(truncate_to_day()) * (2 * math.pi / 365.2425)
    lat_terms = [sin(lat_rad), *(cos(2 * order * lat_rad) for order in range(1, 5))]
    lon_terms = [
        cos(lat_rad) * trig_fn(order * lon_rad)
        for order in (1, 2)
        for trig_fn in (sin, cos)
    ]
    annual_terms = [
        sin(order * lat_rad) * trig_fn(phase)
        for order in (1, 2)
        for trig_fn in (sin, cos)
    ]
    return [
        *lat_terms,
        *lon_terms,
        *annual_terms,
        sin(phase),
        cos(phase),
        clamp(col("depth_meters"), 0, SURFACE_METERS),
    ]


def train(train_df: DataFrame, parameter: str, model_dir: str) -> None:
    """Fit and save one parameter's model. The prediction interval comes from quantiles of the training residuals."""
    examples = filter_by_parameter(train_df, parameter)
    value = clamp_to_physical_range(col("value"), parameter)
    features = _features()
    model = fit_ridge(examples, features, value)
    # Rounding bounds the cardinality of the residuals, so exact quantiles are cheap and deterministic.
    residual_quantiles = percentile(
        rint((value - linear_prediction(model, features)) * 1000) / 1000, BAND_QUANTILES
    )
    interval, mean = examples.agg(residual_quantiles, avg(value)).first()
    lower_offset, upper_offset = interval or (0.0, 0.0)
    save_model(
        train_df.sparkSession,
        model_dir,
        model,
        below=min(lower_offset, 0.0),
        above=max(upper_offset, 0.0),
        training_mean=mean,
    )


def predict(df: DataFrame, parameter: str, model_dir: str) -> DataFrame:
    """Return the parameter's rows with the saved model's ``predicted`` value, its interval and ``training_mean``."""
    model, metadata = load_model(df.sparkSession, model_dir, LinearRegressionModel)
    predictions = filter_by_parameter(df, parameter).withColumn(
        "predicted", linear_prediction(model, _features())
    )
    return predictions.withColumns(
        {
            "lower": col("predicted") + metadata["below"],
            "upper": col("predicted") + metadata["above"],
            "training_mean": lit(metadata["training_mean"]).cast("double"),
        }
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the model RMSE, training-mean baseline RMSE and prediction interval coverage per parameter."""
    value = col("value")
    return predictions.groupBy("parameter").agg(
        count("*").alias("readings"),
        root_mean_square(col("predicted") - value).alias("rmse"),
        root_mean_square(col("training_mean") - value).alias("baseline_rmse"),
        avg(value.between(col("lower"), col("upper")).cast("int")).alias(
            "band_coverage"
        ),
    )
