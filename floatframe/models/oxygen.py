"""Predict dissolved oxygen from temperature, salinity and depth, for floats without an oxygen sensor."""

from __future__ import annotations

import itertools

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from floatframe.functions.geo import clamp
from floatframe.models.common import (
    fit_ridge,
    linear_prediction,
    load_model,
    clamp_to_physical_range,
    root_mean_square,
    save_model,
)
from floatframe.operators.profiles import levels
from floatframe.operators.readings import filter_by_quality
from floatframe.schemas import LEVEL_KEY

# Knots of the piecewise linear depth profile, in metres.
DEPTH_KNOTS = (0, 50, 100, 200, 300, 400, 500, 600, 800, 1000, 1250, 1500, 2000)


def build_oxygen_examples(readings: DataFrame) -> DataFrame:
    """Return the quality-filtered levels that have temperature and salinity, with ``measured_oxygen`` if available."""
    input_columns = ["temperature_celsius", "salinity_psu"]
    complete_levels = levels(filter_by_quality(readings)).dropna(subset=input_columns)
    return complete_levels.select(
        *LEVEL_KEY, *input_columns, col("oxygen_mg_per_l").alias("measured_oxygen")
    )


def _features() -> list[Column]:
    """Build solubility and depth features: cold, fresh water holds more oxygen, and consumption varies with depth."""
    temperature = clamp_to_physical_range(col("temperature_celsius"), "temperature")
    depth_terms = [
        clamp(col("depth_meters"), top, bottom) - top
        for top, bottom in itertools.pairwise(DEPTH_KNOTS)
    ]
    solubility_terms = [
        temperature,
        temperature * temperature,
        clamp_to_physical_range(col("salinity_psu"), "salinity"),
    ]
    return [*solubility_terms, *depth_terms]


def train(train_df: DataFrame, model_dir: str) -> None:
    examples = train_df.dropna(subset="measured_oxygen")
    oxygen = clamp_to_physical_range(col("measured_oxygen"), "oxygen")
    (mean,) = examples.agg(avg(oxygen)).first()
    save_model(
        train_df.sparkSession,
        model_dir,
        fit_ridge(examples, _features(), oxygen),
        training_mean=mean,
    )


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted_oxygen``, clamped to its non-negative physical range, and ``training_mean``."""
    model, metadata = load_model(df.sparkSession, model_dir, LinearRegressionModel)
    return df.withColumn(
        "predicted_oxygen", linear_prediction(model, _features())
    ).withColumns(
        {
            "predicted_oxygen": clamp_to_physical_range(
                col("predicted_oxygen"), "oxygen"
            ),
            "training_mean": lit(metadata["training_mean"]).cast("double"),
        }
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a training-mean baseline on levels with measured oxygen."""
    measured = col("measured_oxygen")
    return predictions.agg(
        count(measured).alias("levels"),
        root_mean_square(col("predicted_oxygen") - measured).alias("rmse"),
        root_mean_square(col("training_mean") - measured).alias("baseline_rmse"),
    )
