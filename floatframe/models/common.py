"""Shared helpers for feature engineering, model fitting and model persistence."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, TypeVar

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, lit, sqrt

from floatframe.functions.geo import clamp
from floatframe.sources import editions

Model = TypeVar("Model", bound=MLReadable)
LinearModel = LinearRegressionModel | LogisticRegressionModel

# Physically plausible ranges for seawater. Model inputs are clamped to these so a stuck sensor cannot distort a fit.
PHYSICAL_RANGES = {
    "temperature": (-10.0, 45.0),
    "salinity": (0.0, 45.0),
    "oxygen": (0.0, 25.0),
}
RIDGE = 1e-3


def clamp_to_physical_range(value: Column, parameter: str) -> Column:
    return clamp(value, *PHYSICAL_RANGES[parameter])


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def fit_ridge(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> LinearRegressionModel | None:
    """Fit a ridge regression with the non-iterative normal equation solver. Return None if there are no examples."""
    if examples.isEmpty():
        return None
    train_df = examples.select(
        feature_vector(features).alias("features"), label.alias("label")
    )
    return LinearRegression(solver="normal", regParam=RIDGE).fit(train_df)


def linear_prediction(model: LinearModel | None, features: Sequence[Column]) -> Column:
    """Return the linear predictor as a column expression, or null if there is no model.

    A native expression stays within Spark's code generation and avoids building feature vectors.
    """
    if model is None:
        return lit(None).cast("double")
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    ]
    return sum(terms, lit(model.intercept))


def save_model(
    spark: SparkSession, model_dir: str, model: MLWritable | None, **metadata: Any
) -> None:
    """Publish a model with its ``metadata``. If ``model`` is None, record that no model could be trained."""
    write = model.save if model is not None else lambda path: None
    editions.publish(spark, model_dir, write, has_model=model is not None, **metadata)


def load_model(
    spark: SparkSession, model_dir: str, model_class: type[Model]
) -> tuple[Model | None, dict[str, Any]]:
    edition = editions.get_current_edition(spark, model_dir)
    return (
        model_class.load(edition.path) if edition.details["has_model"] else None
    ), edition.details
