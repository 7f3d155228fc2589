"""Validate prediction requests against the supported options."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from floatframe.functions.columns import map_lookup
from floatframe.functions.geo import is_valid_coordinate
from floatframe.schemas import PARAMETERS

# Allowed request codes, with their display labels and the length in days of each time range.
TYPE_LABELS = {
    "temperature": "Temperature (°C)",
    "salinity": "Salinity (PSU)",
    "oxygen": "Dissolved Oxygen (mg/L)",
    "trajectory": "Float Trajectory",
    "anomaly": "Anomaly Detection",
}
RANGE_LABELS = {
    "7days": "7 Days Forecast",
    "30days": "30 Days Forecast",
    "3months": "3 Months Forecast",
    "1year": "1 Year Projection",
}
RANGE_DAYS = {"7days": 7, "30days": 30, "3months": 90, "1year": 365}
REGION_LABELS = {
    "pacific": "Pacific Ocean",
    "atlantic": "Atlantic Ocean",
    "indian": "Indian Ocean",
    "arctic": "Arctic Ocean",
    "southern": "Southern Ocean",
}

# Request form fields. Requests that match on all of them (null-safe) produce the same result.
REQUEST_FIELDS = [
    "prediction_type",
    "ocean_region",
    "time_range",
    "latitude",
    "longitude",
]


def _reject_reason() -> Column:
    def is_allowed(name: str, choices: dict[str, str]) -> Column:
        return col(name).isNotNull() & col(name).isin(*choices)

    return (
        when(~is_allowed("prediction_type", TYPE_LABELS), "type")
        .when(~is_allowed("time_range", RANGE_LABELS), "range")
        .when(~is_allowed("ocean_region", REGION_LABELS), "region")
        .when(~is_valid_coordinate(col("latitude"), col("longitude")), "coordinates")
    )


def range_days() -> Column:
    return map_lookup(col("time_range"), RANGE_DAYS)


def _derived_columns() -> dict[str, Column]:
    return {
        "type_label": map_lookup(col("prediction_type"), TYPE_LABELS),
        "range_label": map_lookup(col("time_range"), RANGE_LABELS),
        # Trajectory predictions have no time series of values.
        "horizon_days": when(col("prediction_type") == "trajectory", 0).otherwise(
            range_days()
        ),
        "region_label": map_lookup(col("ocean_region"), REGION_LABELS),
        "has_point": col("latitude").isNotNull() & col("longitude").isNotNull(),
    }


def with_validation(requests: DataFrame) -> DataFrame:
    """Add ``reject_reason`` for the first failed check, or the labels, horizon and ``has_point`` if all pass."""
    is_valid = col("reject_reason").isNull()
    derived_columns = {
        name: when(is_valid, column) for name, column in _derived_columns().items()
    }
    return requests.withColumn("reject_reason", _reject_reason()).withColumns(
        derived_columns
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn("reject_reason", _reject_reason()).filter(
        col("reject_reason").isNotNull()
    )


def get_valid_requests(requests: DataFrame, *types: str) -> DataFrame:
    """Return valid requests with their labels and horizon, optionally filtered to ``types``.

    ``point_lat`` and ``point_lon`` are set only if both coordinates are non-null; ``parameter`` only for value forecasts.
    """
    type_col = col("prediction_type")
    valid = requests.filter(
        _reject_reason().isNull() & type_col.isin(*(types or TYPE_LABELS))
    ).withColumns(_derived_columns())
    return valid.withColumns(
        {
            "parameter": when(type_col.isin(*PARAMETERS), type_col),
            "point_lat": when(col("has_point"), col("latitude")),
            "point_lon": when(col("has_point"), col("longitude")),
        }
    )
