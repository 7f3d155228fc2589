"""Build result records, summaries and per-area findings for prediction requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, date_add, lit, lower, struct, when

from floatframe.functions.columns import map_lookup
from floatframe.functions.geo import is_valid_coordinate
from floatframe.functions.text import format_plain_decimal, format_template
from floatframe.functions.times import timestamp_literal
from floatframe.operators.anomalies import findings
from floatframe.operators.fleet import get_latest_reports, get_reports_as_of
from floatframe.operators.forecasts import (
    forecast_points,
    forecast_value,
    history_points,
    last_history_value,
    with_fitted_series,
)
from floatframe.operators.history import (
    RADIUS_KM,
    filter_date_range,
    history_start,
    aggregate_recent_surface_readings,
)
from floatframe.operators.locate import locate_readings
from floatframe.operators.proximity import POINT, nearest, join_within_radius
from floatframe.operators.requests import range_days, get_valid_requests
from floatframe.operators.skew import LookupTable
from floatframe.operators.tracks import (
    FIX_COLUMNS,
    extrapolate_position,
    estimate_recent_drift,
)
from floatframe.workspace import materialize

# Summary sentence templates by prediction type. A sentence is omitted if any of its fields is null.
_CONFIDENCE_TEMPLATE = "Backtest confidence is {confidence}%."
SUMMARY_TEMPLATES = {
    "temperature": (
        "Surface temperature trend for the {region}, {range}: {trend}.",
        _CONFIDENCE_TEMPLATE,
        "Accuracy on the last week was {accuracy}%.",
    ),
    "salinity": (
        "Surface salinity trend for the {region}, {range}: {trend}.",
        _CONFIDENCE_TEMPLATE,
    ),
    "oxygen": (
        "Surface dissolved oxygen trend for the {region}, {range}: {trend}.",
        _CONFIDENCE_TEMPLATE,
    ),
    "trajectory": (
        "Floats in the {region} are carried along their recent drift for the {range}.",
    ),
    "anomaly": (
        "The past month's readings from the {region} were checked against each float's own record.",
    ),
}
POINT_TEMPLATE = "The area is centred on the point ({latitude}, {longitude})."


def fit_requests(
    requests: DataFrame, readings: DataFrame, positions: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return valid requests with their fitted series, used as the ``fitted`` argument throughout this module."""
    return with_fitted_series(
        get_valid_requests(requests),
        aggregate_recent_surface_readings(readings, positions, run_date),
        run_date,
    )


def result_struct(run_date: dt.date) -> Column:
    """Build the nine-field result struct for a fitted request."""
    point = struct(col("point_lat").alias("lat"), col("point_lon").alias("lon"))
    return struct(
        col("type_label").alias("type"),
        col("region_label").alias("region"),
        col("range_label").alias("timeRange"),
        "confidence",
        "accuracy",
        history_points().alias("historicalData"),
        forecast_points(run_date).alias("forecastData"),
        when(col("has_point"), point).alias("coordinates"),
        col("prediction_type").alias("predictionType"),
    )


def build_result_records(fitted: DataFrame, run_date: dt.date) -> DataFrame:
    return fitted.select("request_id", result_struct(run_date).alias("result")).select(
        "request_id", "result.*"
    )


def summarise_predictions(fitted: DataFrame, run_date: dt.date) -> DataFrame:
    """Return each prediction's ``trend`` and text ``summary``. A flat forecast counts as a decrease."""
    last_values = {
        "last_history": last_history_value(),
        "last_forecast": forecast_value(date_add(lit(run_date), "horizon_days")),
    }
    trend = (
        when(col("last_forecast").isNull(), "stable")
        .when(col("last_forecast") > col("last_history"), "increase")
        .otherwise("decrease")
    )
    fields = {
        "region": col("region_label"),
        "range": lower("range_label"),
        "latitude": format_plain_decimal(col("point_lat")),
        "longitude": format_plain_decimal(col("point_lon")),
        **{name: col(name) for name in ("trend", "confidence", "accuracy")},
    }
    summaries_by_type = {
        prediction_type: concat_ws(
            " ",
            *[
                format_template(template, **fields)
                for template in (*templates, POINT_TEMPLATE)
            ],
        )
        for prediction_type, templates in SUMMARY_TEMPLATES.items()
    }
    summary = map_lookup(col("prediction_type"), summaries_by_type).alias("summary")
    trends = fitted.withColumns(last_values).withColumn("trend", trend)
    return trends.select(
        "request_id", "prediction_type", *last_values, "trend", summary
    )


def _deduplicate_requests(valid_requests: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate requests by area and ``extra_keys``, keeping the smallest request id."""
    areas = valid_requests.groupBy(
        "region_label", "latitude", "longitude", *POINT, *extra_keys
    )
    return areas.agg(F.min("request_id").alias("request_id")).drop(
        "latitude", "longitude"
    )


def _join_within_areas(areas: DataFrame, located: DataFrame, row_id: str) -> DataFrame:
    labelled = located.dropna(subset="ocean_region").withColumnRenamed(
        "ocean_region", "region_label"
    )
    return join_within_radius(areas, labelled, ["region_label"], RADIUS_KM, row_id)


def trajectory_answers(
    requests: DataFrame, positions: DataFrame, run_date: dt.date
) -> DataFrame:
    """Extrapolate the drift of the floats currently in each requested area to the end of the time range."""
    areas = _deduplicate_requests(
        get_valid_requests(requests, "trajectory"), "time_range"
    )
    end_date = date_add(lit(run_date), range_days())
    area_floats = _join_within_areas(
        areas.withColumn("end_date", end_date),
        estimate_recent_drift(positions, run_date),
        "float_id",
    )
    end_latitude, end_longitude = extrapolate_position(col("end_date"))
    return area_floats.select(
        "request_id",
        "float_id",
        col("latitude").alias("start_latitude"),
        col("longitude").alias("start_longitude"),
        "end_date",
        end_latitude.alias("end_latitude"),
        end_longitude.alias("end_longitude"),
    )


def anomaly_answers(
    requests: DataFrame, readings: DataFrame, positions: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return each requested area's anomalies in the lookback window, using each float's full history as a baseline."""
    start_date = history_start(run_date)
    recent_anomalies = materialize(
        findings(readings, judged=filter_date_range(readings, start_date, run_date))
    )
    located = locate_readings(
        recent_anomalies,
        get_reports_as_of(positions, run_date),
        since=timestamp_literal(start_date),
    )
    area_anomalies = _join_within_areas(
        _deduplicate_requests(get_valid_requests(requests, "anomaly")), located, "id"
    )
    return area_anomalies.select(
        "request_id",
        "parameter",
        "id",
        "float_id",
        "date",
        "type",
        "severity",
        "description",
    )


def find_floats_near_requests(
    requests: DataFrame, positions: DataFrame, run_date: dt.date, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest floats, by latest reported position, for each request with valid coordinates."""
    points = requests.filter(
        is_valid_coordinate(col("latitude"), col("longitude"))
    ).select(
        "request_id",
        col("latitude").alias("point_lat"),
        col("longitude").alias("point_lon"),
    )
    neighbours = nearest(
        points,
        get_latest_reports(get_reports_as_of(positions, run_date), FIX_COLUMNS),
        k,
        tie_break="float_id",
    )
    return (
        LookupTable(neighbours, POINT)
        .join(points, row_id=["request_id"])
        .select(
            "request_id",
            "rank",
            "float_id",
            "distance_km",
            "latitude",
            "longitude",
            "measurement_date",
        )
    )
