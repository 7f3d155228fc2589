"""Test that forecasting and anomaly detection recover known signals from synthetic data."""

import datetime as dt

import pytest

from floatframe.operators import forecasts, predictions
from floatframe.operators.events import cluster_anomaly_events
from floatframe.operators.history import aggregate_recent_surface_readings
from floatframe.operators.requests import (
    RANGE_DAYS,
    REGION_LABELS,
    TYPE_LABELS,
    get_valid_requests,
)
from floatframe.plans import anomalies, anomalies_sql, tracks, tracks_sql
from floatframe.plans.predictions import run_predictions
from floatframe.schemas import POSITIONS
from floatframe.sources.store import Store
from tests.building import (
    day,
    make_dataframe,
    reading,
    report,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql

RUN_DATE = day(40).date()


@pytest.fixture(scope="module")
def warming(spark, tmp_path_factory):
    """Build a store in which the Pacific temperature rises by 0.25 degrees per day.

    It has one request per combination of type, time range and region. Only the first request has coordinates.
    """
    requests = [
        {
            "prediction_type": prediction_type,
            "time_range": time_range,
            "ocean_region": region,
        }
        for prediction_type in TYPE_LABELS
        for time_range in RANGE_DAYS
        for region in REGION_LABELS
    ]
    requests[0] |= {"latitude": 0.0003, "longitude": -170.25}
    tables = {
        "argo_floats": [report("A", day(0), 1.0, -170.0, ocean_region="Pacific Ocean")],
        "temperature_data": [reading("A", day(n + 0.5), 10 + n / 4) for n in range(45)],
        "salinity_data": [reading("A", day(n), 35.0) for n in range(45)],
    }
    return Store(
        spark,
        write_tables(
            tmp_path_factory.mktemp("warming"), prediction_requests=requests, **tables
        ),
    )


@pytest.fixture(scope="module")
def fitted(warming):
    return predictions.fit_requests(
        warming.table("prediction_requests"),
        warming.readings(),
        warming.positions(),
        RUN_DATE,
    )


def test_linear_trend_is_extrapolated_exactly(fitted):
    records = sorted(predictions.build_result_records(fitted, RUN_DATE).collect())
    first = records[0]
    assert len(records) == 100
    assert [tuple(point) for point in first.historicalData + first.forecastData] == [
        (day(n).date(), 10 + n / 4) for n in range(10, 48)
    ]
    assert (len(first.historicalData), first.accuracy, first.confidence) == (
        31,
        100,
        100,
    )
    assert tuple(first.coordinates) == (0.0003, -170.25)


def test_explicit_slope_overrides_fitted_slope(warming):
    surface_df = aggregate_recent_surface_readings(
        warming.readings(), warming.positions(), RUN_DATE
    )
    fixed_slope_df = forecasts.with_fitted_series(
        get_valid_requests(warming.table("prediction_requests")),
        surface_df,
        RUN_DATE,
        slope=-1,
    )
    forecast_df = forecasts.explode_forecast(fixed_slope_df, RUN_DATE).where(
        "request_id = 1"
    )
    assert collect_sorted_rows(forecast_df, "day_no", "value") == [
        (n, 20.0 - n) for n in range(1, 8)
    ]


def test_summaries_include_only_available_fields(fitted):
    rows = sorted(
        predictions.summarise_predictions(fitted, RUN_DATE)
        .join(fitted.drop("prediction_type"), "request_id")
        .collect()
    )
    assert rows[0].summary == (
        "Surface temperature trend for the Pacific Ocean, 7 days forecast: increase. Backtest confidence is 100%."
        " Accuracy on the last week was 100%. The area is centred on the point (0.0003, -170.25)."
    )
    assert {row.trend for row in rows if row.parameter == "salinity"} == {
        "decrease",
        "stable",
    }
    for row in rows[1:]:
        assert row.region_label in row.summary
        assert (row.range_label.lower() in row.summary) == (
            row.prediction_type != "anomaly"
        )
        assert (row.trend in row.summary) == (row.parameter is not None)
        assert ("%" in row.summary) == (row.confidence is not None)
        assert "point" not in row.summary


def test_run_persists_trajectories_anomalies_and_rejected_requests(
    spark, awkward_dir, tmp_path
):
    records_df = run_predictions(spark, awkward_dir, str(tmp_path))
    output_store = Store(spark, str(tmp_path))
    assert_matches_sql(
        output_store.table("trajectory_answers"),
        tracks_sql.ANSWER_TRAJECTORY_REQUESTS,
        awkward_dir,
    )
    assert_matches_sql(
        output_store.table("anomaly_answers"),
        anomalies_sql.ANSWER_ANOMALY_REQUESTS,
        awkward_dir,
    )
    rejected_pdf = output_store.table("rejected_requests").toPandas()
    assert set(rejected_pdf.reject_reason) == {"type", "range", "region", "coordinates"}
    assert (
        records_df.count() + len(rejected_pdf)
        == Store(spark, awkward_dir).table("prediction_requests").count()
    )


def test_only_deviations_in_monitored_direction_are_anomalies(spark, tmp_path):
    rows = [
        reading(float_id, day(n), 8.0, 520.5)
        for float_id in ("up", "down")
        for n in range(40)
    ]
    rows += [reading("up", day(40), 12.0, 520.5), reading("down", day(40), 4.0, 520.5)]
    anomalies_df = anomalies.detect_anomalies(
        spark, write_tables(tmp_path, temperature_data=rows, oxygen_data=rows)
    )
    assert collect_sorted_rows(anomalies_df, "float_id", "type", "severity") == [
        ("down", "Oxygen Depletion", "High"),
        ("up", "Temperature Spike", "High"),
    ]
    assert all(
        "520.5 m" in text
        for (text,) in collect_sorted_rows(anomalies_df, "description")
    )


def test_anomaly_event_can_span_years_and_cross_date_line(spark):
    weeks = [dt.datetime(1969, 1, 1) + dt.timedelta(weeks=n) for n in range(150)]
    contiguous_reports = [
        report("chain", timestamp, 0.0, (170.0 + 2 * n + 180) % 360 - 180)
        for n, timestamp in enumerate(weeks)
    ]
    reports_with_gap = [
        report("broken", timestamp, 50.0, 0.0)
        for n, timestamp in enumerate(weeks)
        if n != 100
    ]
    positions_df = make_dataframe(
        spark, POSITIONS, contiguous_reports + reports_with_gap
    )
    anomalies_df = positions_df.selectExpr(
        "'oxygen' parameter", "*", "date(measurement_date) date", "'High' severity"
    )
    events_df = cluster_anomaly_events(anomalies_df, positions_df, slab_weeks=5)
    assert collect_sorted_rows(events_df, "event_id", "findings") == [
        (1, 150),
        (151, 100),
        (251, 49),
    ]


def test_trajectory_forecast_wraps_across_date_line(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        argo_floats=[
            report("A", day(38), 87.0, 178.0),
            report("A", day(40), 89.0, -180.0),
        ],
    )
    trajectory_df = tracks.forecast_trajectory(spark, data_dir, RUN_DATE, days=2)
    assert collect_sorted_rows(trajectory_df, "date", "latitude", "longitude") == [
        (day(41).date(), 90.0, -179.0),
        (day(42).date(), 90.0, -178.0),
    ]
