"""Jobs that process prediction requests and backtest the forecast model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floatframe.operators import forecasts, predictions
from floatframe.operators.backtests import backtest_by_lead_time
from floatframe.operators.history import history_start
from floatframe.operators.requests import with_validation, rejected_requests
from floatframe.plans.common import RUN_DATE, resolve_output_folder
from floatframe.sources.downloads import read_downloads, write_downloads
from floatframe.sources.store import Store
from floatframe.workspace import run_concurrently


def _fit_from_source(
    source: Store, run_date: dt.date, requests: DataFrame | None = None
) -> DataFrame:
    requests = source.table("prediction_requests") if requests is None else requests
    recent_readings = source.readings(history_start(run_date), run_date)
    return predictions.fit_requests(
        requests, recent_readings, source.positions(), run_date
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the supported options and add its labels and forecast horizon."""
    return with_validation(Store(spark, data_dir).table("prediction_requests")).select(
        "request_id",
        "reject_reason",
        "type_label",
        "range_label",
        "horizon_days",
        "region_label",
        "has_point",
    )


def daily_history(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return 31 days of daily surface means for each forecast request's region and optional point."""
    return forecasts.explode_history(_fit_from_source(Store(spark, data_dir), run_date))


def forecast(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Forecast daily temperature, salinity or oxygen over each request's horizon."""
    return forecasts.explode_forecast(
        _fit_from_source(Store(spark, data_dir), run_date), run_date
    )


def forecast_scores(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Compute accuracy and confidence percentages by backtesting each request on its last week of history."""
    scored = _fit_from_source(Store(spark, data_dir), run_date).filter(
        col("parameter").isNotNull()
    )
    return scored.select(
        "request_id", "training_days", "test_days", "accuracy", "confidence"
    )


def combine_series(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Combine each request's history and forecast into one time series for charting."""
    return forecasts.build_chart_rows(
        _fit_from_source(Store(spark, data_dir), run_date), run_date
    )


def prediction_summaries(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return a text summary of each prediction's trend."""
    return predictions.summarise_predictions(
        _fit_from_source(Store(spark, data_dir), run_date), run_date
    )


def export_forecast_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export each request's history and forecast as a CSV download and return the rows read back."""
    folder = resolve_output_folder(spark, output)
    write_downloads(
        _fit_from_source(Store(spark, data_dir), run_date), run_date, folder
    )
    return read_downloads(spark, folder)


def answer_requests(
    requests: DataFrame, run_date: dt.date, source: Store, results: Store
) -> None:
    """Process all five request types using ``source``, replacing four tables in ``results`` in one commit."""
    positions = source.positions()
    table_builders = {
        "prediction_results": lambda: predictions.build_result_records(
            _fit_from_source(source, run_date, requests), run_date
        ),
        "trajectory_answers": lambda: predictions.trajectory_answers(
            requests, positions, run_date
        ),
        "anomaly_answers": lambda: predictions.anomaly_answers(
            requests, source.readings(), positions, run_date
        ),
        "rejected_requests": lambda: rejected_requests(requests),
    }
    with results.transaction() as txn:
        run_concurrently(
            source.spark,
            lambda name: txn.replace(name, table_builders[name]()),
            table_builders,
        )


def run_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Write one result per valid request, with trajectories, anomalies and rejected requests in separate tables."""
    source = Store(spark, data_dir)
    results = Store.create(spark, resolve_output_folder(spark, output))
    answer_requests(source.table("prediction_requests"), run_date, source, results)
    return results.table("prediction_results")


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the regional trend forecast from every historical day and measure its error by lead time."""
    store = Store(spark, data_dir)
    return backtest_by_lead_time(store.readings(), store.positions())
