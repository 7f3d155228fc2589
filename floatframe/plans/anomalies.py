"""Jobs for anomaly detection, event clustering and outlier-robust baselines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from floatframe.operators.anomalies import findings
from floatframe.operators.baselines import sigma_clip
from floatframe.operators.events import cluster_anomaly_events
from floatframe.operators.predictions import anomaly_answers
from floatframe.plans.common import RUN_DATE
from floatframe.sources.store import Store


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature spikes, salinity drops and oxygen depletions against each float's baseline at that depth."""
    return findings(Store(spark, data_dir).readings()).drop("measurement_date")


def answer_anomaly_requests(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return the last 31 days of anomalies in each request's region or around its coordinates."""
    store = Store(spark, data_dir)
    return anomaly_answers(
        store.table("prediction_requests"),
        store.readings(),
        store.positions(),
        run_date,
    )


def anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalies that are adjacent in space and time into events, such as a spreading warm patch."""
    store = Store(spark, data_dir)
    return cluster_anomaly_events(findings(store.readings()), store.positions())


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each float's mean and standard deviation per depth bin after iterative sigma clipping."""
    return sigma_clip(Store(spark, data_dir).readings())
