"""Jobs that query, populate, purge and validate the prediction cache."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from floatframe.operators.backtests import cached_forecast_errors
from floatframe.operators.cache import look_up_requests, deserialize_entries
from floatframe.operators.history import aggregate_recent_surface_readings
from floatframe.plans.common import NOW, get_or_clone_store
from floatframe.schemas import PREDICTION_CACHE
from floatframe.sources.maintenance import fill_cache, purge_cache
from floatframe.sources.store import Store


def lookup_predictions(
    spark: SparkSession, data_dir: str, now: dt.datetime = NOW
) -> DataFrame:
    """Look up the latest unexpired cached prediction for each valid request, and flag cache misses."""
    store = Store(spark, data_dir)
    return look_up_requests(
        store.table("prediction_requests"), store.table(PREDICTION_CACHE), now
    )


def store_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: dt.datetime = NOW,
) -> DataFrame:
    """Compute predictions for cache misses, store them as JSON and return the new entries."""
    source = Store(spark, data_dir)
    surface_aggregates = aggregate_recent_surface_readings(
        source.readings(), source.positions(), now.date()
    )
    with get_or_clone_store(spark, data_dir, output).transaction() as transaction:
        return fill_cache(
            transaction, source.table("prediction_requests"), surface_aggregates, now
        )


def purge_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: dt.datetime = NOW,
) -> DataFrame:
    """Evict expired and superseded cache entries and return the remaining ones."""
    with get_or_clone_store(spark, data_dir, output).transaction() as transaction:
        return purge_cache(transaction, now)


def restore_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize cached JSON predictions into typed records, and flag malformed entries."""
    return deserialize_entries(Store(spark, data_dir).table(PREDICTION_CACHE))


def verify_cached_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cached forecasts against subsequent float observations."""
    store = Store(spark, data_dir)
    return cached_forecast_errors(
        store.table(PREDICTION_CACHE), store.readings(), store.positions()
    )
