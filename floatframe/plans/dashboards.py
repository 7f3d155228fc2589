"""Dashboard jobs: statistics, comparisons and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floatframe.operators import maps, sketches, statistics
from floatframe.operators.readings import filter_by_parameter
from floatframe.operators.requests import REGION_LABELS
from floatframe.plans.common import resolve_output_folder
from floatframe.sources.editions import publish_table
from floatframe.sources.store import Store


def measurement_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each measured parameter overall and per region."""
    store = Store(spark, data_dir)
    return statistics.compute_parameter_statistics(store.readings(), store.positions())


def compare_profiles(
    spark: SparkSession, data_dir: str, baseline_region: str = "Indian Ocean"
) -> DataFrame:
    """Compare mean depth profiles between regions and between months."""
    store = Store(spark, data_dir)
    return statistics.compare_mean_profiles(
        store.readings(), store.positions(), baseline_region
    )


def compare_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly mean depth profiles into one column for each of the five oceans, for charting."""
    return statistics.pivot_by_region(compare_profiles(spark, data_dir), REGION_LABELS)


def grid_summary(
    spark: SparkSession, data_dir: str, cell_degrees: int = 5
) -> DataFrame:
    """Aggregate each parameter by grid cell, month and depth bin."""
    store = Store(spark, data_dir)
    return statistics.aggregate_to_grid(
        store.readings(), store.positions(), cell_degrees
    )


def dashboard_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish coverage, quality and surface metrics by region and month, with all subtotals."""
    store = Store(spark, data_dir)
    return publish_table(
        statistics.compute_coverage_rollup(store.readings(), store.positions()),
        resolve_output_folder(spark, output),
    )


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 5th and 95th percentiles of each parameter by region and depth bin."""
    store = Store(spark, data_dir)
    return statistics.compute_depth_quantiles(store.readings(), store.positions())


def approx_float_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily sketches and use them to estimate distinct floats and profiles per day, per month and overall."""
    daily_sketches = sketches.build_daily_sketches(Store(spark, data_dir).readings())
    return sketches.estimate_counts_by_period(
        publish_table(daily_sketches, resolve_output_folder(spark, output))
    )


def fill_grid_gaps(
    spark: SparkSession, data_dir: str, parameter: str = "temperature", rings: int = 5
) -> DataFrame:
    """Interpolate missing cells in monthly surface maps from their neighbours, one ring of cells per iteration."""
    store = Store(spark, data_dir)
    return maps.fill_gaps(
        maps.build_monthly_surface_map(
            filter_by_parameter(store.readings(), parameter), store.positions()
        ),
        rings,
    )
