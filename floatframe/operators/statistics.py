"""Summary statistics of readings by region, month, depth and grid cell."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    lag,
    lit,
    percentile_approx,
    try_divide,
    var_pop,
    when,
)

from floatframe.functions.columns import alias_columns
from floatframe.functions.geo import floor_to_grid
from floatframe.functions.numbers import pooled_stddev
from floatframe.functions.times import truncate_to_month
from floatframe.operators.locate import locate_readings, locate_profiles
from floatframe.operators.readings import GOOD_FLAG, is_at_surface, depth_bin
from floatframe.schemas import PROFILE_KEY

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _aggregate_profile_bins(
    readings: DataFrame, positions: DataFrame, columns: list[str]
) -> DataFrame:
    """Aggregate by profile and depth bin, then join the position ``columns`` and drop rows missing any of them."""
    aggregates = {
        "size": count("*"),
        "total": F.sum("value"),
        "low": F.min("value"),
        "high": F.max("value"),
    }
    bins = readings.groupBy(*PROFILE_KEY, depth_bin().alias("depth_bin")).agg(
        *alias_columns(aggregates)
    )
    return (
        locate_profiles(bins, positions, columns)
        .dropna(subset=columns)
        .withColumn("month", truncate_to_month())
    )


def _value_aggregates() -> list[Column]:
    """Return mean, min and max expressions over the output of ``_aggregate_profile_bins``."""
    mean = F.sum("total") / F.sum("size")
    return alias_columns(
        {"mean_value": mean, "min_value": F.min("low"), "max_value": F.max("high")}
    )


def _locate_in_named_regions(readings: DataFrame, positions: DataFrame) -> DataFrame:
    located = locate_readings(readings, positions, ["ocean_region"]).filter(
        col("ocean_region").isNotNull()
    )
    return located.withColumn("depth_bin", depth_bin())


def compute_parameter_statistics(
    readings: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute each parameter's statistics overall (scope ``all``) and by region (scope ``region``).

    Readings are pre-aggregated to one row per profile before the join to positions.
    """
    profiles = readings.groupBy(*PROFILE_KEY).agg(
        count("*").alias("size"),
        F.sum("value").alias("total"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    grouped = locate_profiles(profiles, positions, ["ocean_region"]).groupingSets(
        [["parameter"], ["parameter", "ocean_region"]], "parameter", "ocean_region"
    )
    aggregates = {
        "readings": F.sum("size"),
        "floats": count_distinct("float_id"),
        "min_value": F.min("low"),
        "max_value": F.max("high"),
        "mean_value": F.sum("total") / F.sum("size"),
        "stddev_value": pooled_stddev(col("size"), col("total"), col("variance")),
        "first_date": F.min("measurement_date"),
        "last_date": F.max("measurement_date"),
    }
    scope = (
        when(grouping("ocean_region") == 1, "all").otherwise("region").alias("scope")
    )
    summary = grouped.agg(scope, *alias_columns(aggregates))
    has_variance = (col("min_value") < col("max_value")).cast("int")
    return summary.withColumn(
        "stddev_value", col("stddev_value") * has_variance
    ).select("parameter", "scope", "ocean_region", *aggregates)


def compare_mean_profiles(
    readings: DataFrame, positions: DataFrame, baseline_region: str
) -> DataFrame:
    """Compare mean depth profiles by region and month with ``baseline_region`` and with the previous month.

    The windows run over the aggregated means, so each window partition has one row per region or per month.
    """
    means = (
        _aggregate_profile_bins(readings, positions, ["ocean_region"])
        .groupBy("parameter", "ocean_region", "month", "depth_bin")
        .agg(F.sum("size").alias("readings"), *_value_aggregates())
    )
    mean = col("mean_value")
    region_window = Window.partitionBy("parameter", "month", "depth_bin")
    month_window = Window.partitionBy("parameter", "ocean_region", "depth_bin").orderBy(
        "month"
    )
    baseline = F.max(when(col("ocean_region") == baseline_region, mean)).over(
        region_window
    )
    prev_mean = when(
        lag("month").over(month_window) == add_months("month", -1),
        lag(mean).over(month_window),
    )
    return means.withColumns(
        {"region_diff": mean - baseline, "month_diff": mean - prev_mean}
    )


def pivot_by_region(comparison: DataFrame, regions: Mapping[str, str]) -> DataFrame:
    """Pivot ``compare_mean_profiles`` output to one mean column per region. ``regions`` maps column name to region."""
    filtered = comparison.filter(col("ocean_region").isin(*regions.values()))
    pivoted = filtered.groupBy("parameter", "month", "depth_bin").pivot(
        "ocean_region", list(regions.values())
    )
    return pivoted.max("mean_value").withColumnsRenamed(
        {region: name for name, region in regions.items()}
    )


def aggregate_to_grid(
    readings: DataFrame, positions: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Aggregate each parameter by month, grid cell and depth bin."""
    located = _aggregate_profile_bins(readings, positions, ["latitude", "longitude"])
    return located.groupBy(
        "parameter",
        "month",
        floor_to_grid(col("latitude"), cell_degrees).alias("cell_lat"),
        floor_to_grid(col("longitude"), cell_degrees).alias("cell_lon"),
        "depth_bin",
    ).agg(
        F.sum("size").alias("readings"),
        count_distinct("float_id").alias("floats"),
        *_value_aggregates(),
    )


def compute_coverage_rollup(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute coverage, quality and surface metrics by region and month, with all subtotals.

    The cube's fourfold expansion is applied last, after aggregating to one row per float, region and month.
    """
    is_good = col("quality_flag") == GOOD_FLAG
    surface_value = when(is_good & is_at_surface(), col("value"))
    partial_aggregates = {
        "readings": count("*"),
        "good_readings": count_if(is_good),
        "surface_total": F.sum(surface_value),
        "surface_readings": count(surface_value),
    }
    profiles = readings.groupBy(*PROFILE_KEY).agg(*alias_columns(partial_aggregates))
    float_months = (
        locate_profiles(profiles, positions, ["ocean_region"])
        .groupBy(
            "parameter", "ocean_region", truncate_to_month().alias("month"), "float_id"
        )
        .agg(
            count("*").alias("profiles"),
            *[F.sum(name).alias(name) for name in partial_aggregates],
        )
    )
    levels = {
        "region_month": ["ocean_region", "month"],
        "region": ["ocean_region"],
        "month": ["month"],
        "total": [],
    }
    grouped = float_months.groupingSets(
        [["parameter", *columns] for columns in levels.values()],
        "parameter",
        "ocean_region",
        "month",
    )
    aggregates = {
        "readings": F.sum("readings"),
        "good_readings": F.sum("good_readings"),
        "floats": count_distinct("float_id"),
        "profiles": F.sum("profiles"),
        "surface_mean": try_divide(F.sum("surface_total"), F.sum("surface_readings")),
    }
    level = lit(list(levels))[grouping_id()].alias("level")
    rollup = grouped.agg(level, *alias_columns(aggregates))
    return rollup.select("parameter", "level", "ocean_region", "month", *aggregates)


def compute_depth_quantiles(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles by region and depth bin, using sketches that merge across tasks."""
    keys = ["parameter", "ocean_region", "depth_bin"]
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = [percentiles[index].alias(name) for index, name in enumerate(QUANTILES)]
    return (
        _locate_in_named_regions(readings, positions)
        .groupBy(*keys)
        .agg(count("*").alias("readings"), *estimates)
    )
