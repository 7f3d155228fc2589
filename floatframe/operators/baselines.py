"""Outlier-robust baselines: the mean and standard deviation after iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnan,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from floatframe.functions.numbers import array_sum, pooled_stddev
from floatframe.operators.anomalies import BASELINE_KEY
from floatframe.operators.readings import depth_bin
from floatframe.operators.skew import LookupTable
from floatframe.operators.unions import union_all
from floatframe.workspace import materialize

# Maximum size of a group that is clipped as a single array (800 kB).
MAX_ARRAY_VALUES = 100_000


def sigma_clip(
    readings: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` sample standard deviations from their baseline group's mean.

    ``rounds`` counts the iterations that removed at least one value. Nearly all groups are small and run all their
    iterations in a single expression after one shuffle. The few large groups are never collected into arrays: they are
    clipped by repeated distributed aggregation.
    """
    values = readings.select(
        "parameter", "float_id", depth_bin().alias("depth_bin"), "id", "value"
    )
    large_groups = LookupTable(
        values.groupBy(*BASELINE_KEY).count().filter(col("count") > MAX_ARRAY_VALUES),
        BASELINE_KEY,
        counted_in="count",
    )
    if large_groups.table.isEmpty():
        return _clip_as_arrays(values, sigmas, max_iterations)
    small_group_stats = _clip_as_arrays(
        large_groups.join(values, "left_anti"), sigmas, max_iterations
    )
    large_group_stats = _clip_by_aggregation(
        large_groups.join(values, "left_semi"), sigmas, max_iterations
    )
    return small_group_stats.unionByName(large_group_stats)


def _apply_with_moments(
    array: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to an array's mean and sample standard deviation.

    Each underlying sum is bound in ``aggregate``'s finish function, so it is computed once however often it is used.
    """
    size = F.size(array)

    def finish_with_sum(total: Column) -> Column:
        mean = total / size
        return aggregate(
            array,
            lit(0.0),
            lambda acc, value: acc + (value - mean) * (value - mean),
            lambda sum_squares: func(
                mean, sqrt(sum_squares / greatest(size - 1, lit(1)))
            ),
        )

    return aggregate(array, lit(0.0), lambda acc, value: acc + value, finish_with_sum)


def _clip_once(array: Column, sigmas: float) -> Column:
    def remove_outliers(mean: Column, stddev: Column) -> Column:
        return F.filter(array, lambda value: F.abs(value - mean) <= sigmas * stddev)

    return _apply_with_moments(array, remove_outliers)


def _clip_as_arrays(values: DataFrame, sigmas: float, max_iterations: int) -> DataFrame:
    def build_state(
        remaining: Column, size_before: Column, iterations: Column
    ) -> Column:
        return struct(
            remaining.alias("left"),
            size_before.alias("size_before"),
            iterations.alias("passes"),
        )

    def update_state(state: Column, iteration: Column) -> Column:
        size = F.size(state["left"])
        next_state = build_state(_clip_once(state["left"], sigmas), size, iteration)
        return when(size < state["size_before"], next_state).otherwise(state)

    initial_state = build_state(col("values"), F.size("values") + 1, lit(0))
    final_state = aggregate(
        sequence(lit(1), lit(max_iterations)), initial_state, update_state
    )
    arrays = values.groupBy(*BASELINE_KEY).agg(collect_list("value").alias("values"))
    clipped = arrays.select(
        *BASELINE_KEY,
        F.size("values").cast("long").alias("readings"),
        inline(F.array(final_state)),
    )
    inliers, size = col("left"), F.size("left")
    has_variance = (array_min(inliers) < array_max(inliers)).cast("int")
    return clipped.select(
        *BASELINE_KEY,
        "readings",
        size.cast("long").alias("kept"),
        (col("passes") - (size == col("size_before")).cast("int")).alias("rounds"),
        (array_sum(inliers) / size).alias("mean_value"),
        when(
            size > 1,
            _apply_with_moments(inliers, lambda mean, stddev: stddev * has_variance),
        ).alias("stddev_value"),
    )


def _clip_by_aggregation(
    values: DataFrame, sigmas: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip over a histogram. A group's inliers always form an interval, so each iteration only narrows its bounds."""
    histogram = materialize(
        values.groupBy(*BASELINE_KEY, "value").agg(count("*").alias("copies"))
    )
    frequency = col("copies")
    value = col("value")
    low = col("low")
    high = col("high")
    has_variance = (F.min(value) < F.max(value)).cast("int")
    agg_exprs = [
        F.sum(frequency).alias("kept"),
        (F.sum(frequency * value) / F.sum(frequency)).alias("mean_value"),
        (pooled_stddev(frequency, frequency * value, lit(0.0)) * has_variance).alias(
            "stddev_value"
        ),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    lower_bound, upper_bound = (
        col("mean_value") + sign * sigmas * col("stddev_value") for sign in (-1, 1)
    )
    has_outliers = (
        (low < high)
        & ~isnan("stddev_value")
        & ((low < lower_bound) | (high > upper_bound))
    )
    initial_state = (
        histogram.groupBy(*BASELINE_KEY)
        .agg(*agg_exprs)
        .withColumns({"readings": col("kept"), "rounds": lit(0)})
    )
    state, converged = materialize(initial_state), []
    for iteration in range(1, max_iterations + 1):
        active = state.filter(has_outliers)
        if active.isEmpty():
            break
        converged.append(state.filter(~has_outliers))
        joined = LookupTable(active, BASELINE_KEY).join(histogram, row_id=["value"])
        inliers = joined.filter(
            value.between(greatest(low, lower_bound), least(high, upper_bound))
        )
        state = materialize(
            inliers.groupBy(*BASELINE_KEY, "readings")
            .agg(*agg_exprs)
            .withColumn("rounds", lit(iteration))
        )
    return union_all([*converged, state]).drop("low", "high")
