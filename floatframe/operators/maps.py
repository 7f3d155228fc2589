"""Iterative algorithms on a 2-degree global grid: gap filling and fleet distribution forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    datediff,
    floor,
    inline,
    lead,
    lit,
    struct,
    when,
)

from floatframe.functions.geo import grid_cell, wrap_longitude
from floatframe.functions.times import truncate_to_day, truncate_to_month
from floatframe.operators.fleet import REPORT_ORDER, get_reports_as_of
from floatframe.operators.locate import locate_readings
from floatframe.operators.readings import is_at_surface, filter_by_quality
from floatframe.operators.skew import greatest_per_key
from floatframe.workspace import materialize

CELL_DEGREES = 2
CELL_KEYS = ["cell_lat", "cell_lon"]


def build_monthly_surface_map(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Average one parameter's good-quality surface readings by month and grid cell."""
    located = locate_readings(
        filter_by_quality(readings).filter(is_at_surface()),
        positions,
        ["latitude", "longitude"],
    )
    gridded = located.filter(col("latitude").isNotNull()).withColumns(
        grid_cell(CELL_DEGREES)
    )
    return gridded.groupBy(truncate_to_month().alias("month"), *CELL_KEYS).agg(
        avg("value").alias("value")
    )


def fill_gaps(cells: DataFrame, iterations: int = 5) -> DataFrame:
    """Iteratively fill empty cells in each monthly map with the mean of their populated edge-adjacent neighbours.

    ``fill_round`` is 0 for measured cells. Each cell emits its value to itself and its neighbours, so an iteration
    is a single aggregation and the query plan stays linear.
    """
    offsets = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)]
    target_cells = [
        struct(
            (col("cell_lat") + lat_offset * CELL_DEGREES).alias("cell_lat"),
            wrap_longitude(col("cell_lon") + lon_offset * CELL_DEGREES)
            .cast("int")
            .alias("cell_lon"),
            lit((lat_offset, lon_offset) == (0, 0)).alias("own"),
        )
        for lat_offset, lon_offset in offsets
    ]
    is_same_cell = col("own")
    filled = cells.withColumn("fill_round", lit(0))
    for iteration in range(1, iterations + 1):
        contributions = filled.select(
            "month", "value", "fill_round", inline(array(*target_cells))
        )
        filled = (
            contributions.filter(col("cell_lat").between(-90, 90 - CELL_DEGREES))
            .groupBy("month", *CELL_KEYS)
            .agg(
                coalesce(F.max(when(is_same_cell, col("value"))), avg("value")).alias(
                    "value"
                ),
                coalesce(
                    F.max(when(is_same_cell, col("fill_round"))), lit(iteration)
                ).alias("fill_round"),
            )
        )
    return filled


def forecast_fleet_distribution(
    positions: DataFrame, run_date: dt.date, steps: int = 9, step_days: int = 10
) -> DataFrame:
    """Forecast the expected number of floats per cell after ``steps`` periods.

    Uses a Markov chain built from observed transitions. A cell with no observed outgoing transitions is an
    absorbing state.
    """
    transitions = materialize(_count_transitions(positions, run_date, step_days))
    probabilities = materialize(_compute_transition_probabilities(transitions))
    distribution = (
        transitions.filter("is_latest")
        .groupBy(*CELL_KEYS)
        .agg(F.sum("count").cast("double").alias("expected_floats"))
    )
    for _ in range(steps):
        # Safe to broadcast: the grid has 16,200 cells regardless of fleet size.
        flows = probabilities.join(broadcast(distribution), CELL_KEYS)
        distribution = flows.groupBy(
            *[col("to")[name].alias(name) for name in CELL_KEYS]
        ).agg(F.sum(col("expected_floats") * col("chance")).alias("expected_floats"))
    return distribution


def _count_transitions(
    positions: DataFrame, run_date: dt.date, step_days: int
) -> DataFrame:
    """Count (float, period) pairs by source cell, destination cell and ``is_latest``.

    ``to`` is the float's cell in the next period, or null if it has no report in that period. ``is_latest`` marks
    the float's last period.
    """
    period = floor((datediff(truncate_to_day(), lit(run_date)) - 1) / step_days)
    reports = get_reports_as_of(positions, run_date).withColumns(
        {"period": period, **grid_cell(CELL_DEGREES)}
    )
    latest_per_period = greatest_per_key(
        reports.select("float_id", "period", *REPORT_ORDER, *CELL_KEYS),
        ["float_id", "period"],
        REPORT_ORDER,
    )
    # Each float has at most one row per period, so the number of periods bounds the window partition size.
    float_window = Window.partitionBy("float_id").orderBy("period")
    next_period = lead("period").over(float_window)
    transitions = latest_per_period.select(
        *CELL_KEYS,
        when(
            next_period == col("period") + 1,
            lead(struct(*CELL_KEYS)).over(float_window),
        ).alias("to"),
        next_period.isNull().alias("is_latest"),
    )
    return transitions.groupBy(*transitions.columns).count()


def _compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute transition probabilities (``chance``), with at most one row per source and destination cell."""
    observed_count = when(col("to").isNotNull(), col("count"))
    pair_counts = transitions.groupBy(
        *CELL_KEYS, coalesce("to", struct(*CELL_KEYS)).alias("to")
    ).agg(F.sum(observed_count).alias("seen"))
    total_outgoing = F.sum("seen").over(Window.partitionBy(*CELL_KEYS))
    probability = when(total_outgoing.isNull(), 1.0).otherwise(
        col("seen") / total_outgoing
    )
    return pair_counts.select(*CELL_KEYS, "to", probability.alias("chance")).filter(
        col("chance").isNotNull()
    )
