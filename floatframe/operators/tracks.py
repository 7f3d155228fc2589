"""Float trajectories, region visits and drift extrapolation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    desc,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from floatframe.functions.geo import clamp, distance_km, wrap_longitude
from floatframe.functions.times import days_between, hours_between
from floatframe.operators.fleet import REPORT_ORDER, get_reports_as_of
from floatframe.operators.sequences import Sequences
from floatframe.operators.skew import top_k_per_key

FIX_COLUMNS = ("measurement_date", "latitude", "longitude")


def build_trajectories(positions: DataFrame) -> DataFrame:
    """Return each report with its sequence number ``seq``, incoming leg distance, speed and cumulative distance."""
    previous = col("before")
    leg_km = distance_km(
        previous["latitude"], previous["longitude"], col("latitude"), col("longitude")
    )
    tracks = (
        Sequences.of(
            positions.select("id", "float_id", *FIX_COLUMNS), ["float_id"], REPORT_ORDER
        )
        .with_previous(before=struct(*FIX_COLUMNS))
        .with_columns(leg_km=leg_km)
        .with_running_sum(seq=lit(1), cumulative_km=col("leg_km"))
        .rows()
    )
    speed = try_divide(
        "leg_km", hours_between(previous["measurement_date"], col("measurement_date"))
    )
    return tracks.select(
        "id",
        "float_id",
        "seq",
        *FIX_COLUMNS,
        "leg_km",
        speed.alias("speed_kmh"),
        "cumulative_km",
    )


def compute_region_visits(positions: DataFrame) -> DataFrame:
    """Sessionize each float's reports into region visits. Reports with a null region are skipped and end no visit."""
    reports = positions.filter(col("ocean_region").isNotNull()).select(
        "float_id", *REPORT_ORDER, "ocean_region"
    )
    numbered = (
        Sequences.of(reports, ["float_id"], REPORT_ORDER)
        .with_previous(region_before=col("ocean_region"))
        .with_columns(arrives=~col("ocean_region").eqNullSafe(col("region_before")))
        .with_running_sum(visit_no=col("arrives").cast("long"))
        .rows()
    )
    # Copy each visit's first report into the previous visit, to derive next_region without a self-join.
    visit_offset = explode(
        when(col("arrives") & (col("visit_no") > 1), lit([0, 1])).otherwise(lit([0]))
    )
    in_visit = col("back") == 0
    return (
        numbered.withColumn("back", visit_offset)
        .groupBy(
            "float_id",
            (col("visit_no") - col("back")).alias("visit_no"),
            when(in_visit, col("ocean_region"))
            .otherwise(col("region_before"))
            .alias("ocean_region"),
        )
        .agg(
            F.min(when(in_visit, col("measurement_date"))).alias("first_date"),
            F.max(when(in_visit, col("measurement_date"))).alias("last_date"),
            count_if(in_visit).alias("reports"),
            F.max(when(~in_visit, col("ocean_region"))).alias("next_region"),
        )
    )


def estimate_recent_drift(
    positions: DataFrame, run_date: dt.date, n_legs: int = 5
) -> DataFrame:
    """Return each float's latest report as of ``run_date`` and mean velocity (degrees/day) over its last ``n_legs``."""
    reports = get_reports_as_of(positions, run_date).select(
        "float_id", "id", *FIX_COLUMNS, "ocean_region"
    )
    recent_reports = top_k_per_key(
        reports, ["float_id"], [desc(name) for name in REPORT_ORDER], n_legs + 1
    )
    latest_first = Window.partitionBy("float_id").orderBy("rank")
    deltas = {
        "north": col("latitude") - lead("latitude").over(latest_first),
        "east": wrap_longitude(col("longitude") - lead("longitude").over(latest_first)),
    }
    days = days_between(F.min("measurement_date"), F.max("measurement_date"))
    latest = [
        min_by(name, "rank").alias(name) for name in (*FIX_COLUMNS, "ocean_region")
    ]
    velocity = [
        coalesce(try_divide(F.sum(axis), days), lit(0.0)).alias(f"{axis}_per_day")
        for axis in deltas
    ]
    return (
        recent_reports.withColumns(deltas).groupBy("float_id").agg(*latest, *velocity)
    )


def extrapolate_position(date: Column) -> tuple[Column, Column]:
    """Extrapolate the latitude and longitude of an ``estimate_recent_drift`` row to the start of ``date``."""
    days = days_between(col("measurement_date"), date.cast("timestamp_ntz"))
    return (
        clamp(col("latitude") + col("north_per_day") * days, -90, 90),
        wrap_longitude(col("longitude") + col("east_per_day") * days),
    )


def extrapolate_tracks(
    positions: DataFrame, run_date: dt.date, days: int = 30
) -> DataFrame:
    """Extrapolate each float's daily position for ``days`` days after ``run_date``."""
    dates = explode(sequence(date_add(lit(run_date), 1), date_add(lit(run_date), days)))
    latitude, longitude = extrapolate_position(col("date"))
    daily = estimate_recent_drift(positions, run_date).withColumn("date", dates)
    return daily.select(
        "float_id", "date", latitude.alias("latitude"), longitude.alias("longitude")
    )
