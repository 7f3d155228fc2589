"""Detect readings that deviate from their float's baseline at the same depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, stddev_samp, try_divide, when

from floatframe.functions.columns import map_lookup
from floatframe.functions.text import format_template
from floatframe.functions.times import truncate_to_day
from floatframe.operators.readings import depth_bin
from floatframe.operators.skew import LookupTable
from floatframe.schemas import DIVE_KEY

# Grouping key for the baseline statistics that each reading is compared against.
BASELINE_KEY = ["parameter", "float_id", "depth_bin"]

# Anomaly label and monitored direction (1 above the mean, -1 below) for each parameter.
ANOMALY_TYPES = {
    "temperature": "Temperature Spike",
    "salinity": "Salinity Drop",
    "oxygen": "Oxygen Depletion",
}
ANOMALY_DIRECTIONS = {"temperature": 1, "salinity": -1, "oxygen": -1}
MEDIUM_Z, HIGH_Z = 3.0, 5.0
DESCRIPTION_TEMPLATE = "The {parameter} at {depth} m was {value} {unit}, against this float's usual {mean} {unit} there."


def is_anomaly(z_score: Column) -> Column:
    return ~isnan(z_score) & (
        z_score * map_lookup(col("parameter"), ANOMALY_DIRECTIONS) >= MEDIUM_Z
    )


def anomaly_labels() -> dict[str, Column]:
    """Return the ``type`` and ``severity`` expressions for rows with a ``z`` column."""
    severity = when(F.abs("z") >= HIGH_Z, "High").otherwise("Medium")
    return {"type": map_lookup(col("parameter"), ANOMALY_TYPES), "severity": severity}


def findings(readings: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """Return readings at least three sample standard deviations from their baseline mean, in the monitored direction.

    Baselines are computed from all ``readings``; pass ``judged`` to score only a subset. Baselines whose minimum and
    maximum are not anomalous are dropped before the join, so the join filters out most readings.
    """

    def compute_z_score(column_name: str) -> Column:
        return try_divide(col(column_name) - col("mean"), col("deviation"))

    baselines = (
        readings.withColumn("depth_bin", depth_bin())
        .groupBy(*BASELINE_KEY)
        .agg(
            count("*").alias("count"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("deviation"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    baselines_with_anomalies = LookupTable(
        baselines.filter(
            is_anomaly(compute_z_score("low")) | is_anomaly(compute_z_score("high"))
        ),
        BASELINE_KEY,
        counted_in="count",
    )
    candidates = baselines_with_anomalies.join(
        (readings if judged is None else judged).withColumn("depth_bin", depth_bin())
    )
    description = format_template(
        DESCRIPTION_TEMPLATE,
        parameter=col("parameter"),
        depth=col("depth_meters"),
        value=F.round("value", 3),
        mean=F.round("mean", 3),
        unit=col("unit"),
    )
    labels = {**anomaly_labels(), "description": description}
    return (
        candidates.withColumn("z", compute_z_score("value"))
        .filter(is_anomaly(col("z")))
        .withColumns(labels)
        .select(
            "parameter",
            "id",
            *DIVE_KEY,
            truncate_to_day().alias("date"),
            "depth_meters",
            "value",
            "z",
            *labels,
        )
    )
