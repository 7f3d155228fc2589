"""Depth profile conversions between long (per reading), wide (per level) and array (per dive) formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    isnan,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from floatframe.functions.columns import alias_columns
from floatframe.operators.locate import locate_profiles
from floatframe.operators.readings import filter_by_quality, drop_duplicate_readings
from floatframe.operators.skew import greatest_per_key
from floatframe.schemas import DIVE_KEY, LEVEL_KEY, PARAMETERS, PROFILE_KEY

# Sentinel value that instruments write for missing data.
FILL_VALUE = 99999.0
STANDARD_DEPTHS = (10, 50, 100, 200, 500, 1000, 1500)
ARRAY_COLUMNS = (
    "depths",
    *(parameter.array_column for parameter in PARAMETERS.values()),
)
FLAG_COLUMNS = {name: f"{name}_flags" for name in PARAMETERS}
# Additional array columns in annotated records.
ANNOTATION_COLUMNS = ("pressures", *FLAG_COLUMNS.values())
DIVE_LOCATION_COLUMNS = ("cycle_number", "latitude", "longitude")


def levels(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Pivot to one row per level with each parameter's last loaded value and flag, in one aggregation with no join."""
    columns = []
    for name, parameter in PARAMETERS.items():
        reading_id = when(col("parameter") == name, col("id"))
        columns.append(max_by("value", reading_id).alias(parameter.value_column))
        columns.append(max_by("quality_flag", reading_id).alias(f"{name}_flag"))
    return readings.groupBy(*LEVEL_KEY).agg(*columns, *aggregates)


def build_profile_records(
    readings: DataFrame, positions: DataFrame, annotated: bool = False
) -> DataFrame:
    """Build one record per dive with its location and parallel arrays sorted by ascending depth.

    Missing values become FILL_VALUE. If ``annotated``, also include ANNOTATION_COLUMNS, whose missing entries are null.
    """
    fields = {"depths": col("depth_meters")}
    fields |= {
        param.array_column: coalesce(param.value_column, lit(FILL_VALUE))
        for param in PARAMETERS.values()
    }
    if annotated:
        fields["pressures"] = col("pressure")
        fields |= {
            array_column: col(f"{name}_flag")
            for name, array_column in FLAG_COLUMNS.items()
        }
    pressure = max_by(
        "extra", when(col("parameter") == "temperature", col("id"))
    ).alias("pressure")
    sorted_levels = sort_array(collect_list(struct(*alias_columns(fields))))
    dives = (
        levels(readings, pressure).groupBy(*DIVE_KEY).agg(sorted_levels.alias("levels"))
    )
    arrays = [col("levels")[name].alias(name) for name in fields]
    return locate_profiles(dives, positions, DIVE_LOCATION_COLUMNS).select(
        *DIVE_KEY, *DIVE_LOCATION_COLUMNS, *arrays
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop records with an incomplete dive key and deduplicate by ``record_id``."""
    return records.dropna(subset=DIVE_KEY).dropDuplicates(["record_id"])


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the most recently received record for each dive."""
    return greatest_per_key(
        records.dropna(subset=DIVE_KEY), DIVE_KEY, ["received_at", "record_id"]
    )


def flatten(records: DataFrame) -> DataFrame:
    """Explode to one row per record, parameter and zero-based ``level``, dropping missing depths and values."""

    def is_present(name: str) -> Column:
        return ~isnan(name) & (col(name) != FILL_VALUE)

    filled = records.withColumns(
        {name: coalesce(name, array()) for name in ARRAY_COLUMNS}
    )
    exploded = filled.select(
        "record_id",
        *DIVE_KEY,
        posexplode(arrays_zip(*ARRAY_COLUMNS)).alias("level", "at"),
    )
    values = [
        col("at")[param.array_column].alias(name) for name, param in PARAMETERS.items()
    ]
    wide = exploded.select(
        "record_id", "level", *DIVE_KEY, col("at.depths").alias("depth_meters"), *values
    )
    long = wide.unpivot(
        ["record_id", "level", *LEVEL_KEY], list(PARAMETERS), "parameter", "value"
    )
    valid = long.filter(is_present("depth_meters") & is_present("value"))
    return valid.select("record_id", "parameter", "level", *LEVEL_KEY, "value")


def interpolate_to_standard_depths(
    readings: DataFrame, depths: Sequence[int] = STANDARD_DEPTHS
) -> DataFrame:
    """Interpolate each profile's good readings linearly onto ``depths``, without extrapolating.

    Readings are deduplicated first, so each window partition has one row per depth of a single dive.
    """
    window = Window.partitionBy("measurement_date", "float_id", "parameter").orderBy(
        "depth_meters"
    )
    intervals = drop_duplicate_readings(filter_by_quality(readings)).withColumns(
        {
            "next_depth": lead("depth_meters").over(window),
            "next_value": lead("value").over(window),
        }
    )
    top, bottom, target, value = map(
        col, ("depth_meters", "next_depth", "standard_depth", "value")
    )
    is_exact = top == target
    interpolated = value + (col("next_value") - value) * (target - top) / (bottom - top)
    return (
        intervals.withColumn("standard_depth", explode(lit(list(depths))))
        .filter(is_exact | ((top < target) & (target < bottom)))
        .select(
            *PROFILE_KEY,
            "standard_depth",
            when(is_exact, value).otherwise(interpolated).alias("value"),
            when(is_exact, 0.0).otherwise(bottom - top).alias("gap_meters"),
        )
    )
