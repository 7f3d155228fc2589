"""Union the three reading tables in long format, and filter and deduplicate their rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, max_by

from floatframe.operators.skew import LookupTable, KeySalter
from floatframe.operators.unions import union_all
from floatframe.schemas import LEVEL_KEY, PROFILE_KEY, get_parameter

GOOD_FLAG = 1
SURFACE_METERS = 10
DEPTH_BIN_METERS = 100


def depth_bin() -> Column:
    return floor(col("depth_meters") / DEPTH_BIN_METERS) * DEPTH_BIN_METERS


def is_at_surface() -> Column:
    return col("depth_meters") <= SURFACE_METERS


def to_long_format(table: DataFrame, name: str) -> DataFrame:
    """Convert one parameter's table to long format, with the generic column names ``value`` and ``extra``."""
    parameter = get_parameter(name)
    return table.select(
        lit(name).alias("parameter"),
        "id",
        *LEVEL_KEY,
        col(parameter.value_column).alias("value"),
        lit(parameter.unit).alias("unit"),
        "quality_flag",
        col(parameter.extra_column).alias("extra"),
    )


def stack_readings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union reading tables, keyed by parameter name, so the same operators work for every parameter."""
    return union_all(to_long_format(table, name) for name, table in tables.items())


def filter_by_parameter(readings: DataFrame, *names: str) -> DataFrame:
    return readings.filter(
        col("parameter").isin([get_parameter(name).name for name in names])
    )


def to_table_format(readings: DataFrame, name: str) -> DataFrame:
    """Select one parameter's rows from the long table and restore the source table's column names."""
    parameter = get_parameter(name)
    column_mapping = {"value": parameter.value_column, "extra": parameter.extra_column}
    return (
        filter_by_parameter(readings, name)
        .drop("parameter", "unit")
        .withColumnsRenamed(column_mapping)
    )


def filter_by_quality(
    readings: DataFrame, flags: Sequence[int] = (GOOD_FLAG,)
) -> DataFrame:
    """Return readings whose quality flag is in ``flags``. Null flags never match."""
    return readings.filter(col("quality_flag").isin(list(flags)))


def find_orphan_readings(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Return readings from floats that have never reported a position."""
    return LookupTable(positions.select("float_id").distinct(), ["float_id"]).join(
        readings, "left_anti"
    )


def filter_by_float_region(
    readings: DataFrame, positions: DataFrame, region: str
) -> DataFrame:
    """Return all readings from floats that ever reported from ``region``, without join fan-out.

    ``matching_reports`` is the number of rows a direct join with the reports would have produced for the reading.
    """
    reports = positions.filter(col("ocean_region") == region)
    report_counts = reports.groupBy("float_id", "ocean_region").agg(
        count("*").alias("matching_reports")
    )
    return LookupTable(report_counts, ["float_id"]).join(readings)


def get_latest_timestamps(readings: DataFrame) -> DataFrame:
    """Return the latest ``measurement_date`` per float and parameter."""
    return readings.groupBy("parameter", "float_id").agg(
        F.max("measurement_date").alias("measurement_date")
    )


def get_latest_profiles(readings: DataFrame, lazily: bool = False) -> DataFrame:
    """Return all readings at the latest timestamp for each float and parameter.

    If ``lazily`` is set, always use a salted join and skip the eager check for whether a broadcast is possible.
    """
    if not lazily:
        return LookupTable(get_latest_timestamps(readings), PROFILE_KEY).join(
            readings, "left_semi"
        )
    salter = KeySalter(readings.groupBy(*PROFILE_KEY).count(), PROFILE_KEY)
    latest = salter.deal(readings, ["id"]).join(
        salter.repeat(get_latest_timestamps(readings)), salter.join_keys, "left_semi"
    )
    return latest.select(*readings.columns)


def drop_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the last loaded reading per parameter and level, adding a ``copies`` count and a ``conflicting`` flag."""
    return readings.groupBy("parameter", *LEVEL_KEY).agg(
        F.max("id").alias("id"),
        *[
            max_by(name, "id").alias(name)
            for name in ("value", "quality_flag", "extra")
        ],
        count("*").alias("copies"),
        (F.min("value") != F.max("value")).alias("conflicting"),
    )
