"""Counts and per-float views of the fleet.

The position table has one row per report, not per float, so joining it to readings on ``float_id`` causes
fan-out. Every view here reduces both sides to what it needs before joining.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from floatframe.functions.columns import alias_columns, map_lookup
from floatframe.functions.times import end_of_day_exclusive
from floatframe.operators.readings import depth_bin, filter_by_parameter
from floatframe.operators.skew import (
    KeySalter,
    greatest_per_key,
    repartition_across_cores,
)
from floatframe.schemas import PARAMETERS, PROFILE_KEY

LOCATION_STATUS_COLUMNS = ("latitude", "longitude", "ocean_region", "status")
REPORT_ORDER = ("measurement_date", "id")
LATEST_DATE_COLUMNS = {
    "temperature": "latest_temp_date",
    "salinity": "latest_salinity_date",
    "oxygen": "latest_oxygen_date",
}
RECENT_DATA_COLUMNS = (
    "float_id",
    *LOCATION_STATUS_COLUMNS,
    *(parameter.value_column for parameter in PARAMETERS.values()),
    "measurement_date",
)
# Start depths, in metres, of the layers whose means make up a float's profile vector.
VECTOR_LAYERS = (0, 100, 500, 1500)


def _status_counts() -> list[Column]:
    return [
        count_if(col("status") == status).alias(f"{status}_floats")
        for status in ("active", "inactive")
    ]


def _for_parameter(name: str, column: str | Column) -> Column:
    return when(
        col("parameter") == name, col(column) if isinstance(column, str) else column
    )


def report_counts(positions: DataFrame) -> DataFrame:
    """Count total, active and inactive reports per region. Despite their names, the columns count reports, not floats."""
    by_region = positions.groupBy(col("ocean_region").alias("region"))
    return by_region.agg(count("*").alias("total_floats"), *_status_counts())


def report_counts_for_regions(
    positions: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Return ``report_counts`` for exactly the given regions, with zeros for regions that have no reports."""
    requested_regions = positions.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(regions))).alias("region")
    )
    counts = report_counts(positions.filter(col("ocean_region").isin(list(regions))))
    return requested_regions.join(counts, "region", "left").fillna(0)


def regional_overview(positions: DataFrame) -> DataFrame:
    """Return the distinct float count, report counts by status and arithmetic mean position of each region."""
    return positions.groupBy("ocean_region").agg(
        count_distinct("float_id").alias("total_floats"),
        *_status_counts(),
        avg("latitude").alias("avg_latitude"),
        avg("longitude").alias("avg_longitude"),
    )


def get_reports_as_of(positions: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Return the reports made on or before ``as_of_date``."""
    return positions.filter(col("measurement_date") < end_of_day_exclusive(as_of_date))


def get_latest_reports(
    positions: DataFrame, columns: Sequence[str] = LOCATION_STATUS_COLUMNS
) -> DataFrame:
    """Return ``columns`` from each float's latest report, breaking timestamp ties by highest id (last loaded)."""
    required_columns = dict.fromkeys(["float_id", *REPORT_ORDER, *columns])
    return greatest_per_key(
        positions.select(*required_columns), ["float_id"], REPORT_ORDER
    ).select("float_id", *columns)


def latest_reading_dates() -> list[Column]:
    """Return aggregate expressions for the latest timestamp of each parameter in long-format readings."""
    return [
        F.max(_for_parameter(name, "measurement_date")).alias(column)
        for name, column in LATEST_DATE_COLUMNS.items()
    ]


def latest_activity(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each float's latest position and its latest reading timestamp for each parameter."""
    latest_dates = readings.groupBy("float_id").agg(*latest_reading_dates())
    return get_latest_reports(positions).join(latest_dates, "float_id", "left")


def compute_coverage(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the reports, readings and profiles of each float, filling missing counts with zero."""
    profiles = readings.groupBy(*PROFILE_KEY).count()
    agg_exprs = []
    for name in PARAMETERS:
        profile_size = _for_parameter(name, "count")
        agg_exprs += [
            F.sum(profile_size).alias(f"{name}_readings"),
            count(profile_size).alias(f"{name}_profiles"),
        ]
    reports = positions.groupBy("float_id").agg(count("*").alias("reports"))
    return reports.join(
        profiles.groupBy("float_id").agg(*agg_exprs), "float_id", "left"
    ).fillna(0)


def count_recent_combinations(
    positions: DataFrame, latest_profiles: DataFrame
) -> DataFrame:
    """Compute the per-float row ``count`` of ``join_latest_readings`` without running that join.

    ``per_report`` is the number of output rows per report, and ``longest`` is the parameter with the most readings.
    """
    profile_sizes = latest_profiles.groupBy("float_id").agg(
        *[count(_for_parameter(name, "id")).alias(name) for name in PARAMETERS]
    )
    rows_per_report = math.prod(greatest(name, lit(1)) for name in PARAMETERS)
    counts_by_float = (
        positions.groupBy("float_id").count().join(profile_sizes, "float_id", "left")
    )
    longest_profile = greatest(
        *[
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in PARAMETERS
        ]
    )
    output_columns = {
        "count": col("count") * rows_per_report,
        "per_report": rows_per_report,
        "longest": longest_profile["name"],
    }
    return counts_by_float.select("float_id", *alias_columns(output_columns))


def join_latest_readings(positions: DataFrame, latest_profiles: DataFrame) -> DataFrame:
    """Join each report to every combination of its float's latest temperature, salinity and oxygen readings.

    ``latest_profiles`` is the result of ``get_latest_profiles``. The output can easily be 100 times the input size, so
    floats are salted by output row count and all three joins reuse that partitioning: only the inputs are shuffled.
    One salt distributes the reports and a second distributes the longest profile, since a single report from a float
    with long profiles produces millions of rows.
    """
    output_sizes = count_recent_combinations(positions, latest_profiles)
    report_salter, level_salter = KeySalter.on_two_axes(
        output_sizes, ["float_id"], "per_report", carried=["longest"]
    )
    join_keys = [*report_salter.join_keys, level_salter.salt]
    salted_reports = report_salter.deal(positions, ["id"]).select(
        *report_salter.join_keys, *LOCATION_STATUS_COLUMNS
    )
    joined = repartition_across_cores(level_salter.repeat(salted_reports), *join_keys)
    for name, parameter in PARAMETERS.items():
        salted_readings = level_salter.deal_or_repeat(
            filter_by_parameter(latest_profiles, name), ["id"], col("longest") == name
        )
        parameter_columns = alias_columns(
            {
                parameter.value_column: col("value"),
                f"{name}_date": col("measurement_date"),
            }
        )
        joined = joined.join(
            report_salter.repeat(
                salted_readings.select(*level_salter.join_keys, *parameter_columns)
            ),
            join_keys,
            "left",
        )
    # For a salted float, a row with no reading from the longest profile comes from an empty salt bucket, so drop it.
    longest_profile_date = map_lookup(
        col("longest"), {name: col(f"{name}_date") for name in PARAMETERS}
    )
    filtered = joined.filter(col("longest").isNull() | longest_profile_date.isNotNull())
    return filtered.withColumnRenamed("temperature_date", "measurement_date").select(
        *RECENT_DATA_COLUMNS
    )


def get_latest_per_float(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per float with its latest position and the shallowest reading of each parameter's latest profile."""
    sort_key = struct(
        "measurement_date", (-col("depth_meters")).alias("height"), "id", "value"
    )
    value_exprs = {
        parameter.value_column: F.max(_for_parameter(name, sort_key))["value"]
        for name, parameter in PARAMETERS.items()
    }
    latest_date = F.max(_for_parameter("temperature", "measurement_date")).alias(
        "measurement_date"
    )
    latest_readings = readings.groupBy("float_id").agg(
        *alias_columns(value_exprs), latest_date
    )
    return (
        get_latest_reports(positions)
        .join(latest_readings, "float_id", "left")
        .select(*RECENT_DATA_COLUMNS)
    )


def build_float_summaries(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Build each float's metadata and ``profile_vector``, the mean of each parameter in each of ``VECTOR_LAYERS``."""
    layer_means = (
        readings.filter(depth_bin().isin(*VECTOR_LAYERS))
        .groupBy("float_id", "parameter", depth_bin().alias("top"))
        .agg(avg("value").alias("mean"))
    )
    pivot_exprs = {
        f"{name}_{top}": F.max(when(col("top") == top, _for_parameter(name, "mean")))
        for name in PARAMETERS
        for top in VECTOR_LAYERS
    }
    vectors = layer_means.groupBy("float_id").agg(*alias_columns(pivot_exprs))
    metadata = positions.groupBy("float_id").agg(
        count("*").alias("reports"),
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        max_by(struct(*LOCATION_STATUS_COLUMNS), struct(*REPORT_ORDER)).alias("latest"),
    )
    return metadata.join(vectors, "float_id", "left").select(
        "float_id",
        "reports",
        "first_date",
        "last_date",
        "latest.*",
        array(*pivot_exprs).alias("profile_vector"),
    )
