"""As-of join that enriches each reading with its float's last reported location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, last, lit, struct

from floatframe.functions.times import epoch_hours
from floatframe.operators.skew import KeySalter
from floatframe.schemas import DIVE_KEY

LOCATION_COLUMNS = ("latitude", "longitude", "ocean_region")
# The timestamp goes first: it has much higher cardinality than the float id, so most sort comparisons stop at the first key.
TIME_FLOAT_KEYS = ["measurement_date", "float_id"]
_HOUR_FLOAT_KEYS = ["hour", "float_id"]


def locate_readings(
    readings: DataFrame,
    positions: DataFrame,
    columns: Sequence[str] = LOCATION_COLUMNS,
    since: Column | None = None,
) -> DataFrame:
    """Add ``columns`` from the float's latest report at or before each reading.

    Timestamp ties are broken by highest report id. The report's id and timestamp are added as ``report_id`` and
    ``report_date``; all added columns are null if no report matches. Readings are never dropped or duplicated.

    If no reading is older than ``since``, passing it collapses each float's earlier reports before the shuffle.

    The as-of lookup runs on distinct dives, which are an order of magnitude fewer than readings. The readings are then
    joined on float and timestamp, which partitions a high-volume float evenly; heavily duplicated dives are salted.
    """
    dive_counts = count_by_dive(readings)
    salter = KeySalter(dive_counts, TIME_FLOAT_KEYS)
    dive_locations = salter.repeat_counted(
        locate_dives(dive_counts, positions, columns, since)
    )
    located = salter.deal(readings, ["id"]).join(
        dive_locations.drop("count"), salter.join_keys, "left"
    )
    return located.select(*readings.columns, "report_date", "report_id", *columns)


def locate_profiles(
    profiles: DataFrame,
    positions: DataFrame,
    columns: Sequence[str] = LOCATION_COLUMNS,
    since: Column | None = None,
) -> DataFrame:
    """Like ``locate_readings``, for input already reduced to a few rows per dive. It is scanned once and not joined back."""
    return locate_dives(
        profiles.filter(_has_dive_keys()), positions, columns, since
    ).select(*profiles.columns, *columns)


def count_by_dive(df: DataFrame) -> DataFrame:
    return df.filter(_has_dive_keys()).groupBy(*DIVE_KEY).count()


def locate_dives(
    dives: DataFrame,
    positions: DataFrame,
    columns: Sequence[str] = LOCATION_COLUMNS,
    since: Column | None = None,
) -> DataFrame:
    """As-of join position reports to a DataFrame with a few rows per dive, such as the output of ``count_by_dive``.

    Dives and reports are merged in time order, partitioned by float and hour, so no window holds all of a float's events.
    """
    dive_events = dives.select(
        *DIVE_KEY,
        lit(True).alias("is_dive"),
        struct(*dives.drop(*DIVE_KEY).columns).alias("row"),
    )
    events = _deduplicate_reports(positions, columns, since).unionByName(
        dive_events, allowMissingColumns=True
    )
    # ``is_dive`` is null for reports, so they sort before dives with the same timestamp.
    hour_window = Window.partitionBy(*_HOUR_FLOAT_KEYS).orderBy(
        "measurement_date", "is_dive"
    )
    forward_filled_report = last("report", ignorenulls=True).over(
        hour_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = events.withColumn("hour", coalesce(epoch_hours(), lit(0))).withColumn(
        "report", forward_filled_report
    )

    # Both consumers of the timeline test the whole ``row`` struct, so they need the same columns and reuse one shuffle.
    has_row = col("row").isNotNull()
    # Aggregate to one row per hour, so a float's window size is bounded by its time span, not its reporting frequency.
    hourly_summaries = timeline.groupBy(*_HOUR_FLOAT_KEYS).agg(
        F.max("report").alias("closing"),
        bool_or(has_row & col("report").isNull()).alias("starts_unplaced"),
    )
    prior_hours_window = (
        Window.partitionBy("float_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_reports = (
        hourly_summaries.withColumn(
            "opening", last("closing", ignorenulls=True).over(prior_hours_window)
        )
        .filter("starts_unplaced")
        .select(*_HOUR_FLOAT_KEYS, "opening")
    )
    located = timeline.filter(has_row).join(prior_reports, _HOUR_FLOAT_KEYS, "left")
    return located.withColumn("report", coalesce("report", "opening")).select(
        *DIVE_KEY, "row.*", "report.*"
    )


def _has_dive_keys() -> Column:
    """Check that the dive keys are non-null, which is always true for stored rows.

    Filtering explicitly, and making the hour non-nullable, stops the optimizer from inferring not-null filters for only
    one of the timeline's two consumers, which would prevent shuffle reuse.
    """
    return col("float_id").isNotNull() & col("measurement_date").isNotNull()


def _deduplicate_reports(
    positions: DataFrame, columns: Sequence[str], since: Column | None
) -> DataFrame:
    report_time = col("measurement_date")
    valid_from = report_time if since is None else greatest(report_time, since)
    report = struct(
        report_time.alias("report_date"), col("id").alias("report_id"), *columns
    )
    grouped = positions.filter(_has_dive_keys()).groupBy(
        valid_from.alias("measurement_date"), "float_id"
    )
    return grouped.agg(F.max(report).alias("report"))
