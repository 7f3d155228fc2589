"""Streaming fleet views: latest activity per float, activity per region, and reporting sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from floatframe.functions.columns import alias_columns
from floatframe.functions.times import truncate_to_day, days_between
from floatframe.operators.fleet import LOCATION_STATUS_COLUMNS, latest_reading_dates
from floatframe.operators.unions import union_all
from floatframe.schemas import DIVE_KEY, POSITIONS
from floatframe.sources.revisions import MergeOnReadTable
from floatframe.sources.store import Store, Transaction
from floatframe.streaming.runner import Inbox, start, aggregate_with_is_new

LATEST_ACTIVITY = MergeOnReadTable("latest_activity", ("float_id",))
REGIONAL_ACTIVITY = "regional_activity"
REPORTING_SESSIONS = MergeOnReadTable("reporting_sessions", ("float_id",))


def keep_latest_activity(inbox: Inbox, store: Store) -> StreamingQuery:
    """Maintain each float's latest report and latest reading timestamps in LATEST_ACTIVITY.

    The state is one row of maxima per float, so the result is independent of arrival order. Readings that arrive
    before a float's first report are held in state until that report arrives.
    """
    report = struct(
        col("measurement_date").alias("report_date"), "id", *LOCATION_STATUS_COLUMNS
    ).alias("report")
    reports = inbox.stream(POSITIONS).select("float_id", report)
    events = union_all([reports, inbox.readings().select("parameter", *DIVE_KEY)])
    latest_per_float = events.groupBy("float_id").agg(
        F.max("report").alias("report"), *latest_reading_dates()
    )

    def upsert_batch(txn: Transaction, batch: DataFrame) -> None:
        date_cols = batch.columns[2:]
        updates = (
            batch.filter(col("report").isNotNull())
            .select("float_id", "report.*", *date_cols)
            .drop("id")
        )
        LATEST_ACTIVITY.revise(txn, updates)

    return start(
        LATEST_ACTIVITY.name,
        latest_per_float,
        inbox,
        store,
        upsert_batch,
        output_mode="update",
    )


def keep_regional_activity(
    inbox: Inbox, store: Store, window_days: int = 10
) -> StreamingQuery:
    """Maintain report and exact distinct float counts per region and daily sliding window in REGIONAL_ACTIVITY.

    A float is counted on its first occurrence in a window, which avoids storing a set of float IDs per window. Each
    report is also emitted with a null ``float_id``, and that key holds the window's running counts.
    """
    keys = ["window_start", "ocean_region"]
    window_start = explode(
        sequence(date_sub(truncate_to_day(), window_days - 1), truncate_to_day())
    )
    reports = inbox.stream(POSITIONS).withColumn("window_start", window_start)
    with_rollup_rows = reports.withColumn(
        "float_id", explode(array("float_id", lit(None)))
    )
    counts = {"reports": count("*")}
    counts |= {
        f"{status}_reports": count_if(col("status") == status)
        for status in ("active", "inactive")
    }
    updates = aggregate_with_is_new(
        with_rollup_rows, [*keys, "float_id"], *alias_columns(counts)
    )

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        partial_aggs = batch.withColumn(
            "floats", (col("is_new") & col("float_id").isNotNull()).cast("long")
        )
        if txn.has(REGIONAL_ACTIVITY):
            partial_aggs = union_all([partial_aggs, txn.table(REGIONAL_ACTIVITY)])
        # Running counts never decrease, so the maximum is the window's current count.
        aggregates = [
            *(F.max(name).alias(name) for name in counts),
            F.sum("floats").alias("floats"),
        ]
        txn.replace(REGIONAL_ACTIVITY, partial_aggs.groupBy(*keys).agg(*aggregates))

    return start(
        REGIONAL_ACTIVITY, updates, inbox, store, merge_batch, output_mode="update"
    )


def keep_reporting_sessions(
    inbox: Inbox, store: Store, gap_days: int = 15
) -> StreamingQuery:
    """Sessionize each float's reports into REPORTING_SESSIONS, splitting on gaps longer than ``gap_days``.

    Spark's session windows either drop late reports or emit every session in every batch. This job uses the stored
    table as its state instead, and recomputes sessions only for the floats present in each batch.
    """

    def update_sessions(txn: Transaction, reports: DataFrame) -> None:
        # Reports in the same gap_days bucket always share a session, so pre-aggregate them before any shuffle.
        intervals = reports.groupBy(
            "float_id", floor(unix_date(truncate_to_day()) / gap_days).alias("stretch")
        ).agg(
            F.min("measurement_date").alias("first_date"),
            F.max("measurement_date").alias("last_date"),
            count("*").alias("reports"),
        )
        if REPORTING_SESSIONS.exists(txn):
            intervals = union_all(
                [intervals, REPORTING_SESSIONS.read(txn, wanted=reports)]
            )
        REPORTING_SESSIONS.revise(txn, _merge_intervals(intervals, gap_days))

    return start(
        REPORTING_SESSIONS.name,
        inbox.stream(POSITIONS).select(*DIVE_KEY),
        inbox,
        store,
        update_sessions,
    )


def _merge_intervals(intervals: DataFrame, gap_days: int) -> DataFrame:
    """Merge intervals that overlap or are at most ``gap_days`` apart.

    Each float has at most a few intervals per month, regardless of its report volume.
    """
    window = Window.partitionBy("float_id").orderBy("first_date", "last_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = intervals.withColumn(
        "after_gap", days_between(prev_max_end, col("first_date")) > gap_days
    ).withColumn("session", count_if("after_gap").over(window))
    sessions = numbered.groupBy("float_id", "session").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("reports").alias("reports"),
    )
    return sessions.drop("session")
