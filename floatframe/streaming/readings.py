"""Streaming jobs over incoming readings: daily surface means and anomaly alerts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from floatframe.functions.columns import alias_columns
from floatframe.functions.times import EPOCH, truncate_to_day, timestamp_literal
from floatframe.operators.anomalies import BASELINE_KEY, anomaly_labels, is_anomaly
from floatframe.operators.locate import locate_profiles
from floatframe.operators.readings import is_at_surface, depth_bin
from floatframe.operators.sequences import Sequences
from floatframe.operators.skew import LookupTable
from floatframe.operators.unions import union_all
from floatframe.schemas import LEVEL_KEY, PROFILE_KEY
from floatframe.sources.revisions import MergeOnReadTable
from floatframe.sources.store import Store, Transaction
from floatframe.streaming.runner import Inbox, start, aggregate_with_is_new

DAILY_SURFACE = "daily_surface"
ALERTS = "anomaly_alerts"
ALERT_BASELINES = MergeOnReadTable("alert_baselines", tuple(BASELINE_KEY))
MIN_BASELINE_READINGS = 10

_NEW_PROFILES = "daily_surface_last_batch"
# Values are shifted by their key's first value (the pivot) to avoid catastrophic cancellation in the variance.
_SUMS = ("size", "sum", "squares")


def keep_daily_surface(
    inbox: Inbox, store: Store, positions: DataFrame
) -> StreamingQuery:
    """Maintain the count and mean of surface readings per parameter, region and day in DAILY_SURFACE.

    There is no watermark, because resent readings must be deduplicated no matter how late they arrive.
    """
    keys = ["parameter", "ocean_region", "date"]
    distinct_readings = aggregate_with_is_new(
        inbox.readings().filter(is_at_surface()), ["parameter", *LEVEL_KEY, "value"]
    )

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        aggregates = {"readings": F.count("*"), "total": F.sum("value")}
        new_totals = (
            batch.filter("is_new").groupBy(*PROFILE_KEY).agg(*alias_columns(aggregates))
        )
        # Materialize first: the profiles are read several times, and the stateful operator must run only once.
        profiles = txn.replace(_NEW_PROFILES, new_totals)
        time_range = profiles.agg(
            F.min("measurement_date"), F.max("measurement_date")
        ).first()
        min_time, max_time = (
            timestamp_literal(timestamp or EPOCH) for timestamp in time_range
        )
        candidate_positions = positions.filter(col("measurement_date") <= max_time)
        located = locate_profiles(
            profiles, candidate_positions, ["ocean_region"], since=min_time
        )
        partial_aggs = located.filter(col("ocean_region").isNotNull()).withColumn(
            "date", truncate_to_day()
        )
        if txn.has(DAILY_SURFACE):
            partial_aggs = union_all([partial_aggs, txn.table(DAILY_SURFACE)])
        daily_totals = partial_aggs.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in aggregates]
        )
        txn.replace(
            DAILY_SURFACE,
            daily_totals.withColumn("mean_value", col("total") / col("readings")),
        )

    return start(
        DAILY_SURFACE,
        distinct_readings,
        inbox,
        store,
        merge_batch,
        output_mode="update",
    )


def keep_alerts(inbox: Inbox, store: Store) -> StreamingQuery:
    """Append to ALERTS each reading that is anomalous relative to its float's earlier readings in that depth bin.

    Readings must arrive in ascending ID order. Baselines are stored as running sums in ALERT_BASELINES and committed
    atomically with the alerts. A stateful operator would send all of a hot float's rows in a batch to one task;
    computing prefix sums in slices spreads them across tasks.
    """

    def score_batch(txn: Transaction, batch: DataFrame) -> None:
        if ALERT_BASELINES.exists(txn):
            combined = union_all([batch, ALERT_BASELINES.read(txn, wanted=batch)])
        else:
            combined = batch.withColumns(dict.fromkeys(("pivot", *_SUMS), lit(None)))
        baselines = LookupTable(
            _baselines_before_and_after(combined), BASELINE_KEY, counted_in="arrived"
        )
        txn.append(
            ALERTS,
            _detect_alerts(
                baselines.join(batch).select(*batch.columns, "pivot", "before.*")
            ),
        )
        ALERT_BASELINES.revise(
            txn, baselines.table.select(*BASELINE_KEY, "pivot", "after.*")
        )

    # Files within a delivery are unordered, so a size limit could split them across batches out of ID order.
    uncapped_inbox = replace(inbox, batch_bytes=None)
    readings = uncapped_inbox.readings().select(
        "parameter", "id", *LEVEL_KEY, "value", depth_bin().alias("depth_bin")
    )
    return start(ALERTS, readings, inbox, store, score_batch)


def _baselines_before_and_after(combined: DataFrame) -> DataFrame:
    """Return the baseline before and after the batch for each key with new readings.

    ``combined`` is the union of the new readings and the stored baselines.
    """
    new_count = F.count("value")
    pivot = coalesce(F.max("pivot"), min_by("value", "id"))
    # Identical values must give exactly zero variance, so bypass the average and its rounding error.
    mean = (
        when(F.min("value") == F.max("value"), F.min("value")).otherwise(avg("value"))
        - pivot
    )
    increments = dict(
        zip(
            _SUMS,
            (new_count, new_count * mean, new_count * (var_pop("value") + mean * mean)),
        )
    )
    before = {name: zeroifnull(F.max(name)) for name in _SUMS}
    baselines = combined.groupBy(*BASELINE_KEY).agg(
        new_count.alias("arrived"),
        pivot.alias("pivot"),
        struct(*[before[name].alias(name) for name in _SUMS]).alias("before"),
        struct(
            *[(before[name] + increments[name]).alias(name) for name in _SUMS]
        ).alias("after"),
    )
    return baselines.filter(col("arrived") > 0)


def _detect_alerts(batch: DataFrame) -> DataFrame:
    """Return anomalous readings, z-scored against their stored baseline plus the preceding readings in the batch."""
    offset = col("value") - col("pivot")
    terms = {
        f"batch_{name}": term
        for name, term in zip(_SUMS, (lit(1), offset, offset * offset))
    }
    with_prefix_sums = (
        Sequences.of(batch, BASELINE_KEY, ["id"]).with_sum_before(**terms).rows()
    )
    with_baseline = with_prefix_sums.withColumns(
        {name: col(name) + col(f"batch_{name}") for name in _SUMS}
    )

    count = col("size")
    mean = try_divide("sum", "size")
    stddev = sqrt(try_divide(col("squares") - col("sum") * mean, count - 1))
    scored = with_baseline.filter(count >= MIN_BASELINE_READINGS).withColumn(
        "z", try_divide(offset - mean, stddev)
    )
    alerts = scored.filter(is_anomaly(col("z"))).withColumnRenamed(
        "size", "baseline_readings"
    )
    return alerts.select(
        "parameter", "id", *LEVEL_KEY, "value", "baseline_readings", "z"
    ).withColumns(anomaly_labels())
