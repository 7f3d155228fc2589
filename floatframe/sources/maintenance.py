"""Table writes other than CSV loads: upserts, deduplication, clustering and cache maintenance."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct, when

from floatframe.functions.geo import is_valid_coordinate
from floatframe.functions.times import timestamp_literal, truncate_to_month, utc_now
from floatframe.operators.cache import (
    get_latest_unexpired_entries,
    build_missing_entries,
)
from floatframe.operators.cleaning import DEFAULTS
from floatframe.operators.profiles import (
    DIVE_LOCATION_COLUMNS,
    flatten,
    get_latest_records,
)
from floatframe.operators.readings import (
    GOOD_FLAG,
    to_table_format,
    drop_duplicate_readings,
)
from floatframe.operators.sequences import Sequences, with_sequential_ids
from floatframe.operators.skew import LookupTable
from floatframe.operators.unions import union_all
from floatframe.schemas import (
    CLUSTER_ORDER,
    DIVE_KEY,
    PARAMETERS,
    POSITIONS,
    PREDICTION_CACHE,
    PROFILE_KEY,
    STORED_TABLES,
)
from floatframe.sources.store import Transaction
from floatframe.workspace import run_concurrently, materialize


def upsert_reports(
    txn: Transaction,
    records_df: DataFrame,
    loaded_at: dt.datetime | None = None,
    all_dives: bool = True,
) -> DataFrame:
    """Upsert position reports from instrument records, deduplicating to one report per dive.

    Existing reports keep their ID, and only changed dives are written. Returns the ``action`` (``updated`` or
    ``inserted``) for each dive with valid coordinates in the records. If ``all_dives`` is false, other dives are
    not deduplicated, which avoids shuffling the whole table.
    """
    valid_df = records_df.filter(is_valid_coordinate(col("latitude"), col("longitude")))
    updates_df = get_latest_records(
        valid_df.select(
            *DIVE_KEY,
            "received_at",
            "record_id",
            struct(*DIVE_LOCATION_COLUMNS).alias("update"),
        )
    )
    non_key_struct = struct(
        *[name for name in STORED_TABLES[POSITIONS].names if name not in DIVE_KEY]
    )
    reports_df = txn.positions()
    if not all_dives:
        reports_df = LookupTable(updates_df.select(*DIVE_KEY), DIVE_KEY).join(
            reports_df, "left_semi"
        )
    existing_df = reports_df.groupBy(*DIVE_KEY).agg(
        max_by(non_key_struct, "id").alias("last"), count("*").alias("copies")
    )
    joined_df = existing_df.select(*DIVE_KEY, "last.*", "copies").join(
        updates_df.select(*DIVE_KEY, "update"), DIVE_KEY, "full"
    )
    has_update = col("update").isNotNull()
    is_new = col("id").isNull()
    has_duplicates = col("copies") > 1
    affected_df = materialize(joined_df.filter(has_update | has_duplicates))

    now = timestamp_literal(loaded_at or utc_now())
    is_changed = has_update & (col("update") != struct(*DIVE_LOCATION_COLUMNS))
    update_values = {name: col("update")[name] for name in DIVE_LOCATION_COLUMNS} | {
        "updated_at": now
    }
    insert_defaults = {
        name: lit(DEFAULTS[name]) for name in ("ocean_region", "status")
    } | {"created_at": now}
    upserts_df = affected_df.filter(is_changed | has_duplicates).withColumns(
        {
            name: when(is_changed, value).otherwise(col(name))
            for name, value in update_values.items()
        }
    )
    inserts_df = with_sequential_ids(
        upserts_df.filter(is_new).withColumns(insert_defaults).drop("id"),
        DIVE_KEY,
        txn.last_id(POSITIONS),
    )
    txn.merge(POSITIONS, upserts_df.filter(~is_new).unionByName(inserts_df), DIVE_KEY)
    return affected_df.filter(has_update).select(
        *DIVE_KEY, when(is_new, "inserted").otherwise("updated").alias("action")
    )


def merge_readings(txn: Transaction, records_df: DataFrame) -> DataFrame:
    """Upsert profiles from the latest record of each dive, for the parameters that have data in that record.

    Unchanged profiles are not rewritten and keep their IDs. Returns the ``action``
    (``replaced`` or ``inserted``) for each profile in the records.
    """
    incoming_df = materialize(
        flatten(get_latest_records(records_df)).drop("record_id")
    ).withColumns({"quality_flag": lit(GOOD_FLAG), "extra": lit(None).cast("double")})
    existing_df = LookupTable(
        incoming_df.select(*PROFILE_KEY).distinct(), PROFILE_KEY
    ).join(txn.readings(), "left_semi")
    # Existing readings count +1 and incoming ones -1, so a profile is unchanged if and only if every sum is zero.
    reading_cols = [*PROFILE_KEY, "depth_meters", "value", "quality_flag", "extra"]
    signed_dfs = [
        df.select(*reading_cols, lit(sign).alias("side"))
        for df, sign in ((existing_df, 1), (incoming_df, -1))
    ]
    profile_diff_df = materialize(
        union_all(signed_dfs)
        .groupBy(*reading_cols)
        .agg(F.sum("side").alias("balance"), F.max("side").alias("side"))
        .groupBy(*PROFILE_KEY)
        .agg(
            bool_or(col("balance") != 0).alias("differs"),
            (F.max("side") == 1).alias("was_stored"),
        )
    )
    replace_profiles(
        txn,
        incoming_df.join(profile_diff_df.filter("differs"), PROFILE_KEY, "left_semi"),
        ["level"],
    )
    return profile_diff_df.select(
        *PROFILE_KEY,
        when(col("was_stored"), "replaced").otherwise("inserted").alias("action"),
    )


def replace_profiles(
    txn: Transaction, readings_df: DataFrame, order_by: Sequence[str]
) -> None:
    """Replace stored profiles with the given long-format readings. New IDs follow ``order_by`` within a profile."""
    numbered_df = (
        Sequences.of(readings_df, ["parameter"], [*DIVE_KEY, *order_by])
        .with_running_sum(number=lit(1))
        .rows()
    )

    def merge_parameter(name: str) -> None:
        table = PARAMETERS[name].table
        new_id = col("number") + txn.last_id(table)
        txn.merge(
            table, to_table_format(numbered_df, name).withColumn("id", new_id), DIVE_KEY
        )

    run_concurrently(txn.spark, merge_parameter, PARAMETERS)


def deduplicate_stored_readings(txn: Transaction) -> DataFrame:
    """Keep only the last loaded reading of each level, and return the result of ``drop_duplicate_readings``."""
    deduplicated_df = materialize(drop_duplicate_readings(txn.readings()))
    run_concurrently(
        txn.spark,
        lambda parameter: txn.replace(
            parameter.table, to_table_format(deduplicated_df, parameter.name)
        ),
        PARAMETERS.values(),
    )
    return deduplicated_df


def cluster_tables(txn: Transaction) -> None:
    """Cluster positions and readings by month and CLUSTER_ORDER. This also compacts small files from many loads.

    The unique ID is the last range partitioning key, so file sizes stay even despite skew by float, location or month.
    """

    def cluster_table(name: str) -> None:
        txn.rearrange(
            name,
            txn.table(name).repartitionByRange(
                truncate_to_month(), *CLUSTER_ORDER[name], "id"
            ),
        )

    run_concurrently(txn.spark, cluster_table, CLUSTER_ORDER)


def fill_cache(
    txn: Transaction, requests_df: DataFrame, spots_df: DataFrame, now: dt.datetime
) -> DataFrame:
    """Compute and store predictions for cache misses, and return the new entries."""
    entries_df = build_missing_entries(
        requests_df,
        txn.table(PREDICTION_CACHE),
        spots_df,
        now,
        txn.last_id(PREDICTION_CACHE),
    )
    return txn.append(PREDICTION_CACHE, entries_df)


def purge_cache(txn: Transaction, now: dt.datetime) -> DataFrame:
    """Drop expired and superseded entries, and return the remaining ones."""
    # Calling last_id records the high-water mark, so the IDs of dropped entries are never reused.
    txn.last_id(PREDICTION_CACHE)
    return txn.replace(
        PREDICTION_CACHE, get_latest_unexpired_entries(txn.table(PREDICTION_CACHE), now)
    )
