"""Table maintenance jobs: upserts, deduplication and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit

from floatframe.functions.columns import alias_columns
from floatframe.functions.times import truncate_to_month
from floatframe.operators.fleet import LOCATION_STATUS_COLUMNS
from floatframe.operators.unions import union_all
from floatframe.plans.common import get_or_clone_store
from floatframe.schemas import DIVE_KEY, LEVEL_KEY, PROFILE_KEY
from floatframe.sources import maintenance
from floatframe.sources.store import Store


def upsert_float_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert position reports from instrument records, leaving one report per float and timestamp."""
    store = get_or_clone_store(spark, data_dir, output)
    with store.transaction() as txn:
        actions = maintenance.upsert_reports(
            txn, Store(spark, data_dir).table("profile_records")
        )
    merged = (
        store.positions().join(actions, DIVE_KEY, "left").fillna({"action": "kept"})
    )
    return merged.select(
        *DIVE_KEY, "platform_number", "cycle_number", *LOCATION_STATUS_COLUMNS, "action"
    )


def merge_profile_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert profiles from the latest record of each dive and return post-merge statistics for every profile."""
    store = get_or_clone_store(spark, data_dir, output)
    with store.transaction() as txn:
        actions = maintenance.merge_readings(
            txn, Store(spark, data_dir).table("profile_records")
        )
    aggregates = {
        "readings": count("*"),
        "max_depth": F.max("depth_meters"),
        "mean_value": avg("value"),
    }
    profiles = store.readings().groupBy(*PROFILE_KEY).agg(*alias_columns(aggregates))
    return (
        profiles.join(actions, PROFILE_KEY, "left")
        .fillna({"action": "kept"})
        .select(*PROFILE_KEY, "action", *aggregates)
    )


def deduplicate_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicates caused by reloaded files, keeping the last loaded reading for each level."""
    with get_or_clone_store(spark, data_dir, output).transaction() as txn:
        deduplicated = maintenance.deduplicate_stored_readings(txn)
    return deduplicated.select(
        "parameter", *LEVEL_KEY, "id", "value", "quality_flag", "copies", "conflicting"
    )


def write_clustered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the tables for data skipping by date, float, region or location and return monthly counts."""
    store = get_or_clone_store(spark, data_dir, output)
    with store.transaction() as txn:
        maintenance.cluster_tables(txn)
    rows = union_all(
        store.table(name).select(lit(name).alias("table_name"), *DIVE_KEY)
        for name in maintenance.CLUSTER_ORDER
    )
    return rows.groupBy("table_name", truncate_to_month().alias("month")).agg(
        count("*").alias("row_count"),
        count_distinct("float_id").alias("floats"),
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
    )
