"""Jobs that reshape and interpolate depth profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floatframe.operators import profiles
from floatframe.plans.common import resolve_output_folder
from floatframe.sources.editions import publish_table
from floatframe.sources.store import Store


def flatten_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten array-per-profile instrument records to one row per reading and publish them partitioned by parameter."""
    records = profiles.deduplicate_records(
        Store(spark, data_dir).table("profile_records")
    )
    return publish_table(
        profiles.flatten(records),
        resolve_output_folder(spark, output),
        partition_by=["parameter"],
    )


def pack_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored readings as array-per-profile records, the format used by instrument archives."""
    store = Store(spark, data_dir)
    return publish_table(
        profiles.build_profile_records(store.readings(), store.positions()),
        resolve_output_folder(spark, output),
    )


def aligned_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot temperature, salinity and oxygen into one row per float, timestamp and depth."""
    return profiles.levels(Store(spark, data_dir).readings())


def standard_depth_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each profile to standard depths so that different instruments can be compared."""
    return profiles.interpolate_to_standard_depths(Store(spark, data_dir).readings())
