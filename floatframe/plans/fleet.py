"""Fleet jobs: region tagging, counts and per-float views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from floatframe.archive import Archive
from floatframe.functions.regions import region_of
from floatframe.operators import fleet
from floatframe.operators.readings import get_latest_profiles
from floatframe.operators.requests import REGION_LABELS
from floatframe.operators.tagging import tag_with_boxes
from floatframe.operators.unions import union_all
from floatframe.plans.common import resolve_output_folder, get_or_clone_store
from floatframe.schemas import POSITIONS, STORED_TABLES
from floatframe.sources.editions import publish_table
from floatframe.sources.store import Store
from floatframe.workspace import materialize

MONITORED_REGIONS = (*REGION_LABELS.values(), "Inland Sea")


def classify_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each position an ocean region using the first matching built-in bounding box."""
    positions = (
        Store(spark, data_dir)
        .positions()
        .select("id", "float_id", "latitude", "longitude")
    )
    return positions.withColumn("region", region_of(col("latitude"), col("longitude")))


def retag_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retag the stored positions using the user-defined ``region_boxes`` and return the old and new regions."""
    store = get_or_clone_store(spark, data_dir, output)
    tagged = tag_with_boxes(
        store.positions(), Store(spark, data_dir).table("region_boxes")
    )
    with store.transaction() as txn:
        txn.replace(POSITIONS, tagged.withColumn("ocean_region", col("new_region")))
    return tagged.select(
        "id",
        "float_id",
        col("ocean_region").alias("old_region"),
        "new_region",
        "box_id",
    )


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five tables and three views with Spark SQL and return their row counts."""
    store = Store(spark, data_dir)
    Archive(store).register()
    relation_names = (*STORED_TABLES, "latest_measurements", "regional_summary")
    counts = {name: spark.table(name).groupBy().count() for name in relation_names}
    # This view is far larger than the tables, so derive its size by multiplying per-float counts instead of scanning it.
    counts_per_float = fleet.count_recent_combinations(
        store.positions(), get_latest_profiles(store.readings())
    )
    counts["recent_data"] = counts_per_float.agg(
        zeroifnull(F.sum("count")).alias("count")
    )
    return union_all(
        count_df.select(
            lit(name).alias("name"),
            lit("table" if name in STORED_TABLES else "view").alias("kind"),
            col("count").alias("row_count"),
        )
        for name, count_df in counts.items()
    )


def float_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active and inactive position reports per region."""
    return fleet.report_counts(Store(spark, data_dir).positions())


def region_float_statistics(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = MONITORED_REGIONS
) -> DataFrame:
    """Count position reports for the given regions, returning zeros for regions with no reports."""
    return fleet.report_counts_for_regions(Store(spark, data_dir).positions(), regions)


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many floats have reported from each region, and where on average."""
    return fleet.regional_overview(Store(spark, data_dir).positions())


def latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each float's latest position and its latest reading timestamp for each parameter."""
    store = Store(spark, data_dir)
    return fleet.latest_activity(store.positions(), store.readings())


def recent_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each float's positions to every combination of its latest temperature, salinity and oxygen readings."""
    store = Store(spark, data_dir)
    return fleet.join_latest_readings(
        store.positions(), materialize(get_latest_profiles(store.readings()))
    )


def recent_data_per_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per float for the map, with its latest position and latest near-surface values."""
    store = Store(spark, data_dir)
    return fleet.get_latest_per_float(store.positions(), store.readings())


def float_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each float's readings and profiles per parameter, including floats with no readings."""
    store = Store(spark, data_dir)
    return fleet.compute_coverage(store.positions(), store.readings())


def float_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the per-float metadata record and profile vector used for retrieval."""
    store = Store(spark, data_dir)
    return publish_table(
        fleet.build_float_summaries(store.positions(), store.readings()),
        resolve_output_folder(spark, output),
    )
