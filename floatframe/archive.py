"""High-level API for loading CSV files into a store, looking up records and running SQL queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floatframe.functions.regions import OCEAN_BOXES, RegionBox
from floatframe.functions.times import DateTimeLike
from floatframe.operators import fleet
from floatframe.operators.lookups import (
    DEFAULT_LIMIT,
    filter_readings,
    filter_reports,
    page,
    get_region_page,
)
from floatframe.operators.readings import get_latest_profiles, filter_by_parameter
from floatframe.operators.statistics import compute_parameter_statistics
from floatframe.schemas import FLOATS, STORED_TABLES, get_parameter
from floatframe.sources.csv_files import read_csv_delivery
from floatframe.sources.loading import stage_delivery
from floatframe.sources.store import Store


class Archive:
    """Facade over a store's positions and readings. Results are DataFrames, which the caller collects."""

    def __init__(self, store: Store):
        self.store = store

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Archive:
        """Open the archive at ``path``, creating an empty one if it does not exist."""
        return cls(Store.create(spark, path))

    def import_csv(
        self,
        paths: Mapping[str, str],
        tag_regions: bool = False,
        boxes: Sequence[RegionBox] = OCEAN_BOXES,
    ) -> DataFrame:
        """Append CSV files, given a file path, directory or glob per data type, and return a per-file report.

        Each file loads atomically. Imports are not idempotent: re-importing a file appends it again. With
        ``tag_regions``, each position's region is derived from ``boxes`` instead of read from the file.
        """
        delivery = read_csv_delivery(self.store.spark, paths, tag_regions)
        with self.store.transaction() as txn:
            return stage_delivery(
                txn, delivery, data_types=list(paths), boxes=boxes
            ).report

    def reports(
        self,
        region: str | None = None,
        status: str | None = None,
        limit: int = DEFAULT_LIMIT,
        offset: int = 0,
    ) -> DataFrame:
        """Return a page of position reports, numbered latest first. A negative limit returns all rows."""
        return page(
            filter_reports(self.store.positions(), region, status), limit, offset
        )

    def readings(
        self,
        parameter: str,
        float_id: str | None = None,
        start: DateTimeLike | None = None,
        end: DateTimeLike | None = None,
        region: str | None = None,
        limit: int = DEFAULT_LIMIT,
    ) -> DataFrame:
        """Return a parameter's latest readings in an inclusive time range. A negative limit returns all rows.

        With ``region``, the join fans out: a reading appears once per report its float ever made in that region.
        """
        df = filter_readings(
            self.store.table(get_parameter(parameter).table, start, end),
            float_id,
            start,
            end,
        )
        return (
            get_region_page(df, self.store.positions(), region, limit)
            if region
            else page(df, limit)
        )

    def statistics(self, data_type: str, region: str | None = None) -> DataFrame:
        """Return report counts (for ``floats``) or parameter statistics by region, optionally for one region only."""
        positions = self.store.positions()
        if data_type == FLOATS:
            return (
                fleet.report_counts_for_regions(positions, [region])
                if region
                else fleet.report_counts(positions)
            )
        stats = compute_parameter_statistics(
            filter_by_parameter(self.store.readings(), data_type), positions
        )
        return stats.filter(col("ocean_region") == region) if region else stats

    def views(self) -> dict[str, DataFrame]:
        """Return the three standard views by name. They are evaluated lazily."""
        positions = self.store.positions()
        readings = self.store.readings()
        return {
            "latest_measurements": fleet.latest_activity(positions, readings),
            "regional_summary": fleet.regional_overview(positions),
            "recent_data": fleet.join_latest_readings(
                positions, get_latest_profiles(readings, lazily=True)
            ),
        }

    def register(self) -> None:
        """Register the current snapshot of each table and view as a temporary view."""
        for name, df in (
            {name: self.store.table(name) for name in STORED_TABLES} | self.views()
        ).items():
            df.createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        self.register()
        return self.store.spark.sql(query)
