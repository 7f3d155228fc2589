"""Export jobs for external tools. Each job reads its output files back and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from floatframe.operators.profiles import build_profile_records
from floatframe.plans.common import resolve_output_folder
from floatframe.schemas import POSITIONS
from floatframe.sources import netcdf, text_exports
from floatframe.sources.store import Store


def export_table_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = POSITIONS,
) -> DataFrame:
    """Export a table as CSV that round-trips losslessly."""
    output_dir = resolve_output_folder(spark, output)
    text_exports.write_csv(Store(spark, data_dir).table(table), output_dir)
    return text_exports.read_csv(spark, output_dir)


def export_table_ascii(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "temperature_data",
) -> DataFrame:
    """Export a table as fixed-width ASCII text, with a sidecar layout file."""
    output_dir = resolve_output_folder(spark, output)
    text_exports.write_fixed_width(Store(spark, data_dir).table(table), output_dir)
    return text_exports.read_fixed_width(spark, output_dir)


def export_netcdf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export stored profiles as monthly NetCDF files with quality flags and pressure; return a per-file summary."""
    store = Store(spark, data_dir)
    records = build_profile_records(store.readings(), store.positions(), annotated=True)
    export_path = netcdf.write_netcdf(records, resolve_output_folder(spark, output))
    report = netcdf.build_file_report(netcdf.read_netcdf(spark, export_path))
    return report.withColumn("file_name", substring_index("file_name", "/", -2))
