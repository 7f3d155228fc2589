"""Import jobs for CSV files (``import_files``, ``import_lines``) and NetCDF files (``netcdf_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from floatframe.archive import Archive
from floatframe.functions.times import truncate_to_month
from floatframe.operators.cleaning import (
    GENERATED_COLUMNS,
    ImportBatch,
    get_dropped_lines,
    parse_lines,
)
from floatframe.operators.locate import locate_readings
from floatframe.operators.unions import union_all
from floatframe.plans.common import resolve_output_folder, get_or_clone_store
from floatframe.schemas import (
    FLOATS,
    IMPORT_LOG,
    LEVEL_KEY,
    STORED_TABLES,
    TABLE_BY_DATA_TYPE,
)
from floatframe.sources.editions import publish_table
from floatframe.sources.loading import (
    split_delivery,
    load_delivery,
    filter_pending_files,
    stage_delivery,
)
from floatframe.sources.netcdf import decode_files
from floatframe.sources.netcdf_loading import loaded_readings, stage_records
from floatframe.sources.store import Store
from floatframe.workspace import materialize


def _read_delivery(spark: SparkSession, data_dir: str) -> ImportBatch:
    source = Store(spark, data_dir)
    return ImportBatch(source.table("import_files"), source.table("import_lines"))


def _import_data_type(
    spark: SparkSession, data_dir: str, output: str | None, data_type: str
) -> DataFrame:
    """Import one data type along with the position files, since readings may reference floats those files add."""
    with get_or_clone_store(spark, data_dir, output).transaction() as txn:
        load_result = stage_delivery(
            txn, _read_delivery(spark, data_dir), data_types=sorted({FLOATS, data_type})
        )
    return load_result.appended[data_type]


def scan_csv(spark: SparkSession, data_dir: str, data_type: str = FLOATS) -> DataFrame:
    """Preview the files of one data type without loading them; return each parsed line and any drop reason."""
    columns = [
        name
        for name in STORED_TABLES[TABLE_BY_DATA_TYPE[data_type]].names
        if name not in GENERATED_COLUMNS
    ]
    parsed = parse_lines(
        _read_delivery(spark, data_dir).only(col("data_type") == data_type)
    )
    return parsed.select("file_id", "line_no", *columns, "drop_reason")


def import_floats_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, optionally tag and append the position files, atomically per file; return the new rows."""
    return _import_data_type(spark, data_dir, output, FLOATS).drop(
        "created_at", "updated_at"
    )


def import_temperature_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, validate and append the temperature files, atomically per file; return the new rows."""
    return _import_data_type(spark, data_dir, output, "temperature")


def import_salinity_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, validate and append the salinity files, atomically per file; return the new rows."""
    return _import_data_type(spark, data_dir, output, "salinity")


def import_oxygen_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, validate and append the oxygen files, atomically per file; return the new rows."""
    return _import_data_type(spark, data_dir, output, "oxygen")


def import_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all files of the four data types and return each file's outcome: imported, or the rejection reason."""
    store = get_or_clone_store(spark, data_dir, output)
    load_delivery(store, _read_delivery(spark, data_dir))
    return store.table(IMPORT_LOG).select(
        "file_id", "data_type", "outcome", "lines_read", "rows_imported"
    )


def load_and_report(
    store: Store, batch: ImportBatch, commits: int = 1
) -> dict[str, DataFrame]:
    """Load a batch, then publish report counts and the ten latest temperatures under the store's ``reports``."""
    load_delivery(store, batch, commits)
    archive = Archive(store)
    reports = {
        "float_statistics": archive.statistics(FLOATS),
        "newest_temperatures": archive.readings("temperature", limit=10),
    }
    return {
        name: publish_table(df, f"{store.root}/reports/{name}")
        for name, df in reports.items()
    }


def import_and_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every file without region tagging, publish the standard reports and return the counts per region."""
    batch = _read_delivery(spark, data_dir)
    untagged_batch = ImportBatch(
        batch.files.withColumn("tag_regions", lit(False)), batch.lines
    )
    return load_and_report(get_or_clone_store(spark, data_dir, output), untagged_batch)[
        "float_statistics"
    ]


def import_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt a load, resume it, rerun it, and count each table's rows by month.

    The interruption occurs at the worst-case point, when the second batch is staged but not yet committed.
    """
    batch = _read_delivery(spark, data_dir)
    interrupted_store = get_or_clone_store(spark, data_dir, output)
    committed_batch, uncommitted_batch = split_delivery(batch, 2)
    load_delivery(interrupted_store, committed_batch)
    stage_delivery(
        interrupted_store.begin(),
        filter_pending_files(interrupted_store, uncommitted_batch),
    )

    resumed_store = Store(spark, interrupted_store.root)
    load_delivery(resumed_store, batch)
    load_delivery(resumed_store, batch)
    stored_rows = union_all(
        resumed_store.table(table).select(
            lit(data_type).alias("data_type"),
            truncate_to_month().alias("month"),
            "id",
            "float_id",
        )
        for data_type, table in TABLE_BY_DATA_TYPE.items()
    )
    return stored_rows.groupBy("data_type", "month").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        count_distinct("float_id").alias("floats"),
    )


def import_dropped_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines dropped during cleaning, with the reason, so that data providers can correct them."""
    return publish_table(
        get_dropped_lines(_read_delivery(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


def import_netcdf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all incoming NetCDF files and return the imported readings with position, pressure and source file."""
    store = get_or_clone_store(spark, data_dir, output)
    with store.transaction() as txn:
        stage_records(txn, decode_files(Store(spark, data_dir).table("netcdf_files")))
    position_columns = ["latitude", "longitude"]
    pressure = col("extra").alias("pressure_dbar")
    located = locate_readings(
        materialize(loaded_readings(store)), store.positions(), position_columns
    )
    return located.select(
        "parameter",
        "id",
        *LEVEL_KEY,
        "value",
        "quality_flag",
        pressure,
        *position_columns,
        "file_id",
    )
