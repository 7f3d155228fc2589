"""Load NetCDF files into a store. The result does not depend on load order.

Each file is a version of every dive it contains. The latest ``received_at`` wins, with ties broken by the highest
``file_id``. Conflicts are resolved separately for a dive's position and for each parameter, among the files that
provide it, so a newer version without oxygen keeps the existing oxygen readings. If the winning file has several
profiles for a dive, all are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from floatframe.functions.geo import is_valid_coordinate
from floatframe.operators.skew import LookupTable, greatest_per_key
from floatframe.schemas import DIVE_KEY, FLOATS, PROFILE_KEY
from floatframe.sources.maintenance import replace_profiles, upsert_reports
from floatframe.sources.netcdf import read_netcdf, extract_readings
from floatframe.sources.revisions import MergeOnReadTable
from floatframe.sources.store import Snapshot, Store, Transaction
from floatframe.workspace import run_concurrently, materialize

# Source file and reading count of each stored profile. Positions are tracked under the parameter "floats".
LOADED_EDITIONS = MergeOnReadTable("netcdf_editions", tuple(PROFILE_KEY))
NETCDF_LOG = "netcdf_log"


def stage_records(transaction: Transaction, records: DataFrame) -> DataFrame:
    """Merge the output of ``decode_files`` into the tables and return the rows appended to NETCDF_LOG.

    Each log row has a file's ``error`` or number of ``profiles``, and how many ``positions`` and ``readings`` were
    stored from it. The first load also deduplicates the position table to one report per dive.
    """
    valid_positions = records.dropna(subset=DIVE_KEY).filter(
        is_valid_coordinate(col("latitude"), col("longitude"))
    )
    # If a file has several profiles for a dive, take the position from the first.
    positions = valid_positions.withColumns(
        {"parameter": lit(FLOATS), "record_id": -col("profile_no")}
    )
    readings = extract_readings(records)
    version_columns = ["received_at", "file_id"]
    combined = readings.select(*PROFILE_KEY, *version_columns, "value").union(
        positions.select(*PROFILE_KEY, *version_columns, lit(None))
    )
    reading_counts = combined.groupBy(*PROFILE_KEY, *version_columns).agg(
        count("value").alias("readings")
    )
    candidates = greatest_per_key(reading_counts, PROFILE_KEY, version_columns)

    is_first_load = not LOADED_EDITIONS.exists(transaction)
    if not is_first_load:
        candidates = materialize(candidates)
        existing_versions = LOADED_EDITIONS.read(transaction, wanted=candidates).select(
            *PROFILE_KEY, struct(*version_columns).alias("held")
        )
        is_newer = col("held").isNull() | (struct(*version_columns) > col("held"))
        candidates = (
            candidates.join(existing_versions, PROFILE_KEY, "left")
            .filter(is_newer)
            .drop("held")
        )
    new_versions = LookupTable(
        candidates, [*PROFILE_KEY, "file_id"], counted_in="readings", unique=True
    )

    stored_counts = new_versions.table.groupBy("file_id").agg(
        count_if(col("parameter") == FLOATS).alias("positions"),
        F.sum("readings").alias("readings"),
    )
    files = records.groupBy("file_id", "file_name", "received_at", "error").agg(
        count("profile_no").alias("profiles")
    )
    write_steps = [
        lambda: transaction.append(
            NETCDF_LOG,
            files.join(stored_counts, "file_id", "left").fillna(
                0, ["positions", "readings"]
            ),
        ),
        lambda: upsert_reports(
            transaction,
            new_versions.join(positions, "left_semi", ["profile_no"]),
            all_dives=is_first_load,
        ),
        lambda: replace_profiles(
            transaction,
            new_versions.join(readings, "left_semi", ["level"]),
            ["profile_no", "level"],
        ),
        lambda: LOADED_EDITIONS.revise(transaction, new_versions.table),
    ]
    return run_concurrently(transaction.spark, lambda step: step(), write_steps)[0]


def load_netcdf(store: Store, path: str) -> DataFrame:
    """Load the ``.nc`` files under ``path`` in one commit and return a per-file report. Reloading stores no new data."""
    with store.transaction() as transaction:
        return stage_records(transaction, read_netcdf(store.spark, path))


def loaded_readings(store: Snapshot) -> DataFrame:
    """Return the stored readings that came from NetCDF files, each with its source ``file_id``."""
    loaded_versions = (
        LOADED_EDITIONS.read(store)
        .filter(col("parameter") != FLOATS)
        .select(*PROFILE_KEY, "file_id", "readings")
    )
    return (
        LookupTable(loaded_versions, PROFILE_KEY, counted_in="readings", unique=True)
        .join(store.readings())
        .drop("readings")
    )
